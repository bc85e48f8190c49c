"""Find the texts that match each item best by their words, with a search over two trees.

A text's score for an item adds up a weight for each of the item's terms it holds: rare
terms count more, and more so in short texts. Items form one tree, and the texts of each
portion another. A node holds, for every term, the largest value below it, so the
product of two nodes is a bound for all pairs below them. Where it does not reach the
weakest of the best scores that the node's items have already, the whole batch is left
out. The result is the same as that of scoring every pair.

Each task keeps the best texts of what it has seen, so only that many rows for an item
and task are shuffled. Items are taken in blocks of bounded size; each is one pass over
the texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from partweave.llm.scratch import stored
from partweave.llm.workers import ship_package

#: Bytes of item texts in a block, on average.
ITEM_BLOCK_BYTES = 8_000_000
#: Texts in a portion, and in a leaf of its tree.
PORTION, LEAF = 1024, 32

#: Turns all but letters, digits and bytes of other characters into spaces, and A-Z into a-z.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits, in lower case, and of all other characters."""
    return text.translate(_PLAIN).split()


class ItemNode:
    """Items ``low`` to ``high`` and the largest weight each term has in one of them."""

    def __init__(self, low: int, high: int, items: list[dict[int, int]]):
        self.low, self.high, self.parts = low, high, []
        if high - low == 1:
            weights = items[low]
        else:
            middle = (low + high) // 2
            self.parts = [ItemNode(low, middle, items), ItemNode(middle, high, items)]
            weights = {}
            for part in self.parts:
                for term, weight in zip(part.terms.tolist(), part.weights.tolist()):
                    weights[term] = max(weight, weights.get(term, 0))
        self.terms = np.fromiter(weights, np.int64, len(weights))
        self.weights = np.fromiter(weights.values(), np.int64, len(weights))


class Portion:
    """Some texts as a tree of two levels; column j of ``values`` belongs to text ``order[j]``."""

    def __init__(self, terms: list[np.ndarray], values: list[np.ndarray], vocabulary: int, weights: np.ndarray):
        # texts with the same strongest term lie side by side, which keeps the largest values of a leaf low
        strongest = [int(t[np.argmax(v * weights[t])]) for t, v in zip(terms, values)]
        self.order = np.argsort(strongest, kind="stable")
        flat = np.concatenate([terms[i] for i in self.order])
        present, rows = np.unique(flat, return_inverse=True)
        self.row = np.full(vocabulary, -1)
        self.row[present] = np.arange(len(present))
        columns = np.repeat(np.arange(len(terms)), [len(terms[i]) for i in self.order])
        self.values = np.zeros((len(present), len(terms)), np.int32)
        self.values[rows, columns] = np.concatenate([values[i] for i in self.order])
        self.leaves = np.maximum.reduceat(self.values, np.arange(0, len(terms), LEAF), axis=1)
        self.whole = self.leaves.max(1)


class BestTexts:
    """The best ``k`` texts of every item so far, by score, then id; null ids come last."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.found = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)) for _ in range(items)]
        self.weakest = np.ones(items, np.int64)  # scores below do not matter

    def offer(self, item: int, scores: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> None:
        scores, no_id, ids = (np.concatenate(c) for c in zip(self.found[item], (scores, no_id, ids)))
        best = np.lexsort((ids, no_id, -scores))[:self.k]
        self.found[item] = scores[best], no_id[best], ids[best]
        if len(best) == self.k:
            self.weakest[item] = scores[best[-1]]


def search(node: ItemNode, portion: Portion, leaves: np.ndarray, no_id: np.ndarray, ids: np.ndarray, best: BestTexts) -> None:
    """Offer the items below ``node`` all texts in ``leaves`` that can still be among their best."""
    rows = portion.row[node.terms]
    weights, rows = node.weights[rows >= 0], rows[rows >= 0]
    least = best.weakest[node.low:node.high].min()
    if weights @ portion.whole[rows] < least:
        return
    leaves = leaves[weights @ portion.leaves[np.ix_(rows, leaves)] >= least]
    if not len(leaves):
        return
    if node.parts:
        for part in node.parts:
            search(part, portion, leaves, no_id, ids, best)
        return
    columns = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
    columns = columns[columns < len(portion.order)]
    scores = weights @ portion.values[np.ix_(rows, columns)]
    good = scores >= least
    if good.any():
        texts = portion.order[columns[good]]
        best.offer(node.low, scores[good], no_id[texts], ids[texts])


def _profiles(texts: DataFrame, vocabulary, id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): the number of all terms of each text, and how often it holds those asked for."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = vocabulary.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = terms_of(text)
                held = [(number[t], c) for t, c in Counter(words).items() if t in number]
                out.append((len(words), [t for t, _ in held], [c for _, c in held]))
            yield pd.DataFrame(out, columns=["n", "terms", "counts"]).assign(id=batch["id"].array)

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return stored(rows.mapInPandas(profile, "n long, terms array<int>, counts array<int>, id long").where("n > 0"), "profiles")


def _rank_block(texts: DataFrame, items: list[Row], k: int, id_col: str, text_col: str) -> DataFrame:
    """(item, doc, score): the best ``k`` texts that each task finds for each item, by its number in ``items``."""
    context = texts.sparkSession.sparkContext
    wanted = [Counter(terms_of(bytes(r["text"]))) for r in items]
    number = {t: i for i, t in enumerate(dict.fromkeys(t for item in wanted for t in item))}
    profiles = _profiles(texts, context.broadcast(number), id_col, text_col)
    total, length = profiles.agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(number), np.int64)
    for term, n in profiles.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    queries = [{number[t]: c * int(weights[number[t]]) for t, c in item.items()} for item in wanted]
    order = sorted(range(len(queries)), key=lambda i: max(((w, t) for t, w in queries[i].items()), default=(0, 0))[::-1])
    shared = context.broadcast((ItemNode(0, len(order), [queries[i] for i in order]), order, weights))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root, order, weights = shared.value
        best = BestTexts(len(order), k)
        for batch in batches:
            for first in range(0, len(batch), PORTION):
                part = batch.iloc[first:first + PORTION]
                norm = 8 * (25 + 75 * part["n"].to_numpy(np.int64) * total // length)
                terms = [np.asarray(t, np.int64) for t in part["terms"]]
                values = [10**9 * c // (1000 * c + m) for c, m in zip((np.asarray(c, np.int64) for c in part["counts"]), norm)]
                no_id = part["id"].isna().to_numpy()
                portion = Portion(terms, values, len(weights), weights)
                search(root, portion, np.arange(portion.leaves.shape[1]), no_id, part["id"].fillna(0).to_numpy(np.int64), best)
        for at, (scores, no_id, ids) in enumerate(best.found):
            if len(scores):
                yield pd.DataFrame({"item": order[at], "doc": pd.array(ids, "Int64"), "score": scores}).assign(
                    doc=lambda d: d["doc"].mask(no_id))

    return profiles.where("size(terms) > 0").mapInPandas(find, "item int, doc long, score long")


def rank_texts(texts: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best texts of each item with a score above 0: item id, ``rank`` from 1, text id, ``score``.

    Equal scores are ranked by id, null ids last. Null texts hold no terms; an item without
    terms, or whose terms no text holds, gives no rows. Rows that repeat an id are items or
    texts of their own. Ids of texts are whole numbers. Other columns are ignored.
    """
    spark = texts.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(item_text_col), F.lit("")).cast("binary")
    asked = stored(items.select(F.monotonically_increasing_id().alias("key"), F.col(item_id_col).alias("id"), body.alias("text")), "items")
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect()
        if not chosen:
            continue
        rows = _rank_block(texts, chosen, k, id_col, text_col)
        ids = spark.createDataFrame([(i, r["key"], r["id"]) for i, r in enumerate(chosen)],
                                    f"item int, key long, id {asked.schema['id'].dataType.simpleString()}")
        rows = rows.join(F.broadcast(ids), "item").drop("item")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = asked.select("key", "id", F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score")).where("false")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("id").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"))
