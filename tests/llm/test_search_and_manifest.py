"""Word search against scoring every pair, and the dataset manifest against a tree built in one piece."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partweave.llm import lexical_search
from partweave.llm.dataset_manifest import BLOCK, manifest_versions, row_digest
from partweave.llm.lexical_search import rank_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_pair(docs, items, k):
    """(item row, rank, doc id, score) by scoring all pairs."""
    counts = [Counter(words(t)) for _, t in docs]
    sizes = [sum(c.values()) for c in counts]
    total, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, _), held, n in zip(docs, counts, sizes):
            m = 25 + 75 * n * total // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                        for t in words(text) if held[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        best = sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(out, key=repr)


def test_ranks_equal_those_of_scoring_every_pair(store, odd_docs):
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "kKäß漢9" for b in "aeiou"] + ["the"] * 20
    rows = [(i, " -".join(draw.choices(vocabulary, k=draw.randint(0, 40)))) for i in range(3000)]
    rows += [(7, rows[3][1]), (None, rows[3][1]), (None, None), (3001, "")]
    rows += [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 12)))) for i in range(40)]
    items += [(0, "the the ka"), (None, "same text here word"), (50, None), (51, ""), (52, "unknownterm")]
    docs = store([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    found = rank_texts(docs, store(items, "item_id int, text string"), k=4).collect()
    assert sorted(map(tuple, found), key=repr) == every_pair(rows, items, 4)


def test_items_in_several_blocks_rank_alike(store, monkeypatch):
    rows = [(i, f"a{i % 7} b{i % 5} c") for i in range(60)]
    items = [(i, f"a{i} b{i} c") for i in range(9)]
    docs, asked = store(rows, "doc_id long, text string"), store(items, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", 20)
    assert sorted(map(tuple, rank_texts(docs, asked, k=3).collect()), key=repr) == every_pair(rows, items, 3)


def test_no_texts_or_no_items(store, no_docs):
    items = store([(1, "a")], "item_id long, text string")
    assert rank_texts(no_docs, items).collect() == []
    assert rank_texts(store([(1, "a")], "doc_id long, text string"), items.where("false")).collect() == []


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def proofs(leaves):
    """The root over ``leaves`` and each leaf's siblings, in one piece."""
    level, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, path in enumerate(paths):
            first = at[i] // 8 * 8
            path.append(("".join(level[first:at[i]]), "".join(level[at[i] + 1:first + 8])))
            at[i] //= 8
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def one_piece(rows):
    """(id, leaf, subroot, root, proof, folded root, verified) of rows (id, group, leaf, changed leaf)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: proofs([r[2] for r in groups[g]]) for g in names}
    root, tops = proofs([trees[g][0] for g in names])
    out = []
    for g, top in zip(names, tops):
        for (row_id, _, leaf, changed), path in zip(groups[g], trees[g][1]):
            folded = changed or leaf
            for before, after in path + top:
                folded = sha(before + folded + after)
            out.append((row_id, leaf, trees[g][0], root, sha("".join(a + b for a, b in path + top)), folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("big", [530, 2 * BLOCK + 9])
def test_manifest_equals_a_tree_in_one_piece(store, big):
    rows = [(i, "big", sha(str(i)), sha(f"{i}!") if i % 3 == 0 else None) for i in range(big)]
    rows += [(i, f"g{i % 11}", sha(f"g{i}"), None) for i in range(60)]
    rows += [(1, None, sha("n"), None), (None, None, sha("m"), sha("o")), (None, "", sha("e"), None), (5, "ü", sha("u"), None)]
    df = store(rows, "doc_id long, lang string, h string, changed string")
    found = manifest_versions(df, F.col("h"), F.col("changed")).collect()
    assert sorted(map(tuple, found), key=repr) == one_piece(rows)


def test_leaf_digest_and_empty_table(store, no_docs):
    row = store([(7, None, "é|", 3)], "doc_id long, source string, text string, n_chars int")
    assert row.select(row_digest(["doc_id", "source", "text", "n_chars"])).first()[0] == sha("1:7-3:é|1:3")
    assert manifest_versions(no_docs, row_digest(["text"]), F.lit(None).cast("string")).collect() == []
