"""Link texts whose SimHash fingerprints differ in a few bits.

A fingerprint has 64 bits, each the majority vote of a text's shingle hashes. To
find all fingerprints within a few bits of each other without comparing all of
them, the bits are cut into blocks. Fingerprints that differ in at most ``k`` bits
agree in at least ``blocks - k`` of them, so a bucket for each such choice of
blocks holds every pair somewhere.

Inside a bucket, a table of distances to reference fingerprints (the pivots) rules
out most pairs: by the triangle inequality two fingerprints are at least as far
apart as their distances to any pivot differ. Only the pairs that pass every pivot
are compared bit by bit. What a bucket gives back is a tree of links, not its pairs.

Equal fingerprints are compared once. A bucket with more members than can be compared at
once is split by further bits: what its members do not yet agree in is cut into blocks again,
by the same rule. Should one of the finer buckets still be that large, it is cut into slices,
and each pair of slices becomes a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partweave.llm.connected import component_roots
from partweave.llm.scratch import numbered, row_key, stored
from partweave.llm.workers import ship_package

HASH_SEED = 42
#: Cut of the 64 bits for up to 3 differing bits: two of five blocks agree, 25 bits or more.
BLOCKS = 5
#: Cut of the other bits in a full bucket: three of six blocks agree, some 19 bits more.
FINER_BLOCKS = 6
#: Members of a bucket that are compared at once.
SLICE = 2048
PIVOTS = 16


def fingerprints_of(texts: list[str], shingle: int) -> np.ndarray:
    """The SimHash fingerprint of each text, over lower-case (A-Z) words split at ASCII white space."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for at, text in enumerate(texts):
        words = text.encode().lower().split()
        if not words:
            continue
        runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, runs)], "<u8")
        ones = np.zeros(64, np.int64)
        for i in range(0, len(hashes), 65536):
            part = hashes[i:i + 65536].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[at] = np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0]
    return out


def add_fingerprints(rows: DataFrame, shingle: int) -> DataFrame:
    """(key, fp): the key of every row (key, text) and the fingerprint of its text as a signed 64-bit number.

    Keys sort by id, rows without one last, then by position (see ``row_key``).
    """
    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = fingerprints_of(batch.pop("text").tolist(), shingle)
            yield batch.assign(fp=fps.view(np.int64))

    ship_package(rows.sparkSession)
    return (rows.select("key.id", "key.at", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(fingerprint, "id long, at long, fp long")
            .select(F.struct(F.col("id").isNull().alias("no_id"), "id", "at").alias("key"), "fp"))


def pivots() -> np.ndarray:
    """Reference fingerprints, spread over the space by hashing their numbers."""
    return np.array([xxhash.xxh64_intdigest(bytes([i]), 7) for i in range(PIVOTS)], np.uint64)


def bucket_links(bucket: np.ndarray, fps: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is near within each bucket; rows are sorted by ``bucket``.

    Compares each row with the row 1, 2, 3, ... places further on, for as long as some
    bucket is that long. Returns two arrays of row positions.
    """
    table = np.bitwise_count(fps[:, None] ^ pivots()[None, :]).astype(np.int16)
    root = np.arange(len(fps))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, right = [], []
    rows, step = np.arange(len(fps)), 1
    while True:
        rows = rows[rows + step < len(fps)]
        rows = rows[bucket[rows] == bucket[rows + step]]
        if not len(rows):
            return np.array(left, int), np.array(right, int)
        near = rows
        for pivot in range(PIVOTS):  # what one pivot rules out, the next needs not see
            near = near[np.abs(table[near, pivot] - table[near + step, pivot]) <= most_bits]
        near = near[np.bitwise_count(fps[near] ^ fps[near + step]) <= most_bits]
        for i in near[root[near] != root[near + step]].tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        while len(near) and (root[root] != root).any():
            root = root[root]
        step += 1


def agreeing_masks(bits: int, blocks: int, most_bits: int) -> list[int]:
    """Masks within ``bits``: numbers that differ in at most ``most_bits`` of these are equal under one of them."""
    places = [1 << i for i in range(64) if bits >> i & 1]
    edges = [i * len(places) // blocks for i in range(blocks + 1)]
    cut = [sum(places[lo:hi]) for lo, hi in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(cut, blocks - most_bits)]


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])


def _in_buckets(fps: DataFrame, masks: Column) -> DataFrame:
    """(fp, mask, value): every fingerprint in a bucket for each of the masks."""
    return fps.select("fp", F.explode(masks).alias("mask")).withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))


def _shared(rows: DataFrame) -> DataFrame:
    """(mask, value, n): buckets with more than one member."""
    return rows.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")


def near_links(fps: DataFrame, most_bits: int, slice_size: int = SLICE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp`` that connect all within ``most_bits``."""
    every, bucket = (1 << 64) - 1, ["mask", "value"]
    masks = agreeing_masks(every, BLOCKS, most_bits)
    finer = F.map_from_arrays(_masks(masks), F.array(*[
        _masks([m | f for f in agreeing_masks(every ^ m, FINER_BLOCKS, most_bits)]) for m in masks]))
    rows = _in_buckets(fps, _masks(masks))
    shared = stored(_shared(rows), "buckets")
    whole = rows.join(shared.where(F.col("n") <= slice_size), bucket).select(
        "fp", *bucket, F.lit(0).alias("lo"), F.lit(0).alias("hi"))
    split = _in_buckets(rows.join(shared.where(F.col("n") > slice_size), bucket), finer[F.col("mask")])
    slices = _shared(split).select(*bucket, F.ceil(F.col("n") / slice_size).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("fp"), "slices").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    cut = (split.join(slices, bucket).withColumn("own", own).withColumn("other", other)
           .select("fp", *bucket, F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")))
    keys = [*bucket, "lo", "hi"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches are sorted by bucket; the last bucket of a batch may go on in the next."""
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            number = numbered(held)
            whole = int(np.searchsorted(number, number[-1])) if len(number) else 0
            yield links(held.iloc[:whole], number[:whole])
            held = held.iloc[whole:].reset_index(drop=True)
        if held is not None:
            yield links(held, numbered(held))

    def numbered(rows: pd.DataFrame) -> np.ndarray:
        places = rows[keys].to_numpy()
        return np.concatenate([[0], np.cumsum((places[1:] != places[:-1]).any(1))]) if len(places) else np.zeros(0, int)

    def links(rows: pd.DataFrame, number: np.ndarray) -> pd.DataFrame:
        fp = rows["fp"].to_numpy()
        a, b = bucket_links(number, fp.view(np.uint64), most_bits)
        return pd.DataFrame({"a": fp[a], "b": fp[b]})

    return whole.unionByName(cut).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def _grouped(rows: DataFrame, shingle: int, most_bits: int) -> DataFrame:
    """(key, fp, first): the key and fingerprint of each row (key, text), and the smallest key its links reach."""
    if not 0 <= most_bits < BLOCKS:
        raise ValueError(f"most_bits must be from 0 to {BLOCKS - 1}")
    rows = stored(add_fingerprints(rows, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("key").alias("first")), "fingerprints")
    roots = component_roots(near_links(distinct, most_bits))
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(named.select("fp", "root").join(smallest, "root").select("fp", "first"), "fp")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     most_bits: int = 3) -> DataFrame:
    """The group of every row among near copies: id, ``fingerprint`` and ``component_id``.

    Rows are linked where their fingerprints differ in at most ``most_bits`` bits (up to
    ``BLOCKS - 1``), and a group is all that links reach; ``component_id`` is its
    smallest id, or null if none has an id. A text with fewer words than a shingle counts as one shingle, and
    texts without words, null ones included, have fingerprint zero. Repeated rows each
    give a row; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(row_key(id_col).alias("key"), F.col(text_col).alias("text"))
    return _grouped(rows, shingle, most_bits).select(
        F.col("key.id").cast(kind).alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").cast(kind).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     most_bits: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies: that with the smallest id."""
    rows = numbered(docs, id_col)
    texts = rows.select("key", F.col("row")[text_col].alias("text"))
    dropped = _grouped(texts, shingle, most_bits).where("key != first").select("key.at")
    return rows.select("key.at", "row").join(dropped, "at", "left_anti").select("row.*")
