"""Merge orders, winners and digests on small listings built here."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partweave.operators import merge

SCHEMA = "path string, content string, size_bytes long, modified_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def listing(spark, files):
    rows = [(p, c, len((c or "").encode()), T0) for p, c in files]
    return spark.createDataFrame(rows, SCHEMA)


MODE_CASES = [
    # (files, by_content, by_part, all)
    ([("/d/1_a.txt", "A"), ("/d/1_b.txt", "B"), ("/d/1_c.txt", "C")], "ABC", "ABC", "ABC"),
    ([("/d/2_a.txt", "z"), ("/d/2_b.txt", "m"), ("/d/2_c.txt", "a")], "amz", "zma", "zma"),
    ([("/d/3_a.txt", "x"), ("/d/3_b.txt", "x"), ("/d/3_c.txt", "y")], "xy", "xxy", "xxy"),
    ([("/d/4_1.txt", "p"), ("/d/4_2.txt", "q"), ("/d/4_10.txt", "r")], "pqr", "prq", "prq"),
    ([("/d/5_a.log", "L"), ("/d/5_a.txt", "T"), ("/d/5_b.txt", "B")], "BL", "LB", "LTB"),
]


def md5(s: str) -> str:
    return hashlib.md5(s.encode()).hexdigest()


@pytest.mark.parametrize("files,by_content,by_part,all_", MODE_CASES)
def test_merge_modes(spark, files, by_content, by_part, all_):
    # a repeated listing row, a hidden file and a badly named file never change the result
    extra = [files[0], ("/d/_hidden_a.txt", "H"), ("/d/9_a_b.txt", "Q")]
    df = listing(spark, files + extra)
    for mode, text in (("by_content", by_content), ("by_part", by_part), ("all", all_)):
        rows = merge.merge_digest(df, mode).collect()
        assert [(r["md5"], r["size_bytes"]) for r in rows] == [(md5(text), len(text.encode()))], mode


def test_utf16_order_differs_only_for_mixed_planes(spark):
    # U+1F600 sorts after U+FF21 by code point but before it by UTF-16 units
    df = listing(spark, [("/d/1_a.txt", "Ａ"), ("/d/1_b.txt", "\U0001F600")])
    cp = merge.merge_digest(df, "by_content").first()["md5"]
    u16 = merge.merge_digest(df, "by_content", utf16_order=True).first()["md5"]
    assert cp == md5("Ａ\U0001F600")
    assert u16 == md5("\U0001F600Ａ")


def test_dedup_winner_and_null_content(spark):
    df = listing(spark, [("/x/7_a.txt", "late"), ("/a/7_a.txt", None), ("/a/7_a.log", "log")])
    rows = merge.dedup_parts(df).collect()
    assert [(r["path"], r["content"], r["file_count"]) for r in rows] == [("/a/7_a.log", "log", 3)]


def test_group_parts_sorted_as_text_with_repeats(spark):
    df = listing(spark, [("/d/1_2.txt", "x"), ("/d/1_10.txt", "y"), ("/e/1_2.txt", "z"), ("/d/1_1.txt", "w")])
    row = merge.group_parts(df).first()
    assert (row["file_count"], row["parts"]) == (4, ["1", "10", "2", "2"])


@settings(max_examples=15, deadline=None)
@given(st.text(min_size=0, max_size=60), st.lists(st.integers(0, 60), max_size=6))
def test_split_then_merge_by_part_round_trips(spark, text, cuts):
    cuts = sorted(set(c for c in cuts if c <= len(text)))
    bounds = [0] + cuts + [len(text)]
    pieces = [text[a:b] for a, b in zip(bounds, bounds[1:])]
    files = [(f"/d/9_{i:03d}.txt", p) for i, p in enumerate(pieces)]
    rows = merge.merge_digest(listing(spark, files), "by_part").collect()
    assert [r["md5"] for r in rows] == [md5(text)]


@pytest.mark.parametrize("mode", ["by_part", "by_content", "all"])
@pytest.mark.parametrize("utf16", [False, True])
def test_cut_chunks_digest_the_same(spark, sf0001, mode, utf16):
    import os
    if utf16 and mode != "by_content":
        pytest.skip("UTF-16 order applies to the content order only")
    files = spark.read.parquet(os.path.join(sf0001, "part_files.parquet"))
    whole = merge.merge_digest(files, mode, utf16_order=utf16, terminator=b"\n")
    cut = merge.merge_digest(files, mode, utf16_order=utf16, terminator=b"\n", slice_bytes=50)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in whole.collect())


def test_cut_content_merge_keeps_distinct_contents_once(spark):
    # made-up parts: the hot chunk repeats contents across many parts
    files = [(f"/d/9_{i:03d}.txt", ("same-prefix-" * 4) + str(i % 7)) for i in range(60)]
    df = listing(spark, files)
    whole = merge.merge_digest(df, "by_content").first()
    cut = merge.merge_digest(df, "by_content", slice_bytes=100).first()
    text = "".join(sorted({c for _, c in files}))
    assert (cut["rows"], cut["md5"]) == (whole["rows"], whole["md5"]) == (7, md5(text))
