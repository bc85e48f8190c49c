"""Column expressions against hand-worked examples and brute-force Python."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partweave.functions import hashing, names, text


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def java_split_space(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens dropped, nothing at all for all-spaces."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h


@pytest.mark.parametrize("line,tokens", [
    ("to be or not to be", ["to", "be", "or", "not", "to", "be"]),
    (" to  go ", ["", "to", "", "go"]),
    ("", [""]),
    ("   ", []),
    ("Be be,", ["Be", "be,"]),
    ("a\tb", ["a\tb"]),
    ("x\u00a0y z", ["x\u00a0y", "z"]),
])
def test_space_tokens(spark, line, tokens):
    assert one(spark, text.space_tokens, line) == tokens


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\u00e9", max_size=12), min_size=1, max_size=8))
def test_space_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r["t"] for r in df.select(text.space_tokens("v").alias("t")).collect()]
    assert got == [java_split_space(x) for x in lines]


@pytest.mark.parametrize("path,valid,chunk,part,count", [
    ("/d/1_a.txt", True, "1", "a", 2), ("/d/1_a", True, "1", "a", 2), ("/d/1_a_", True, "1", "a", 2),
    ("/d/1_a.b.txt", True, "1", "a.b", 2), ("/d/1_.txt", True, "1", "", 2),
    ("/d/v1.2_a.txt", True, "v1.2", "a", 2), ("/d/7_a.txt.gz", True, "7", "a.txt", 2),
    ("/d/7 copy_a.txt", True, "7 copy", "a", 2), ("/my_d/1_a.txt", True, "1", "a", 2),
    ("/d/1_", False, None, None, 1), ("/d/1__a.txt", False, None, None, 3),
    ("/d/1_a_b.txt", False, None, None, 3), ("/d/x.txt", False, None, None, 1),
    ("/d/notes-7.txt", False, None, None, 1), ("c:\\d\\4_b.log", True, "4", "b", 2),
])
def test_strict_parse(spark, path, valid, chunk, part, count):
    df = spark.createDataFrame([(path,)], "path string").select(names.basename("path").alias("n"))
    row = df.select(names.is_valid_part_name("n").alias("valid"), names.strict_chunk("n").alias("chunk"),
                    names.strict_part("n").alias("part"), names.field_count("n").alias("fc")).first()
    assert (row["valid"], row["chunk"], row["part"], row["fc"]) == (valid, chunk, part, count)


@pytest.mark.parametrize("path,key", [
    ("/d/1_a.txt", "1"), ("/d/1_a.b.txt", "1"), ("/d/v1.2_a.txt", "v1.2"), ("/d/1__a.txt", "1"),
    ("/d/x.txt", "x.txt"), ("/my_d/1_a.txt", "my"), ("hdfs://h/landing/parts/12_a.txt", "12"),
    ("file:///srv/ingest/drop/12_3.txt", "12"),
])
def test_lenient_key(spark, path, key):
    assert one(spark, names.lenient_key, path) == key


@pytest.mark.parametrize("key,h,bucket", [
    ("", 0, 0), ("1", 49, 9), ("10", 1567, 7), ("81", 1785, 5), ("abcdef", 2870581347, 9),
    ("polygenelubricants", 2147483648, 0), ("\U0001F600", 1772899, 9),
])
def test_java_hash_and_bucket(spark, key, h, bucket):
    df = spark.createDataFrame([(key,)], "k string")
    row = df.select(hashing.java_string_hash("k").alias("h"), hashing.java_bucket("k", 10).alias("b")).first()
    assert (row["h"], row["b"]) == (h, bucket)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=10), min_size=1, max_size=6))
def test_java_hash_matches_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["h"] for r in df.select(hashing.java_string_hash("k").alias("h")).collect()]
    assert got == [java_hash(k) for k in keys]


def test_utf16_units(spark):
    assert one(spark, text.utf16_units, "a\u00e9\U0001F600") == ["0061", "00E9", "D83D", "DE00"]
    assert one(spark, text.code_points, "a\u00e9\U0001F600") == ["a", "\u00e9", "\U0001F600"]
    assert one(spark, text.code_points, "") == []


@pytest.mark.parametrize("content,lines", [
    ("a\nb\n", ["a", "b"]), ("a\r\nb", ["a", "b"]), ("a\rb\r\r", ["a", "b", ""]),
    ("", []), ("\n", [""]), ("x", ["x"]), ("\ufeffhead\n", ["\ufeffhead"]),
])
def test_text_lines(spark, content, lines):
    assert one(spark, text.text_lines, content) == lines


def test_unsafe_names(spark):
    df = spark.createDataFrame([(None,), ("",), (".",), ("..",), ("x/y",), ("a b",), ("B\t",)], "k string")
    got = [r["r"] for r in df.select(names.unsafe_name_reason("k").alias("r")).collect()]
    assert got == ["null", "empty", "dot", "dot", "slash", None, None]
