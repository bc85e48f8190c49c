"""The named-file writer: exact bytes, naming rules, existing outputs and retries."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from partweave.sinks.named_files import MAX_NAME_BYTES, stream_digest, stored_name_fn, write_named_files


def read(path):
    with open(path, "rb") as fh:
        return fh.read()


def test_files_hold_exact_bytes_and_success_marker(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([("k1", 2, "b"), ("k1", 1, "a"), ("k2", 1, "A\n")], "name string, o int, p string")
    manifest = write_named_files(df, out, "name", "p", ["o"], file_terminator=b"\n")
    assert read(f"{out}/k1") == b"ab\n"
    assert read(f"{out}/k2") == b"A\n\n"
    assert os.path.exists(f"{out}/_SUCCESS")
    assert not os.path.exists(f"{out}/_temporary")
    rows = {r["name"]: (r["rows"], r["size_bytes"], r["md5"]) for r in manifest.collect()}
    assert rows["k1"] == (2, 3, hashlib.md5(b"ab\n").hexdigest())


def test_existing_folder_fails_before_writing(spark, scratch):
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    df = spark.createDataFrame([("k", "x")], "name string, p string")
    with pytest.raises(FileExistsError):
        write_named_files(df, out, "name", "p")
    assert os.listdir(out) == []


def test_never_overwrite_an_existing_file(spark, scratch):
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    with open(f"{out}/k", "wb") as fh:
        fh.write(b"old")
    df = spark.createDataFrame([("k", "new"), ("j", "other")], "name string, p string")
    with pytest.raises(Exception):
        write_named_files(df, out, "name", "p", folder_exists="ok", file_exists="error")
    assert read(f"{out}/k") == b"old"
    assert not os.path.exists(f"{out}/j")


def test_replace_swaps_the_old_file(spark, scratch):
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    with open(f"{out}/k", "wb") as fh:
        fh.write(b"line1\npartial")
    df = spark.createDataFrame([("k", "line2")], "name string, p string")
    write_named_files(df, out, "name", "p", row_terminator=b"\n",
                      folder_exists="ok", file_exists="replace", publish_success=False)
    assert read(f"{out}/k") == b"line2\n"


def test_stale_staging_of_another_run_is_ignored(spark, scratch):
    # a staged file of a stopped run, made up for the test
    out = os.path.join(scratch, "out")
    os.makedirs(f"{out}/_temporary/0/attempt_x")
    with open(f"{out}/_temporary/0/attempt_x/k", "wb") as fh:
        fh.write(b"stale")
    df = spark.createDataFrame([("k", "fresh")], "name string, p string")
    write_named_files(df, out, "name", "p", folder_exists="ok", publish_success=False)
    assert read(f"{out}/k") == b"fresh"
    assert read(f"{out}/_temporary/0/attempt_x/k") == b"stale"


def test_unsafe_names_are_rejected(spark, scratch):
    for bad in ("", ".", "..", "a/b"):
        df = spark.createDataFrame([(bad, "x")], "name string, p string")
        with pytest.raises(Exception):
            write_named_files(df, os.path.join(scratch, f"o{len(bad)}{bad.count('/')}"), "name", "p")


def test_long_names_are_shortened_but_reported(spark, scratch):
    out = os.path.join(scratch, "out")
    name = "k" * 300
    df = spark.createDataFrame([(name, "x")], "name string, p string")
    row = write_named_files(df, out, "name", "p").first()
    assert row["name"] == name
    stored = stored_name_fn()(name)
    assert len(stored.encode()) <= MAX_NAME_BYTES and stored == row["stored_name"]
    assert read(f"{out}/{stored}") == b"x"


def test_utf16_payload(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([("1.txt", "A\n")], "name string, p string")
    write_named_files(df, out, "name", F.encode("p", "UTF-16BE"))
    assert read(f"{out}/1.txt") == bytes.fromhex("0041000A")


def test_digest_distinct_on_and_repeats(spark):
    df = spark.createDataFrame([("g", "p1", "x"), ("g", "p1", "x"), ("g", "p2", "x"), ("g", "p3", "y")],
                               "g string, path string, c string")
    by_path = stream_digest(df, ["g"], ["path"], "c", distinct_on="path").first()
    assert (by_path["rows"], by_path["md5"]) == (3, hashlib.md5(b"xxy").hexdigest())
    by_content = stream_digest(df, ["g"], ["c"], "c", skip_repeats=True).first()
    assert (by_content["rows"], by_content["md5"]) == (2, hashlib.md5(b"xy").hexdigest())


def test_generated_file_rows_spread_over_partitions(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.range(0, 200).select(F.concat(F.lit("f"), (F.col("id") % 20).cast("string")).alias("name"),
                                    F.col("id").cast("string").alias("p"), "id")
    manifest = write_named_files(df, out, "name", "p", ["id"], row_terminator=b",", num_partitions=7)
    assert manifest.count() == 20
    assert read(f"{out}/f3") == ",".join(str(i) for i in range(3, 200, 20)).encode() + b","


def test_empty_input_writes_only_the_marker(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([], "name string, p string")
    assert write_named_files(df, out, "name", "p").count() == 0
    assert sorted(os.listdir(out)) == ["_SUCCESS"]
