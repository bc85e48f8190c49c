"""End-to-end jobs writing real files, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from partweave.plans import jobs
from partweave.sinks.named_files import storable_name

SCHEMA = "path string, content string, size_bytes long, modified_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def listing(spark, files):
    return spark.createDataFrame([(p, c, len((c or "").encode()), T0) for p, c in files], SCHEMA)


def read(path):
    with open(path, "rb") as fh:
        return fh.read()


def test_merge_parts_bytes(spark, scratch):
    df = listing(spark, [("/d/1_a.txt", "A"), ("/d/2_a.txt", "A\n"), ("/d/3_a.txt", ""), ("/d/3_b.txt", None),
                         ("/d/_skip_a.txt", "x")])
    out = os.path.join(scratch, "out")
    manifest = {r["file_name"]: r for r in jobs.merge_parts(df, out).collect()}
    assert read(f"{out}/1_abc.log") == b"A\n"
    assert read(f"{out}/2_abc.log") == b"A\n\n"
    assert read(f"{out}/3_abc.log") == b"\n"
    assert manifest["2_abc.log"]["md5"] == hashlib.md5(b"A\n\n").hexdigest()
    assert os.path.exists(f"{out}/_SUCCESS")


def test_strict_merge_fails_on_bad_name_and_writes_nothing(spark, scratch):
    df = listing(spark, [("/d/1_a.txt", "A"), ("/d/1_a_b.txt", "B")])
    out = os.path.join(scratch, "out")
    with pytest.raises(jobs.BadPartNameError):
        jobs.merge_parts(df, out)
    assert not os.path.exists(out)


def test_strict_merge_fails_when_folder_exists(spark, scratch):
    df = listing(spark, [("/d/1_a.txt", "A")])
    with pytest.raises(FileExistsError):
        jobs.merge_parts(df, scratch)


def test_glob_merge_requires_a_match(spark, scratch):
    df = listing(spark, [("/d/1_d.txt", "A")])
    with pytest.raises(FileNotFoundError):
        jobs.merge_glob(df, os.path.join(scratch, "out"))


def test_reassemble_quarantines_and_orders_by_part(spark, scratch):
    df = listing(spark, [("/d/4_1.txt", "p"), ("/d/4_2.txt", "q"), ("/d/4_10.txt", "r"), ("/d/7__a.txt", "x")])
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "q")
    rows = jobs.reassemble_parts(df, out, quarantine).collect()
    assert [(r["file_name"], r["part_count"]) for r in rows] == [("4_abc.log", 3)]
    assert read(f"{out}/4_abc.log") == b"prq\n"
    q = spark.read.parquet(quarantine).collect()
    assert [(r["file_name"], r["field_count"]) for r in q] == [("7__a.txt", 3)]


def test_utf16_merge_places_keys_by_bucket(spark, scratch):
    # an underscore in a folder name takes over the lenient key
    df = listing(spark, [("/d/1_a.txt", "A\n"), ("/d/1_b.txt", "B"), ("/my_d/5_c.txt", "C"), ("/d/2_d.txt", "no")])
    out = os.path.join(scratch, "out")
    rows = {r["file_name"]: r for r in jobs.merge_utf16(df, out).collect()}
    assert set(rows) == {"1.txt", "my.txt"}
    assert read(f"{out}/1.txt") == "A\nB".encode("utf-16-be")
    assert rows["1.txt"]["bucket"] == 9
    with pytest.raises(Exception):
        jobs.merge_utf16(df, out)  # never overwrites
    assert read(f"{out}/1.txt") == "A\nB".encode("utf-16-be")


def test_two_sinks_share_one_merge(spark, scratch):
    df = listing(spark, [("/d/1_a.txt", "A"), ("/d/1_b.txt", "\U0001F600")])
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    row = jobs.merge_two_sinks(df, a, b).first()
    assert read(f"{a}/1") == "A\U0001F600\n".encode()
    assert read(f"{b}/1.txt") == "A\U0001F600".encode("utf-16-be")
    assert row["utf16_size"] == 6


def test_split_by_key(spark, scratch):
    rows = [(3, "k", 1, "c", T0), (1, "k", 1, "a", T0), (1, "k", 1, "a", T0), (2, "j", 1, None, T0),
            (4, "x/y", 1, "q", T0), (5, None, 1, "n", T0), (6, "ü" * 200, 1, "z", T0)]
    df = spark.createDataFrame(rows, "record_id long, k string, v int, body string, logged_at timestamp")
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "q")
    manifest = {r["k"]: r for r in jobs.split_by_key(df, out, quarantine, f"{scratch}/names").collect()}
    assert read(f"{out}/k") == b"a\nc\n"
    long = manifest["ü" * 200]
    assert len(long["file_name"].encode()) <= 255 and read(f"{out}/{long['file_name']}") == b"z\n"
    assert manifest["k"]["rows"] == 2 and set(manifest) == {"k", "ü" * 200}
    names = {r["k"]: r["file_name"] for r in spark.read.parquet(f"{scratch}/names").collect()}
    assert names == {k: r["file_name"] for k, r in manifest.items()} and names["k"] == "k"
    q = sorted((r["record_id"], r["reason"]) for r in spark.read.parquet(quarantine).collect())
    assert q == [(4, "slash"), (5, "null")]


def test_keys_that_share_a_file_name_are_an_error(spark, scratch):
    long = "k" * 300
    short = spark.createDataFrame([(long,)], "k string").select(storable_name("k")).first()[0]
    rows = [(1, long, "a"), (2, short, "b")]
    with pytest.raises(ValueError, match="share the file name"):
        jobs.split_by_key(spark.createDataFrame(rows, "record_id long, k string, body string"), f"{scratch}/out",
                          f"{scratch}/q", f"{scratch}/names")
    assert not os.path.exists(f"{scratch}/out")


def test_bad_names_are_set_aside_before_a_strict_merge(spark, scratch):
    rows = [("/in/1_a.txt", "x", 1, T0), ("/in/1__b.txt", "y", 1, T0), ("/in/notes.txt", "z", 1, T0), ("/in/_b", "h", 1, T0)]
    files = spark.createDataFrame(rows, "path string, content string, size_bytes long, modified_at timestamp")
    good = jobs.set_aside_bad_names(files, f"{scratch}/q")
    assert {r["path"] for r in spark.read.parquet(f"{scratch}/q").collect()} == {"/in/1__b.txt", "/in/notes.txt"}
    assert [r["file_name"] for r in jobs.merge_parts(good, f"{scratch}/out").collect()] == ["1_abc.log"]
    letters = jobs.set_aside_bad_names(files, f"{scratch}/q2", glob=True)
    assert {r["path"] for r in spark.read.parquet(f"{scratch}/q2").collect()} == {"/in/1__b.txt"}
    assert [r["file_name"] for r in jobs.merge_glob(letters, f"{scratch}/out2").collect()] == ["1"]


def test_generators_write_spec_sized_files(spark, scratch):
    specs = spark.createDataFrame(
        [(1, "numbers", 2, ["a", "b"], 3, 2, ".txt"), (2, "labels", 2, ["x"], None, None, "")],
        "spec_id long, layout string, chunk_count int, part_ids array<string>, lines_per_part int, "
        "repeats_per_line int, extension string")
    out = os.path.join(scratch, "out")
    numbers = {r["file_name"]: r for r in jobs.generate_number_parts(specs, out).collect()}
    assert read(f"{out}/1/2_b.txt") == b"4 4\n5 5\n6 6\n"
    assert set(numbers) == {"1_a.txt", "1_b.txt", "2_a.txt", "2_b.txt"}
    labels = jobs.generate_label_parts(specs, out).collect()
    assert read(f"{out}/2/2_x") == b"2_x\n" and len(labels) == 2
    with pytest.raises(Exception):
        jobs.generate_label_parts(specs, out)  # files exist already


def test_frequent_word_chars_job(spark, capsys):
    lines = ["to be or not to be", " to  go ", "", "   ", "Be be,"]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "path string, line_no long, line string")
    rows = sorted((r["ch"], r["n"]) for r in jobs.frequent_word_chars_job(df, 2).collect())
    assert rows == [("b", 1), ("e", 1), ("o", 1), ("t", 1)]
    assert capsys.readouterr().out.strip() == "[(b,1), (e,1), (o,1), (t,1)]"
    with pytest.raises(TypeError):
        jobs.frequent_word_chars_job(df, "2")


def test_concat_directory_keeps_sources(spark, scratch):
    df = listing(spark, [("/a/_h.txt", "h"), ("/a/2.txt", "b"), ("/a/1.txt", "a"), ("/b/x", None)])
    out = os.path.join(scratch, "out")
    rows = {r["folder"]: r for r in jobs.concat_directory(df, out).collect()}
    assert rows["/a/"]["md5"] == hashlib.md5(b"abh").hexdigest() and rows["/a/"]["rows"] == 3
    assert read(f"{out}/%2Fa%2F") == b"abh"


def _manifest(rows, key="file_name"):
    return sorted((r[key], r["size_bytes"], r["md5"]) for r in rows)


@pytest.mark.parametrize("mode", ["by_part", "all", "by_content"])
def test_cut_chunks_write_the_same_files(spark, sf0001, scratch, mode):
    files = spark.read.parquet(os.path.join(sf0001, "part_files.parquet"))
    whole = jobs.merge_parts(files, os.path.join(scratch, "w"), mode=mode, strict=False)
    cut = jobs.merge_parts(files, os.path.join(scratch, "c"), mode=mode, strict=False, slice_bytes=40)
    assert _manifest(cut.collect()) == _manifest(whole.collect())
    for name, _, _ in _manifest(whole.collect()):
        assert read(os.path.join(scratch, "c", name)) == read(os.path.join(scratch, "w", name))
    assert not os.path.exists(os.path.join(scratch, "c", "_temporary"))


def test_long_generated_files_are_cut(spark, scratch):
    specs = spark.createDataFrame([(1, "numbers", 2, ["a", "b"], 7, 2, ""), (2, "numbers", 1, ["a"], 0, 1, "")],
                                  "spec_id long, layout string, chunk_count int, part_ids array<string>, "
                                  "lines_per_part int, repeats_per_line int, extension string")
    jobs.generate_number_parts(specs, f"{scratch}/cut", slice_lines=3)
    assert read(f"{scratch}/cut/1/2_b") == b"".join(b"%d %d\n" % (n, n) for n in range(8, 15))
    assert read(f"{scratch}/cut/1/1_a") == b"".join(b"%d %d\n" % (n, n) for n in range(1, 8))
    assert read(f"{scratch}/cut/2/1_a") == b""


def test_cut_keys_split_the_same(spark, sf0001, scratch):
    records = spark.read.parquet(os.path.join(sf0001, "key_records.parquet"))
    whole = jobs.split_by_key(records, os.path.join(scratch, "w"), os.path.join(scratch, "wq"), os.path.join(scratch, "wn"))
    cut = jobs.split_by_key(records, os.path.join(scratch, "c"), os.path.join(scratch, "cq"), os.path.join(scratch, "cn"),
                            slice_records=3)
    assert _manifest(cut.collect(), "k") == _manifest(whole.collect(), "k")


def test_cut_folders_concatenate_the_same(spark, sf0001, scratch):
    files = spark.read.parquet(os.path.join(sf0001, "part_files.parquet"))
    whole = jobs.concat_directory(files, os.path.join(scratch, "w"))
    cut = jobs.concat_directory(files, os.path.join(scratch, "c"), slice_bytes=100)
    assert _manifest(cut.collect(), "folder") == _manifest(whole.collect(), "folder")


def test_resume_rewrites_only_unfinished_files(spark, scratch):
    # outputs and staged files of a stopped run, made up for the test
    from partweave.operators import audit
    from partweave.operators.merge import merge_digest
    df = listing(spark, [("/d/1_a.txt", "A"), ("/d/1_b.txt", "B"), ("/d/2_a.txt", "x"), ("/d/3_a.txt", "y")])
    out = os.path.join(scratch, "out")
    os.makedirs(os.path.join(out, "_temporary", "0", "attempt_1"))
    with open(os.path.join(out, "1_abc.log"), "wb") as fh:
        fh.write(b"AB\n")             # finished: right size
    with open(os.path.join(out, "2_abc.log"), "wb") as fh:
        fh.write(b"")                 # stopped half-way: wrong size
    with open(os.path.join(out, "_temporary", "0", "attempt_1", "3_abc.log"), "wb") as fh:
        fh.write(b"stale")            # staged by the stopped run
    prefix = "file:" + out + "/"
    listed = spark.createDataFrame(
        [(prefix + "1_abc.log", 3, T0), (prefix + "2_abc.log", 0, T0),
         (prefix + "_temporary/0/attempt_1/3_abc.log", 5, T0)],
        "path string, size_bytes long, modified_at timestamp")
    planned = merge_digest(df, "by_part", terminator=b"\n").select(
        F.concat("chunk", F.lit("_abc.log")).alias("file_name"), "size_bytes", "md5")
    plan = audit.resume_plan(planned, listed, prefix)
    actions = {r["file_name"]: r["action"] for r in plan.collect()}
    assert actions == {"1_abc.log": "keep", "2_abc.log": "write", "3_abc.log": "write"}
    before = os.stat(os.path.join(out, "1_abc.log")).st_mtime_ns
    written = sorted(r["file_name"] for r in jobs.resume_reassembly(df, out, plan).collect())
    assert written == ["2_abc.log", "3_abc.log"]
    assert read(f"{out}/2_abc.log") == b"x\n" and read(f"{out}/3_abc.log") == b"y\n"
    assert os.stat(os.path.join(out, "1_abc.log")).st_mtime_ns == before
    assert read(f"{out}/_temporary/0/attempt_1/3_abc.log") == b"stale"   # never published, never deleted
    assert os.path.exists(f"{out}/_SUCCESS")


def test_specs_with_zero_sizes(spark, scratch):
    from partweave.operators.generate import cross_chunk_parts
    specs = spark.createDataFrame([(1, "numbers", 0, ["a"], 2, 1, ""), (2, "numbers", 1, ["a", "b"], 0, 1, "")],
                                  "spec_id long, layout string, chunk_count int, part_ids array<string>, "
                                  "lines_per_part int, repeats_per_line int, extension string")
    assert [r.stem for r in cross_chunk_parts(specs).orderBy("stem").collect()] == ["1_a", "1_b"]
    manifest = jobs.generate_number_parts(specs, scratch).collect()
    assert sorted((r.spec_id, r.file_name, r.size_bytes) for r in manifest) == [(2, "1_a", 0), (2, "1_b", 0)]


def test_partition_hint_stays_out_of_the_session(spark, sf0001):
    from partweave.plans.queries import scan_min_partitions
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    assert scan_min_partitions(spark, sf0001, 7).count() > 0
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == before


def test_utf16_merges_cut_a_heavy_key_and_write_the_same_bytes(spark, scratch):
    # made-up files: most share the key of their folder
    rows = [(f"/in/big/9_{p}.txt/{i:02d}_{p}.txt", f"{p}{i}-", 4) for i in range(30) for p in "abc"] + [("/in/1_a.txt", "x", 1)]
    files = spark.createDataFrame(rows, "path string, content string, size_bytes long")
    columns = ["file_name", "rows", "size_bytes", "md5"]
    whole = jobs.merge_utf16(files, os.path.join(scratch, "w")).select(columns).collect()
    cut = jobs.merge_utf16(files, os.path.join(scratch, "c"), slice_bytes=40).select(columns).collect()
    assert sorted(cut) == sorted(whole) and max(r["rows"] for r in cut) > 10
    both = jobs.merge_two_sinks(files, os.path.join(scratch, "u8"), os.path.join(scratch, "u16"), slice_bytes=40)
    assert {(r["utf16_name"], r["utf16_md5"]) for r in both.collect()} == {(r["file_name"], r["md5"]) for r in whole}


@pytest.mark.parametrize("slice_bytes, range_bytes", [(None, 1 << 20), (700, 300)])
def test_real_folders_are_joined_byte_for_byte(spark, scratch, slice_bytes, range_bytes):
    files = {"in/b.txt": b"\xff\xfe" * 900, "in/.a": b"hidden", "in/_c.gz": b"\x1f\x8bnot packed", "in/d": b"", "in/sub/x": b"\r\n", "in/sub/z": b"y"}
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    found = {r["folder"]: r for r in jobs.join_folders(spark, f"{scratch}/in", f"{scratch}/out", slice_bytes, range_bytes).collect()}
    for folder in ("in/", "in/sub/"):
        joined = b"".join(files[n] for n in sorted(files) if os.path.dirname(n) + "/" == folder)
        row = found[f"file:{scratch}/{folder}"]
        assert (row["size_bytes"], row["md5"]) == (len(joined), hashlib.md5(joined).hexdigest())
    assert found[f"file:{scratch}/in/"]["file_count"] == 4 and len(found) == 2
    written = sorted(read(f"{scratch}/out/{n}") for n in os.listdir(f"{scratch}/out") if n != "_SUCCESS" and not n.startswith("."))
    assert written == sorted([b"hidden\x1f\x8bnot packed" + b"\xff\xfe" * 900, b"\r\ny"])
