"""Streaming jobs: stop part-way, resume, and end with the batch answer."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from partweave.operators import words
from partweave.plans import jobs
from partweave.streaming import jobs as streaming


def split_table(src: str, dst: str, pieces: int, repeat_first: bool = True) -> None:
    """Write a table as several Parquet files (the first again at the end) to stream in batches."""
    table = pq.read_table(src)
    os.makedirs(dst)
    step = max(1, -(-table.num_rows // pieces))
    chunks = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    if repeat_first:
        chunks.append(chunks[0])  # a whole batch of copies arriving late
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(dst, f"part-{i:03d}.parquet"))


def run_in_two_goes(spark, start, source, first_batches):
    """Process some batches, stop, then resume from the checkpoint until done."""
    q = start(source(1))
    while len(q.recentProgress) < first_batches and q.isActive:
        q.awaitTermination(0.5)
    q.stop()
    q = start(source(None))
    q.awaitTermination()
    assert q.exception() is None


def test_word_count_resumes_without_double_counting(spark, sf0001, scratch):
    src = os.path.join(scratch, "lines")
    split_table(os.path.join(sf0001, "text_lines.parquet"), src, 4)
    schema = spark.read.parquet(src).schema
    checkpoint = os.path.join(scratch, "cp")

    def source(n):
        return streaming.word_count_updates(streaming.folder_stream(spark, src, schema, n))

    run_in_two_goes(spark, lambda df: streaming.start_counts(df, checkpoint), source, 2)
    got = sorted(tuple(r) for r in streaming.current_counts(spark, checkpoint).select("word", "count").collect())
    want = sorted(tuple(r) for r in words.word_count(spark.read.parquet(src)).collect())
    assert got == want


@pytest.mark.parametrize("segment_records", [1_000_000, 3])
def test_split_by_key_appends_each_record_once(spark, sf0001, scratch, segment_records):
    src = os.path.join(scratch, "records")
    split_table(os.path.join(sf0001, "key_records.parquet"), src, 3)
    schema = spark.read.parquet(src).schema
    out, state, cp = (os.path.join(scratch, x) for x in ("out", "state", "cp"))

    def source(n):
        return streaming.folder_stream(spark, src, schema, n)

    def start(df):
        return streaming.start_split_by_key(df, out, state, cp, segment_records=segment_records)

    run_in_two_goes(spark, start, source, 1)
    result = {r["k"]: r for r in streaming.split_by_key_result(spark, state).collect()}
    batch = {r["k"]: r for r in jobs.split_by_key(spark.read.parquet(src), os.path.join(scratch, "b"),
                                                  os.path.join(scratch, "bq"), os.path.join(scratch, "bn")).collect()}
    assert set(result) == set(batch)
    for k, row in batch.items():
        assert result[k]["record_count"] == row["rows"]
        assert result[k]["size_bytes"] == row["size_bytes"]
    # joined segments hold exactly the batch files' lines
    joined = {r["k"]: r["file_name"] for r in streaming.join_segments(spark, state, os.path.join(scratch, "joined")).collect()}
    assert joined == {k: r["file_name"] for k, r in batch.items()}
    for name in joined.values():
        with open(os.path.join(scratch, "joined", name), "rb") as a, open(os.path.join(scratch, "b", name), "rb") as b:
            assert sorted(a.read().split(b"\n")) == sorted(b.read().split(b"\n"))


def test_merge_stream_matches_batch_reassembly(spark, sf0001, scratch):
    src = os.path.join(scratch, "files")
    split_table(os.path.join(sf0001, "part_files.parquet"), src, 3)
    schema = spark.read.parquet(src).schema
    out, state, cp = (os.path.join(scratch, x) for x in ("out", "state", "cp"))

    def source(n):
        return streaming.folder_stream(spark, src, schema, n)

    def start(df):
        return streaming.start_merge_parts(df, out, state, cp)

    run_in_two_goes(spark, start, source, 1)
    got = sorted(tuple(r) for r in streaming.merge_parts_result(spark, state).collect())
    batch = jobs.reassemble_parts(spark.read.parquet(src), os.path.join(scratch, "b"), os.path.join(scratch, "q"))
    want = sorted(tuple(r) for r in batch.select("file_name", "part_count", "size_bytes", "md5").collect())
    assert got == want
    aside = sorted(r["path"] for r in streaming.misnamed_parts(spark, state).collect())
    assert aside == sorted(r["path"] for r in spark.read.parquet(os.path.join(scratch, "q")).collect())
    with open(os.path.join(out, want[0][0]), "rb") as fh:
        assert len(fh.read()) == want[0][2]


# ---------------------------------------------------------------- tables stored as folders of files


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.UTC)


def store_in_pieces(folder: str, name: str, columns: list[tuple], rows: list[tuple]) -> None:
    """Write ``<name>.parquet`` as a folder that holds one file for each row."""
    schema = pa.schema(columns)
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    for i, row in enumerate(rows):
        piece = pa.Table.from_pylist([dict(zip(schema.names, row, strict=True))], schema)
        pq.write_table(piece, os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet"))


TIME = pa.timestamp("us", tz="UTC")
PART_FILES = [("path", pa.string()), ("content", pa.string()), ("size_bytes", pa.int64()), ("modified_at", TIME)]


def test_arrivals_of_a_table_in_several_files(spark, scratch):
    store_in_pieces(scratch, "part_files", PART_FILES, [
        ("/in/1_a.txt", "ab", 2, at(1, 5, 10)), ("/in/1_b.txt", "c", 1, at(1, 5, 50)), ("/in/1_a.txt", "ab", 2, at(1, 5, 10)),
        ("/in/_hidden.txt", "d", 1, at(1, 5)), ("/in/2_a.txt", None, 7, at(2, 0))])
    got = streaming.stream_arrivals_hourly(spark, scratch).selectExpr("date_format(window_start, 'd H')", "file_count", "size_bytes")
    assert sorted(tuple(r) for r in got.collect()) == [("1 5", 2, 3), ("2 0", 1, 7)]


def test_complete_chunks_of_a_table_in_several_files(spark, scratch):
    specs = [("spec_id", pa.int64()), ("chunk_count", pa.int32()), ("part_ids", pa.list_(pa.string()))]
    landings = [("path", pa.string()), ("delivery_id", pa.int64()), ("spec_id", pa.int64()), ("size_bytes", pa.int64()), ("modified_at", TIME)]
    store_in_pieces(scratch, "gen_specs", specs, [(1, 2, ["a", "b"])])
    store_in_pieces(scratch, "spec_landings", landings, [
        ("/in/1_a.txt", 5, 1, 2, at(1, 7)), ("/in/2_a.txt", 5, 1, 2, at(1, 8)), ("/in/1_b.txt", 5, 1, 2, at(1, 9)), ("/in/retry/1_b.txt", 5, 1, 2, at(1, 6))])
    got = streaming.stream_complete_chunks(spark, scratch).selectExpr("spec_id", "delivery_id", "chunk", "date_format(completed_at, 'd H')")
    assert [tuple(r) for r in got.collect()] == [(1, 5, "1", "1 7")]


KEY_RECORDS = [("record_id", pa.int64()), ("k", pa.string()), ("body", pa.string()), ("logged_at", TIME)]
RECORDS = [(1, "A", "x", at(1, 5, 10)), (2, "A", "b", at(1, 5, 50)), (3, "a", "", at(1, 5)), (1, "A", "x", at(1, 5, 10)), (4, None, "y", at(1, 5)),
           (5, "A", None, at(2, 0)), (6, "..", "z", at(2, 0))]


def test_key_counts_of_a_table_in_several_files(spark, scratch):
    store_in_pieces(scratch, "key_records", KEY_RECORDS, RECORDS)
    got = streaming.stream_key_counts_hourly(spark, scratch).selectExpr("k", "date_format(window_start, 'd H')", "record_count")
    assert sorted(tuple(r) for r in got.collect()) == [("..", "2 0", 1), ("A", "1 5", 2), ("A", "2 0", 1), ("a", "1 5", 1)]


def test_merge_of_a_table_in_several_files(spark, scratch):
    store_in_pieces(scratch, "part_files", PART_FILES, [
        ("/in/1_b.txt", "late", 4, at(1, 6)), ("/in/1_a.txt", "ab", 2, at(1, 5)), ("/in/1_b.log", "c", 1, at(1, 5)), ("/in/1_a.txt", "ab", 2, at(1, 5)),
        ("/in/notes.txt", "d", 1, at(1, 5)), ("/in/2_a.txt", "é", 2, at(2, 0))])
    got = sorted(tuple(r) for r in streaming.stream_merge_parts(spark, scratch).collect())
    assert got == [("1_abc.log", 2, 4, hashlib.md5(b"abc\n").hexdigest()), ("2_abc.log", 1, 3, hashlib.md5("é\n".encode()).hexdigest())]


def test_split_of_a_table_in_several_files(spark, scratch):
    store_in_pieces(scratch, "key_records", KEY_RECORDS, RECORDS)
    got = sorted(tuple(r) for r in streaming.stream_split_by_key(spark, scratch).collect())
    assert got == [("A", 2, 4, hashlib.md5(b"b\nx\n").hexdigest()), ("a", 1, 1, hashlib.md5(b"\n").hexdigest())]


def test_split_reads_only_the_columns_it_writes(spark, scratch, capsys):
    store_in_pieces(scratch, "key_records", KEY_RECORDS, [(1, "a", "x", at(1, 0)), (1, "a", "x", at(1, 0))])
    out, state, checkpoint = (os.path.join(scratch, x) for x in ("out", "state", "checkpoint"))
    query = streaming.start_split_by_key(streaming.table_stream(spark, scratch, "key_records"), out, state, checkpoint)
    query.awaitTermination()
    query.explain()
    assert "ReadSchema: struct<record_id:bigint,k:string,body:string>" in capsys.readouterr().out


def test_split_result_reads_each_line_once(spark, scratch, monkeypatch):
    store_in_pieces(scratch, "key_records", KEY_RECORDS, [
        (1, "a", "x", at(1, 0)), (2, "a", "", at(1, 0)), (3, "b", None, at(1, 0)), (4, None, "z", at(1, 0)),
        (5, "b", "w", at(1, 0)), (5, "b", "w", at(1, 0))])
    read, store = spark.sparkContext.accumulator(0), streaming.store_table

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(streaming, "store_table", lambda df, label: store(df, label).mapInArrow(count, df.schema))
    got = sorted(tuple(r) for r in streaming.stream_split_by_key(spark, scratch).collect())
    assert got == [("a", 2, 3, hashlib.md5(b"\nx\n").hexdigest()), ("b", 1, 2, hashlib.md5(b"w\n").hexdigest())]
    assert read.value == 3


def test_word_count_of_a_table_in_several_files(spark, scratch):
    store_in_pieces(scratch, "text_lines", [("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())], [
        ("/in/a", 1, "b a  b"), ("/in/a", 2, ""), ("/in/b", 1, "a"), ("/in/a", 1, "b a  b"), ("/in/b", 2, None)])
    assert sorted(tuple(r) for r in streaming.stream_word_count(spark, scratch).collect()) == [("", 2), ("a", 2), ("b", 2)]
