"""Refreshing merged outputs, converting UTF-16 files, and generating and merging in one run."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from partweave.functions.names import basename
from partweave.operators.utf16 import file_states, utf16_to_utf8
from partweave.plans import jobs
from partweave.sources.byte_ranges import list_files
from partweave.sources.files import read_whole_files


def put(path: str, data: bytes, at: int | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    if at is not None:
        os.utime(path, (at, at))


def get(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def test_refresh_writes_what_changed_and_then_nothing(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    for name, data in {"1_a.txt": b"a", "1_b.txt": b"b", "2_a.txt": b"c", "3_a.txt": b"d", "notes.txt": b"x"}.items():
        put(f"{source}/{name}", data, at=1_000)
    put(f"{out}/1_abc.log", b"old\n", at=500)
    put(f"{out}/2_abc.log", b"kept as it is\n", at=1_000)
    put(f"{out}/3_abc.log", b"", at=2_000)

    def refresh():
        present = list_files(spark, out).withColumn("file_name", basename("path"))
        return {(r["file_name"], r["reason"], r["size_bytes"]) for r in jobs.refresh_merged(read_whole_files(spark, source), present, out).collect()}

    assert refresh() == {("1_abc.log", "outdated", 3), ("3_abc.log", "new", 2)}
    assert get(f"{out}/1_abc.log") == b"ab\n" and get(f"{out}/2_abc.log") == b"kept as it is\n"
    assert refresh() == set()


def valid_text(data: bytes) -> str | None:
    try:
        return data.decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def test_utf16_in_blocks_of_any_size(spark):
    draw, files, rows = random.Random(2), {}, []
    units = ["a".encode("utf-16-be"), "é".encode("utf-16-be"), "😀".encode("utf-16-be"), b"\xfe\xff", b"\xd8\x3d", b"\xde\x00", b"\x00"]
    for i in range(600):
        data = b"".join(draw.choices(units, weights=[9, 9, 9, 9, 1, 1, 1], k=draw.randint(0, 9)))
        files[f"/f{i}"] = data
        cuts = [0, *sorted(draw.sample(range(1, len(data)), min(len(data) - 1, draw.randint(0, 4)))), len(data)] if len(data) > 1 else [0, len(data)]
        rows += [(f"/f{i}", a, data[a:b]) for a, b in zip(cuts, cuts[1:])]
    decoded = utf16_to_utf8(spark.createDataFrame(rows, "path string, start long, data binary").coalesce(1)).cache()
    states = {r["path"]: (r["state"], r["char_count"]) for r in file_states(decoded).collect()}
    texts = {path: valid_text(data) for path, data in files.items()}
    assert states == {p: ("converted", len(t)) if t is not None else ("invalid", None) for p, t in texts.items()}
    back = {}
    for r in sorted(decoded.collect(), key=lambda r: (r["path"], r["start"])):
        back[r["path"]] = back.get(r["path"], b"") + r["data"]
    assert {p: back[p].decode() for p, t in texts.items() if t is not None} == {p: t for p, t in texts.items() if t is not None}


def test_stored_utf16_outputs_are_converted(spark, data_root, scratch):
    stored = spark.read.parquet(f"{data_root}/sf0.001/written_files.parquet")
    files = {r["path"]: r["content"] for r in stored.collect() if r["path"].endswith(".txt") and r["path"].rsplit("/", 1)[1][0] not in "._"}
    blocks = stored.selectExpr("path", "0L AS start", "content AS data").where(stored["path"].isin(list(files)))
    found = {r["path"]: r for r in jobs.convert_utf16(blocks, f"{scratch}/out", f"{scratch}/failed").collect()}
    assert set(found) == set(files)
    for path, data in files.items():
        text = None if data is None else valid_text(bytes(data))
        state = "unreadable" if data is None else "invalid" if text is None else "converted"
        body = (text or "").encode()
        expected = (len(text), len(body), hashlib.md5(body).hexdigest()) if state == "converted" else (None, None, None)
        assert (found[path]["state"], *expected) == tuple(found[path][c] for c in ("state", "char_count", "size_bytes", "md5"))
    failed = {r["path"] for r in spark.read.parquet(f"{scratch}/failed").collect()}
    assert failed == {p for p, r in found.items() if r["state"] != "converted"}


def test_generated_folders_appear_complete(spark, scratch):
    specs = spark.createDataFrame(
        [(1, "numbers", 2, ["a", "b"], 3, 2, ".txt"), (2, "labels", 2, ["x", "a"], None, None, ""), (3, "numbers", 1, ["a"], None, 1, ""),
         (4, "numbers", 1, ["a", "b"], 0, 1, "")],
        "spec_id long, layout string, chunk_count int, part_ids array<string>, lines_per_part int, repeats_per_line int, extension string")
    rows = {(r["spec_id"], r["file_name"]): r["part_count"] for r in jobs.generate_then_merge(specs, f"{scratch}/in", f"{scratch}/out").collect()}
    assert rows == {(1, "1_abc.log"): 2, (1, "2_abc.log"): 2, (2, "1_abc.log"): 2, (2, "2_abc.log"): 2, (4, "1_abc.log"): 2}
    assert get(f"{scratch}/out/2/1_abc.log") == b"1_a\n1_x\n\n" and get(f"{scratch}/out/4/1_abc.log") == b"\n"
    assert sorted(os.listdir(f"{scratch}/out")) == ["1", "2", "4"] and os.path.exists(f"{scratch}/out/1/_SUCCESS")
    with pytest.raises(FileExistsError):
        jobs.generate_then_merge(specs, f"{scratch}/in2", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/in2")
