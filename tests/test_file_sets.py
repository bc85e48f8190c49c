"""Jobs over whole sets of files, checked by reading what they wrote."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from partweave.operators.merge import merge_digest
from partweave.operators.running import running_totals
from partweave.plans import file_sets
from partweave.session import session_conf
from partweave.sources.files import read_whole_files


def contents(folder: str) -> dict[str, bytes]:
    return {n: open(f"{folder}/{n}", "rb").read() for n in sorted(os.listdir(folder)) if n[0] not in "_."}


def test_running_totals_of_a_group_that_spans_ranges(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rng.randrange(100)) for i in range(3000)]
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 13}):
        got = running_totals(spark.createDataFrame(rng.sample(rows, len(rows)), "g string, i long, v long"), ["g"], ["i"], ["v"]).collect()
    sums, expected = {}, set()
    for g, i, v in rows:
        expected.add((g, i, v, sums.get(g, 0)))
        sums[g] = sums.get(g, 0) + v
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_cut_texts_join_to_the_same_texts(spark, scratch):
    rng = random.Random(2)
    texts = {"in/a_b.txt": ["x" * rng.randrange(40) for _ in range(400)], "in/long": ["é" * 500, "", "end"], "in/short": [""]}
    rows = [(p, i + 1, line) for p, lines in texts.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows + rows[:50] + [("in/short", 2, None), ("in/none", 1, None)], "path string, line_no long, line string")
    made = file_sets.cut_texts(lines, f"{scratch}/out", f"{scratch}/names", 100).collect()
    assert {r["part"] for r in made if r["path"] == "in/short"} == {"1"}
    assert all(r["size_bytes"] < 100 + 41 for r in made if r["path"] == "in/a_b.txt")
    assert {r["file_name"]: r["md5"] for r in made} == {n: hashlib.md5(b).hexdigest() for n, b in contents(f"{scratch}/out").items()}

    chunks = {r["chunk"]: r["path"] for r in spark.read.parquet(f"{scratch}/names").collect()}
    merged = {chunks[r["chunk"]]: r["md5"] for r in merge_digest(read_whole_files(spark, f"{scratch}/out")).collect()}
    assert merged == {p: hashlib.md5("".join(x + "\n" for x in lines).encode()).hexdigest() for p, lines in texts.items()}
    with pytest.raises(FileExistsError):
        file_sets.cut_texts(lines, f"{scratch}/out", f"{scratch}/more", 100)
    assert not os.path.exists(f"{scratch}/more")


@pytest.mark.parametrize("file_bytes", [1, 64, 1000])
def test_sorted_files_hold_all_records_in_order(spark, scratch, file_bytes):
    rng = random.Random(3)
    keys = [None, "", "x/y", "A", "a", "ü", "k" * 300, "\U0001f600", "￿"]
    rows = [(i, rng.choice(keys), rng.choice([None, "", "b" * rng.randrange(1, 90)])) for i in range(300)]
    records = spark.createDataFrame(rows + rows[:40], "record_id long, k string, body string")
    index = file_sets.sort_records(records, f"{scratch}/out", f"{scratch}/index", file_bytes, slice_bytes=500).collect()
    kept = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    files = contents(f"{scratch}/out")
    series = b"".join(files.values())
    assert series.decode() == "".join(r[2] + "\n" for r in kept)
    assert all(len(b) <= file_bytes or b.count(b"\n") == 1 for b in files.values())
    assert {r["k"] for r in index} == {r[1] for r in kept} and len(index) == len({r[1] for r in kept})
    for r in index:
        lines = series[r["start_byte"]:r["start_byte"] + r["size_bytes"]]
        assert lines.decode() == "".join(x[2] + "\n" for x in kept if x[1] == r["k"])
        assert (lines.count(b"\n"), hashlib.md5(lines).hexdigest()) == (r["record_count"], r["md5"])


@pytest.mark.parametrize("pack_bytes", [1, 99, 1000])
def test_packs_hold_every_file_once_without_gaps(spark, scratch, pack_bytes):
    rng = random.Random(4)
    stored = {f"runs/{i % 5}/{i}": rng.randbytes(rng.choice([0, 3, 40, 60, 700])) for i in range(200)}
    rows = [*stored.items(), *list(stored.items())[:20], ("runs/broken", None)]
    out = file_sets.pack_files(spark.createDataFrame(rows, "path string, content binary"), f"{scratch}/packs", f"{scratch}/index",
                               f"{scratch}/bad", pack_bytes).collect()
    packs, total = contents(f"{scratch}/packs"), sum(map(len, stored.values()))
    assert len(packs) <= 2 * total / pack_bytes + 1 and sum(map(len, packs.values())) == total
    held = {}
    for r in out:
        if r["path"] == "runs/broken":
            assert r["pack_name"] is None and r["start_byte"] is None and r["size_bytes"] is None and r["md5"] is None
            continue
        data = packs[r["pack_name"]][r["start_byte"]:r["start_byte"] + r["size_bytes"]]
        assert data == stored[r["path"]] and r["md5"] == hashlib.md5(data).hexdigest()
        held.setdefault(r["pack_name"], []).append((r["start_byte"], r["size_bytes"]))
    assert len(out) == len(stored) + 1
    for name, spans in held.items():
        assert sum(size for _, size in spans) == len(packs[name])
        assert len(packs[name]) <= pack_bytes or sum(size > 0 for _, size in spans) == 1
    assert [r["path"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["runs/broken"]


def test_newest_intact_copy_is_published(spark, scratch):
    def noted(path, run, data):
        return path, run, len(data), hashlib.md5(data).hexdigest().upper()

    manifests = [noted("r1/a", 1, b"old"), noted("r2/a", 2, b"new"), noted("r3/a", 3, b"gone"), noted("r2/x/a", 2, b"other"),
                 noted("r1/b", 1, b"b"), noted("r1/_SUCCESS", 1, b""), noted("r1/c", 1, b"")]
    stored = [("r1/a", b"old"), ("r2/a", b"new"), ("r2/a", b"new"), ("r2/x/a", b"other"), ("r1/b", b"damaged"), ("r9/d", b"unlisted"), ("r1/c", b"")]
    got = file_sets.publish_intact(spark.createDataFrame(manifests, "path string, run_id long, size_bytes long, md5 string"),
                                   spark.createDataFrame(stored, "path string, content binary"), f"{scratch}/out", f"{scratch}/lost")
    assert {(r["file_name"], r["state"], r["path"], r["skipped_count"]) for r in got.collect()} == {
        ("a", "published", "r2/a", 1), ("b", "lost", None, 1), ("c", "published", "r1/c", 0)}
    assert contents(f"{scratch}/out") == {"a": b"new", "c": b""}
    assert os.path.exists(f"{scratch}/out/_SUCCESS")


def test_only_missing_parts_are_generated(spark, scratch):
    specs = spark.createDataFrame([(1, "numbers", 2, ["a", "b", "a", None], 3, 2, ".txt"), (2, "labels", 1, ["x"], None, None, ""),
                                   (3, "numbers", 1, ["a"], None, 1, "")],
                                  "spec_id long, layout string, chunk_count int, part_ids array<string>, lines_per_part int, "
                                  "repeats_per_line int, extension string")
    landed = spark.createDataFrame([("d/1_a.log", 7, 1), ("d/retry/2_a.txt", 7, 1), ("d/2_b.txt", 7, 1), ("d/9_z.txt", 7, 1)],
                                   "path string, delivery_id long, spec_id long")
    got = file_sets.complete_deliveries(specs, landed, f"{scratch}/out", slice_lines=2).collect()
    assert {(r["spec_id"], r["delivery_id"], r["file_name"]) for r in got} == {(1, 7, "1_b.txt"), (2, None, "1_x")}
    assert contents(f"{scratch}/out/1-7") == {"1_b.txt": b"4 4\n5 5\n6 6\n"}
    assert contents(f"{scratch}/out/2-none") == {"1_x": b"1_x\n"}
