"""Queries without reference SQL, checked against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from partweave.plans import queries
from partweave.streaming import jobs as streaming


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def java_tokens(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def exact_word_counts(data_dir):
    lines = {(r["path"], r["line_no"]): r["line"] for r in table(data_dir, "text_lines")}
    counts = collections.Counter()
    for line in lines.values():
        if line is not None:
            counts.update(java_tokens(line))
    return counts


def letter_files(data_dir):
    files = {}
    for r in table(data_dir, "part_files"):
        name = re.split(r"[/\\]", r["path"])[-1]
        if name[:1] not in ("_", ".") and re.search(r"_[abc]\.txt\Z", name):
            files[r["path"]] = (name, r["content"] or "")
    return files


def lenient(path):
    return path.split("_", 1)[0].rsplit("/", 1)[-1]


def utf16_sort_key(s):
    return s.encode("utf-16-be")


def test_approx_distinct_words_within_5_percent(spark, sf001):
    exact = len(exact_word_counts(sf001))
    est = queries.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    counts = exact_word_counts(sf001)
    total = sum(counts.values())
    rows = queries.approx_top_words(spark, sf001).collect()
    assert len(rows) <= 100 and len({r["word"] for r in rows}) == len(rows)
    for r in rows:
        assert abs(r["n_est"] - counts[r["word"]]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    must = {w for w, n in counts.items() if n > hundredth + 0.002 * total}
    assert must <= {r["word"] for r in rows}
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_approx_part_size_quantiles(spark, sf001):
    sizes = {}
    for r in table(sf001, "part_files"):
        name = r["path"].rsplit("/", 1)[-1]
        if name[:1] not in ("_", "."):
            sizes[r["path"]] = r["size_bytes"]
    ordered = sorted(sizes.values())
    n = len(ordered)
    for r in queries.approx_part_size_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r["size_bytes"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_keys_daily(spark, sf001):
    per_day = collections.defaultdict(set)
    for r in table(sf001, "key_records"):
        if r["k"] is not None:
            per_day[r["logged_at"].date()].add(r["k"])
    got = {r["day"]: r["distinct_keys"] for r in queries.approx_distinct_keys_daily(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, ks in per_day.items():
        assert abs(got[day] - len(ks)) <= 0.05 * len(ks)


def test_key_case_collisions(spark, sf001):
    records = {r["record_id"]: r["k"] for r in table(sf001, "key_records")}
    per_key = collections.Counter(k for k in records.values() if k is not None)
    groups = collections.defaultdict(list)
    for k in per_key:
        groups[unicodedata.normalize("NFC", unicodedata.normalize("NFC", k).casefold())].append(k)
    want = {f: (sorted(ks), sum(per_key[k] for k in ks)) for f, ks in groups.items() if len(ks) >= 2}
    got = {r["folded"]: (r["keys"], r["record_count"]) for r in queries.key_case_collisions(spark, sf001).collect()}
    assert got == want


def test_merge_utf16_job_and_two_sinks(spark, sf001):
    by_key = collections.defaultdict(list)
    for path, (name, content) in letter_files(sf001).items():
        by_key[lenient(path)].append((name, path, content))
    want = {}
    for key, items in by_key.items():
        text = "".join(c for _, _, c in sorted(items))
        want[key] = text
    rows = {r["file_name"]: r for r in queries.merge_utf16_job(spark, sf001).collect()}
    assert set(rows) == {k + ".txt" for k in want}
    for key, text in want.items():
        data = text.encode("utf-16-be")
        assert (rows[key + ".txt"]["size_bytes"], rows[key + ".txt"]["md5"]) == (len(data), hashlib.md5(data).hexdigest())
    two = {r["key"]: r for r in queries.merge_two_sinks_job(spark, sf001).collect()}
    for key, text in want.items():
        assert two[key]["utf8_md5"] == hashlib.md5((text + "\n").encode()).hexdigest()
        assert two[key]["utf16_size"] == len(text.encode("utf-16-be"))


def test_concat_by_content_utf16_order(spark, sf001):
    rows = {r["chunk"]: r for r in queries.concat_by_content_utf16_order(spark, sf001).collect()}
    dedup = {(r["chunk"], r["part"]): r["content"] for r in queries.dedup_parts(spark, sf001).collect()}
    per_chunk = collections.defaultdict(set)
    for (chunk, _), content in dedup.items():
        per_chunk[chunk].add(content)
    for chunk, contents in per_chunk.items():
        text = "".join(sorted(contents, key=utf16_sort_key))
        assert rows[chunk]["md5"] == hashlib.md5(text.encode()).hexdigest()
        assert rows[chunk]["distinct_contents"] == len(contents)


def test_watermarked_counts_never_exceed_exact_counts(spark, sf0001):
    exact = collections.Counter()
    seen = set()
    for r in table(sf0001, "key_records"):
        if r["k"] is not None and r["record_id"] not in seen:
            seen.add(r["record_id"])
            hour = r["logged_at"].astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0,
                                                                       microsecond=0)
            exact[(r["k"], hour)] += 1
    for r in streaming.stream_key_counts_watermarked(spark, sf0001).collect():
        assert 0 < r["record_count"] <= exact[(r["k"], r["window_start"])]


@pytest.mark.parametrize("n", [1, 5, 50])
def test_scan_min_partitions_keeps_rows(spark, sf0001, n):
    base = sorted(tuple(r) for r in queries.scan_whole_files(spark, sf0001).collect())
    hinted = queries.scan_min_partitions(spark, sf0001, n)
    assert sorted(tuple(r) for r in hinted.collect()) == base


def test_utf16_sink_read_back_matches_the_merge(spark, sf001):
    written = {r["file_name"]: (r["size_bytes"], r["md5"]) for r in queries.merge_utf16_job(spark, sf001).collect()}
    read_back = {r["file_name"]: (r["size_bytes"], r["md5"]) for r in queries.sink_utf16_per_key(spark, sf001).collect()}
    assert read_back == written
