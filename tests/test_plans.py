"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from partweave.operators import merge, words
from partweave.plans import queries
from partweave.session import session_conf
from partweave.sinks import named_files


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_part_order_merge_shuffles_contents_once_and_sorts_them_once(spark, sf001):
    rows, order, mark = merge.sliced_merge_rows(spark.read.parquet(f"{sf001}/part_files.parquet"), "by_part")
    plan = plan_of(named_files._prepare(rows, ["chunk", "slice", "whole"], order, "content", b"", None, False, mark))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert sum("content" in columns for columns in shuffled) == 1
    held = re.findall(r"(\w+)\nInput \[\d+\]: \[[^\]]*content[^\]]*\]", plan)
    assert held.count("Sort") == 1
    assert not any("Aggregate" in step for step in held)  # winners come from the sorted stream


@pytest.mark.parametrize("mode", ["by_content", "all"])
def test_other_merges_shuffle_contents_once(spark, sf001, mode):
    rows, order, mark = merge.sliced_merge_rows(spark.read.parquet(f"{sf001}/part_files.parquet"), mode)
    plan = plan_of(named_files._prepare(rows, ["chunk", "slice", "whole"], order, "content", b"", None, False, mark))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert sum("content" in columns for columns in shuffled) == 1


def test_counts_use_hash_aggregation_with_map_side_combine(spark, sf001):
    plan = plan_of(queries.word_count(spark, sf001))
    assert "SortAggregate" not in plan
    assert exchanges(plan) == 2  # distinct lines, then words
    assert plan.count("HashAggregate") >= 4  # partial and final for both


def test_words_of_a_file_are_added_up_before_their_shuffle(spark):
    rows = [("/a", 1, "x  y x "), ("/a", 1, "x  y x "), ("/a", 20_000, "x z"), ("/a", 2, None), ("/b", None, "z"), ("/b", None, "z z"),
            ("/b", None, "z"), ("/c", 1, ""), ("/c", 2, "  "), ("/d", 1, None)]
    counts = words.word_count_by_file(spark.createDataFrame(rows, "path string, line_no long, line string"))
    plan = plan_of(counts)
    assert re.search(r"hashpartitioning\(path#\d+, block#\d+", plan)
    assert exchanges(plan) == 3  # lines, words by file, files
    assert sorted(tuple(r) for r in counts.collect()) == [("/a", 3, 6, 4), ("/b", 2, 3, 1), ("/c", 2, 1, 1), ("/d", 1, 0, 0)]


def test_short_files_stay_together_and_long_ones_spread(spark):
    lines = spark.range(2000).selectExpr("if(id < 1000, 'long', concat('short-', id % 20)) AS path", "if(id < 1000, id * 1000, id) AS line_no", "'x' AS line")
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        places = words.distinct_lines(lines, by_file=True).select("path", F.spark_partition_id()).distinct().groupBy("path").count().collect()
    places = dict(tuple(r) for r in places)
    assert places.pop("long") > 1
    assert len(places) == 20 and set(places.values()) == {1}


def test_word_weights_count_the_words_of_each_file_once(spark, monkeypatch):
    counting, store = [], words.store_table
    monkeypatch.setattr(words, "store_table", lambda df, label: counting.append(plan_of(df)) or store(df, label))
    rows = [("/a", 1, "x  y x "), ("/a", 1, "x  y x "), ("/a", 2, None), ("/b", 1, "x"), ("/b", None, "z"), ("/b", None, "z z"),
            ("/c", 1, ""), ("/c", 2, "  ")]
    weights = words.word_weights_by_file(spark.createDataFrame(rows, "path string, line_no long, line string"))
    assert "Generate" not in plan_of(weights)  # lines are not split again for the result
    assert len(counting) == 1 and re.search(r"hashpartitioning\(path#\d+, block#\d+", counting[0]) and exchanges(counting[0]) == 2
    got = sorted((r.path, r.word, r.n, r.file_count, round(r.weight, 6)) for r in weights.collect())
    assert got == [("/a", "x", 2, 2, 0), ("/a", "y", 1, 1, 0.693147), ("/b", "x", 1, 2, 0), ("/b", "z", 3, 1, 2.079442)]


@pytest.mark.parametrize("name", ["chunk_inventory", "late_parts", "group_parts", "parse_part_name",
                                  "numeric_order_risk", "incomplete_letter_chunks", "approx_part_size_quantiles"])
def test_metadata_queries_never_read_contents(spark, sf001, name):
    plan = plan_of(getattr(queries, name)(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("content" not in s for s in schemas)


def test_content_comparisons_shuffle_digests_not_contents(spark, sf001):
    plan = plan_of(queries.cross_folder_name_clashes(spark, sf001))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert shuffled and all("content" not in cols for cols in shuffled)


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(queries.unsafe_key_names(spark, sf001))
    assert re.search(r"PushedFilters: \[Or\(", plan)
    assert re.search(r"ReadSchema: struct<record_id:bigint,k:string>", plan)
    plan = plan_of(queries.stale_outputs(spark, sf001))
    assert "StringStartsWith(path,hdfs://nn-1.example:8020/out/merged/)" in plan
