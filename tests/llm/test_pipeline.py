"""The corpus pipeline on small and odd documents."""

from __future__ import annotations

import os

import corpus_pipeline
from partweave.llm.scratch import passing_tables, stored
from partweave.session import shared_dir


def test_stages_hand_on_documents(spark, sf0001, no_docs):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for start in (docs, no_docs):
        rows, columns = start, start.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            before = rows.count()
            rows = stored(stage(spark, rows, sf0001), "test")
            assert rows.columns == columns and rows.count() <= before, name
        packed = stored(corpus_pipeline.STAGES[-1][1](spark, rows, sf0001), "test")
        assert packed.select("doc_id").distinct().count() == rows.count()


def test_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_only_the_result_stays(spark, sf0001):
    folder = os.path.join(shared_dir(spark), "partweave")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    packed = corpus_pipeline.run(spark, sf0001)
    assert len(set(os.listdir(folder)) - before) == 1 and packed.count() > 0


def test_passing_tables_go_when_a_step_fails(spark):
    paths = []
    try:
        with passing_tables(spark) as passing:
            stored(spark.range(3), "test")
            paths += passing
            raise ValueError
    except ValueError:
        assert len(paths) == 1 and not os.path.exists(paths[0])
