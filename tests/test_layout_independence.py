"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from partweave.operators import merge, words


def shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(7))


@pytest.mark.parametrize("mode", ["by_part", "by_content", "all"])
def test_merge_digest_ignores_input_layout(spark, sf0001, mode):
    files = spark.read.parquet(os.path.join(sf0001, "part_files.parquet"))
    base = sorted(tuple(r) for r in merge.merge_digest(files, mode).collect())
    for n in (1, 7):
        assert sorted(tuple(r) for r in merge.merge_digest(shuffled(files, n), mode).collect()) == base


def test_word_counts_ignore_input_layout(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    base = sorted(tuple(r) for r in words.word_count(lines).collect())
    for n in (1, 5):
        assert sorted(tuple(r) for r in words.word_count(shuffled(lines, n)).collect()) == base
