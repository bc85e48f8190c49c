"""Approximate answers from mergeable sketches.

Each estimate is built from per-partition sketches merged after a small
exchange, so no words or keys are shuffled for it:

- distinct words or keys: HyperLogLog++ (``approx_count_distinct``, 1% relative
  standard deviation);
- frequent words: a frequent-items sketch (``approx_top_k``) whose count error
  is far below 0.1% of the token count with the default tracked-item budget;
- file-size quantiles: ``percentile_approx`` with accuracy 10,000 (rank error
  at most 0.01% of the file count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partweave.functions.text import space_tokens
from partweave.operators.files import visible_files
from partweave.operators.words import distinct_lines

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch.
TOP_K_TRACKED = 10000
# Accuracy of the quantile sketch (rank error is 1/accuracy of the count).
QUANTILE_ACCURACY = 10000


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """One row: distinct_words, an estimate of the number of distinct words ('' included).

    Copies of a line cannot change which words exist, so lines are not deduplicated.
    """
    words = lines.where(F.col("line").isNotNull()).select(F.explode(space_tokens("line")).alias("w"))
    return words.agg(F.approx_count_distinct("w", DISTINCT_RSD).cast("long").alias("distinct_words"))


def approx_top_words(lines: DataFrame, k: int = 100, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """At most k rows: rank, word, n_est, from a frequent-items sketch over distinct lines."""
    words = (distinct_lines(lines).where(F.col("line").isNotNull())
             .select(F.explode(space_tokens("line")).alias("w")))
    top = words.agg(F.expr(f"approx_top_k(w, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("n_est"))
    w = Window.orderBy(F.desc("n_est"), F.asc("word"))
    return items.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n_est")


def approx_part_size_quantiles(files: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """One row per q: q, size_bytes, over distinct visible files."""
    sizes = visible_files(files, ["size_bytes"])
    quant = sizes.agg(F.percentile_approx("size_bytes", list(qs), QUANTILE_ACCURACY).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return quant.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("size_bytes"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.size_bytes").cast("long").alias("size_bytes"))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_keys_daily(records: DataFrame) -> DataFrame:
    """Per UTC day of logged_at: distinct_keys, an estimate of the distinct non-NULL keys."""
    return (records.where(F.col("k").isNotNull())
            .groupBy(utc_day("logged_at").alias("day"))
            .agg(F.approx_count_distinct("k", DISTINCT_RSD).cast("long").alias("distinct_keys")))
