"""Routing keys of keyed records: safety, collisions and Java hash buckets.

Records are ``(record_id, k, v, body, logged_at)`` rows where rows with equal
record_id are copies of one record. A key names an output file, so keys that
cannot be file names are quarantined, and keys that would collide on storage
that ignores case or Unicode form are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from partweave.functions.hashing import java_bucket, java_string_hash
from partweave.functions.names import is_unsafe_name, unsafe_name_reason


def distinct_records(records: DataFrame, columns=("record_id", "k", "v", "body", "logged_at")) -> DataFrame:
    """One row per record_id (rows with equal record_id are equal)."""
    return records.select(*columns).distinct()


def key_record_counts(records: DataFrame) -> DataFrame:
    """k, record_count over distinct records (NULL k is one key).

    Records are first reduced to distinct (k, record_id) pairs with a partial
    aggregation, so a hot key is combined on the map side.
    """
    pairs = records.select("k", "record_id").distinct()
    return pairs.groupBy("k").agg(F.count("*").alias("record_count"))


def unsafe_key_names(records: DataFrame) -> DataFrame:
    """Keys a per-key file writer must quarantine: k, reason, record_count."""
    counts = key_record_counts(records.where(is_unsafe_name("k")))
    return counts.select("k", unsafe_name_reason("k").alias("reason"), "record_count")


def _fold_key_udf():
    @pandas_udf("string")
    def fold(keys):
        import unicodedata
        return keys.map(lambda s: None if s is None else
                        unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold()))
    return fold


def key_case_collisions(records: DataFrame) -> DataFrame:
    """Keys that collide after Unicode case folding and NFC: folded, keys, record_count.

    Folding is a vectorised pandas UDF applied to distinct keys only.
    """
    counts = key_record_counts(records.where(F.col("k").isNotNull()))
    folded = counts.withColumn("folded", _fold_key_udf()("k"))
    return (folded.groupBy("folded")
            .agg(F.count("*").alias("key_count"), F.array_sort(F.collect_list("k")).alias("keys"),
                 F.sum("record_count").alias("record_count"))
            .where(F.col("key_count") >= 2)
            .select("folded", "keys", "record_count"))


def key_hash_bucket(keys: DataFrame, buckets: int = 10) -> DataFrame:
    """Distinct non-NULL keys ``k`` with their Java string hash and bucket."""
    distinct_keys = keys.select("k").where(F.col("k").isNotNull()).distinct()
    return distinct_keys.select("k", java_string_hash("k").alias("hash"),
                                java_bucket("k", buckets).alias("bucket"))


def key_value_totals(records: DataFrame) -> DataFrame:
    """Per routing key over distinct records: record_count, v_sum, v_min, v_max, null_values.

    NULL k is one key; NULL values are left out of the sum, minimum and maximum
    and counted in null_values. Records are reduced to distinct (record_id, k, v)
    first, then summed with partial aggregation, so a hot key is combined map-side.
    """
    data = records.select("record_id", "k", "v").distinct()
    return data.groupBy("k").agg(
        F.count("*").alias("record_count"),
        F.sum(F.col("v").cast("long")).alias("v_sum"),
        F.min("v").alias("v_min"), F.max("v").alias("v_max"),
        F.count(F.when(F.col("v").isNull(), True)).alias("null_values"))
