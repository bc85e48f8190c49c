"""Placing rows in partitions: Java hash buckets and key co-location.

``repartitionById`` puts each row in exactly the partition its INT column names,
so a bucket computed with :func:`java_bucket` becomes the partition id. Plain
``repartition(n, bucket)`` would hash the bucket again and make buckets collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.functions.hashing import java_bucket


def place_by_bucket(df: DataFrame, key: str, buckets: int = 10) -> DataFrame:
    """Add ``bucket`` (Java hash bucket of ``key``) and move each row to that partition."""
    return df.withColumn("bucket", java_bucket(key, buckets)).repartitionById(buckets, "bucket")


def partition_ids(df: DataFrame) -> DataFrame:
    """Add ``partition_id``, the partition holding each row."""
    return df.withColumn("partition_id", F.spark_partition_id())


def repartition_by_key(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Co-locate rows with equal ``key`` (NULL is one key) by hashing the key."""
    return df.repartition(num_partitions, key) if num_partitions else df.repartition(key)


def key_partition_report(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Per key: row_count and partition_count after :func:`repartition_by_key`.

    The aggregation runs inside the key partitions, so it needs no second shuffle;
    rows are first reduced to one per (key, partition).
    """
    placed = partition_ids(repartition_by_key(df.select(key), key, num_partitions))
    per_pair = placed.groupBy(key, "partition_id").agg(F.count("*").alias("rows"))
    return per_pair.groupBy(key).agg(F.sum("rows").alias("row_count"),
                                     F.count("*").alias("partition_count"))
