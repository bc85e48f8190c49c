"""Listing tables kept as Parquet files in one data folder.

A data folder holds one ``<name>.parquet`` per table:

- ``part_files`` (path, content, size_bytes, modified_at): a whole-file scan of
  the landing folders, one row per file and copy;
- ``text_lines`` (path, line_no, line): a line scan of text files;
- ``key_records`` (record_id, k, v, body, logged_at): keyed records to route
  into one file per key;
- ``output_listing`` (path, size_bytes, modified_at): files left by earlier runs;
- ``gen_specs`` (spec_id, layout, chunk_count, part_ids, lines_per_part,
  repeats_per_line, extension): part-file data sets to produce;
- ``spec_landings`` (path, delivery_id, spec_id, size_bytes, modified_at): landed sets;
- ``written_files`` (path, content): stored bytes of earlier outputs;
- ``write_manifests`` (path, run_id, size_bytes, md5): what their runs noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part_files")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_records")


def output_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "output_listing")


def gen_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gen_specs")
