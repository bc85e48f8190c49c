"""File sets derived from a whole-file listing.

The listing may hold the same file twice (identical rows for one path), hidden
names and names that break the ``<chunk>_<part>`` rule. These operators apply the
rules every merge shares:

- :func:`visible_files`: one row per path, hidden names dropped, ``file_name`` added;
- :func:`parsed_files`: adds the strict parse (``valid``, ``chunk``, ``part``, ``field_count``);
- :func:`valid_files`: only files the strict parse accepts.

Callers choose the columns they need first, so a metadata-only question never
moves file contents. Because rows with equal path are copies of one file,
removing copies is a plain ``distinct()`` over the chosen columns: a keys-only
hash aggregation that also drops copies on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.functions.names import (basename, field_count, is_hidden, strict_chunk,
                                       strict_part)


def with_file_name(files: DataFrame) -> DataFrame:
    if "file_name" in files.columns:
        return files
    return files.withColumn("file_name", basename("path"))


def distinct_paths(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per path (rows with equal path are copies of one file)."""
    files = with_file_name(files)
    if columns is not None:
        keep = ["path", "file_name"] + [c for c in columns if c not in ("path", "file_name")]
        files = files.select(*keep)
    return files.distinct()


def visible_files(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct paths whose base name does not start with ``_`` or ``.``."""
    files = with_file_name(files)
    if columns is not None:
        keep = ["path", "file_name"] + [c for c in columns if c not in ("path", "file_name")]
        files = files.select(*keep)
    return files.where(~is_hidden("file_name")).distinct()


def with_parse(files: DataFrame) -> DataFrame:
    """Add ``field_count``, ``valid``, ``chunk`` and ``part`` from the base name."""
    files = with_file_name(files)
    return (files.withColumn("field_count", field_count("file_name"))
            .withColumn("valid", F.col("field_count") == 2)
            .withColumn("chunk", strict_chunk("file_name"))
            .withColumn("part", strict_part("file_name")))


def parsed_files(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Visible distinct files with their strict parse."""
    return with_parse(visible_files(files, columns))


def valid_files(files: DataFrame, columns: Sequence[str] | None = None,
                distinct: bool = True) -> DataFrame:
    """Visible files accepted by the strict parse, with ``chunk`` and ``part``.

    With ``distinct=False`` copies of a path are kept, for callers that remove
    them after their own repartitioning by chunk.
    """
    files = with_file_name(files)
    if columns is not None:
        keep = ["path", "file_name"] + [c for c in columns if c not in ("path", "file_name")]
        files = files.select(*keep)
    if distinct:
        files = files.distinct()
    return with_parse(files.where(~is_hidden("file_name"))).where("valid")
