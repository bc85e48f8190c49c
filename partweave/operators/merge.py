"""Grouping, deduplication and concatenation of part files per chunk.

Three merge orders exist:

- ``by_part``: one winning file per (chunk, part), contents joined in part-id
  order (ids compared as text, so '10' precedes '2');
- ``by_content``: the distinct winning contents joined in content order, equal
  contents once -- what a sorted-set based merge produces;
- ``all``: every file's content, duplicates included, in file-name then path order.

The winner of a (chunk, part) is the file with the smallest base name, then the
smallest path ("first to arrive" in name order), so ``5_a.log`` beats ``5_a.txt``.

Chunks heavier than a slice are cut into ranges of their order (see
:mod:`partweave.operators.skew`), which are sorted and streamed by tasks of their own.

- ``by_part`` sorts each slice by (part, file name, path); the streaming pass keeps the
  first row of every part -- its winner -- and skips the rest, so winners need no
  aggregation: contents are shuffled once.
- ``all`` sorts by (file name, path) and skips copies of a path, also in one shuffle.
- ``by_content`` finds the files that lose their part by names alone, leaves them out where
  files are read, then sorts contents and skips repeated ones. Contents are shuffled once, unless
  the list of losing files is too long for Spark to broadcast.

The concatenation itself is the streaming pass of :mod:`partweave.sinks.named_files`, so
no chunk is ever held as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.functions.names import MERGED_SUFFIX
from partweave.operators import skew
from partweave.operators.files import valid_files
from partweave.operators.running import running_totals
from partweave.session import store_table
from partweave.sinks.named_files import digest_slices

MODES = ("by_part", "by_content", "all")


def part_winners(files: DataFrame) -> DataFrame:
    """One row per (chunk, part): the winning file and how many distinct files share the part.

    Copies of a path do not change the winner and are counted once.
    """
    return (files
            .groupBy("chunk", "part")
            .agg(F.min(F.struct("file_name", "path", "content")).alias("w"),
                 F.size(F.collect_set("path")).cast("long").alias("file_count"))
            .select("chunk", "part", F.col("w.path").alias("path"),
                    F.col("w.file_name").alias("file_name"),
                    F.col("w.content").alias("content"), "file_count"))


def dedup_parts(files: DataFrame) -> DataFrame:
    """Winner per (chunk, part): chunk, part, path, content, file_count."""
    data = (valid_files(files, ["content"], distinct=False)
            .withColumn("content", F.coalesce("content", F.lit(""))))
    return part_winners(data).select("chunk", "part", "path", "content", "file_count")


def losing_files(files: DataFrame) -> DataFrame:
    """``path`` of every valid file whose part another file wins; reads names only."""
    names = valid_files(files, [])
    contested = (names.groupBy("chunk", "part")
                 .agg(F.min(F.struct("file_name", "path")).alias("w"), F.count("*").alias("n")).where("n > 1")
                 .select("chunk", "part", F.col("w.path").alias("winner")))
    return names.join(contested, ["chunk", "part"]).where("path != winner").select("path")


# Sort order within a chunk of the merge modes that go by names.
BY_PART_ORDER = ["part", "file_name", "path"]
ALL_ORDER = ["file_name", "path"]


def sliced_merge_rows(files: DataFrame, mode: str, *, utf16_order: bool = False,
                      slice_bytes: int | None = None) -> tuple[DataFrame, list, str | None]:
    """Rows to merge with ``slice`` and ``whole``, their order, and the column whose repeats are skipped."""
    data = (valid_files(files, ["content", "size_bytes"], distinct=False)
            .withColumn("content", F.coalesce("content", F.lit(""))))
    if mode == "by_content":
        body = F.encode("content", "UTF-16BE") if utf16_order else F.col("content").cast("binary")
        bounds = skew.plan_text_slices(data.select("chunk", body.alias("body"), "size_bytes"),
                                       "chunk", "body", "size_bytes", slice_weight=slice_bytes)
        winners = data.join(store_table(losing_files(files), "losing-files"), "path", "left_anti")
        rows = skew.assign_slices(winners, bounds, "chunk", body)
        return rows, [body if utf16_order else "content"], "content"
    order = BY_PART_ORDER if mode == "by_part" else ALL_ORDER
    sizes = valid_files(files, ["size_bytes"]).select("chunk", order[0], "size_bytes")
    bounds = skew.plan_slices(sizes, "chunk", order[0], "size_bytes", slice_weight=slice_bytes)
    return skew.assign_slices(data, bounds, "chunk", order[0]), order, "part" if mode == "by_part" else "path"


def merged_source_map(files: DataFrame, suffix: str = MERGED_SUFFIX) -> DataFrame:
    """Where each kept part lies in the merged file of its chunk, in part order.

    One row per part: file_name, part, path, start_byte (from 0), size_bytes, start_line (1
    plus the line ends before it). Contents are measured where they are read; only sizes travel.
    """
    body = F.coalesce("content", F.lit(""))
    length = F.octet_length(body).cast("long")
    measured = files.select("path", length.alias("length"), (length - F.octet_length(F.replace(body, F.lit("\n"), F.lit("")))).alias("ends"))
    kept = (valid_files(measured, ["length", "ends"], distinct=False).groupBy("chunk", "part")
            .agg(F.min(F.struct("file_name", "path", "length", "ends")).alias("w"))
            .select("chunk", "part", "w.path", "w.length", "w.ends"))
    return running_totals(kept, ["chunk"], ["part"], ["length", "ends"]).select(
        F.concat("chunk", F.lit(suffix)).alias("file_name"), "part", "path", F.col("length_before").alias("start_byte"),
        F.col("length").alias("size_bytes"), (F.col("ends_before") + 1).alias("start_line"))


def group_parts(files: DataFrame) -> DataFrame:
    """Per chunk: file_count and the part id of every file, sorted as text.

    Files are first counted per (chunk, part) so the per-chunk list is built from
    one small row per distinct part, then expanded.
    """
    per_part = (valid_files(files, [])
                .groupBy("chunk", "part").agg(F.count("*").alias("n")))
    return (per_part.groupBy("chunk")
            .agg(F.sum("n").alias("file_count"),
                 F.array_sort(F.collect_list(F.struct("part", "n"))).alias("pn"))
            .select("chunk", "file_count",
                    F.flatten(F.transform("pn", lambda x: F.array_repeat(x["part"], x["n"].cast("int"))))
                    .alias("parts")))


def merge_digest(files: DataFrame, mode: str = "by_part", *, terminator: bytes = b"",
                 utf16_order: bool = False, slice_bytes: int | None = None) -> DataFrame:
    """Per chunk: rows joined, size_bytes and md5 of the merged UTF-8 text.

    ``rows`` counts the files (``all``), winning parts (``by_part``) or distinct
    contents (``by_content``) that went into the text. ``utf16_order`` sorts
    contents by UTF-16 code units instead of code points (``by_content`` only).
    ``terminator`` is appended once per chunk. ``slice_bytes`` is the weight from which
    chunks are cut (see :mod:`partweave.operators.skew`). The merge runs when called.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}: {mode!r}")
    rows, order, distinct_on = sliced_merge_rows(files, mode, utf16_order=utf16_order, slice_bytes=slice_bytes)
    return digest_slices(rows, "chunk", "content", order, distinct_on=distinct_on, file_terminator=terminator)


def merge_mode_diff(files: DataFrame, slice_bytes: int | None = None) -> DataFrame:
    """Chunks whose content-order merge differs from their part-order merge."""
    by_content = merge_digest(files, "by_content", slice_bytes=slice_bytes)
    by_part = merge_digest(files, "by_part", slice_bytes=slice_bytes)
    return (by_content.select("chunk", F.col("md5").alias("by_content_md5"))
            .join(by_part.select("chunk", F.col("md5").alias("by_part_md5")), "chunk")
            .where(F.col("by_content_md5") != F.col("by_part_md5")))
