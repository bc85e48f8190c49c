"""Distributed generators of part-file data sets from specs.

A spec row says how many chunks to make (``chunk_count``), which part ids each
chunk gets (``part_ids``), and for the ``numbers`` layout how many lines per
part (``lines_per_part``) and how often each number repeats on its line
(``repeats_per_line``). Every size comes from the spec.

- ``numbers``: part at 0-based position k of chunk c holds the lines for the
  numbers k*L+1 .. (k+1)*L, each line the number written R times, separated by
  single spaces, then LF. Contents do not depend on the chunk.
- ``labels``: each file holds its own stem ``<chunk>_<part>`` and one LF.

File rows are generated with ``explode(sequence(...))`` (no join), spread over
partitions by file, and only then expanded into lines inside each partition, so
the bytes of a file are produced where they are written and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYOUT_NUMBERS = "numbers"
LAYOUT_LABELS = "labels"
#: Lines of a generated file that one task produces.
SLICE_LINES = 1_000_000


def count_up(start, stop) -> F.Column:
    """The numbers from ``start`` to ``stop``; null, not a countdown, if there are none."""
    return F.when(stop >= start, F.sequence(start, stop))


def _stems(specs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    chunks = specs.select("spec_id", "part_ids", *carry,
                          F.explode(count_up(F.lit(1).cast("long"), F.col("chunk_count").cast("long"))).alias("chunk"))
    parts = chunks.select("spec_id", "chunk", *carry, F.posexplode("part_ids").alias("part_pos", "part"))
    return parts.select("spec_id", "chunk", F.col("part_pos").cast("int").alias("part_pos"), "part",
                        F.concat(F.col("chunk").cast("string"), F.lit("_"), F.col("part")).alias("stem"),
                        *carry)


def cross_chunk_parts(specs: DataFrame) -> DataFrame:
    """Every (chunk, part) stem a spec asks for: spec_id, chunk, part_pos, part, stem."""
    return _stems(specs)


def file_count(specs: DataFrame) -> int:
    """Number of files the specs describe (a small aggregate over the spec rows)."""
    value = specs.agg(F.sum(F.col("chunk_count").cast("long") * F.size("part_ids"))).first()[0]
    return int(value or 0)


def spec_files(specs: DataFrame, layout: str) -> DataFrame:
    """One row per file of the specs of one layout, with its file name."""
    chosen = specs.where(F.col("layout") == layout)
    stems = _stems(chosen, ("lines_per_part", "repeats_per_line", "extension"))
    return stems.withColumn("file_name", F.concat("stem", F.coalesce("extension", F.lit(""))))


def number_line(number, repeats) -> F.Column:
    """A number written ``repeats`` times, space-separated, then LF."""
    text = F.array_join(F.array_repeat(number.cast("string"), repeats.cast("int")), " ")
    return F.concat(text, F.lit("\n"))


def spread(files: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-spread file rows, or their slices, over partitions: each is generated where it is written."""
    return files.repartition(max(1, num_partitions), "spec_id", "file_name", *(["slice"] if "slice" in files.columns else []))


def line_slices(files: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """``numbers`` file rows cut into ranges of lines: adds ``slice``, ``whole``, and the numbers ``low`` to ``high``.

    A file without lines keeps one slice without numbers, so it is still written.
    """
    lines = F.col("lines_per_part").cast("long")
    first = F.col("part_pos").cast("long") * lines + 1
    cut = files.withColumn("slice", F.explode_outer(count_up(F.lit(0).cast("long"), F.greatest(F.ceil(lines / slice_lines) - 1, F.lit(0)))))
    low = first + F.col("slice") * slice_lines
    return cut.select("*", (lines <= slice_lines).alias("whole"), low.alias("low"),
                      F.least(low + slice_lines, first + lines).alias("high")).withColumn("high", F.col("high") - 1)


def number_lines(slices: DataFrame, keys: Sequence[str] = ("spec_id", "file_name")) -> DataFrame:
    """Expand spread slices of the files that ``keys`` name into their lines, in order, within each partition."""
    lines = slices.select(*keys, "slice", "whole", "repeats_per_line",
                          F.explode_outer(count_up(F.col("low"), F.col("high"))).alias("number"))
    line = number_line(F.col("number"), F.col("repeats_per_line"))
    return lines.select(*keys, "slice", "whole",
                        F.when(F.col("number").isNull(), "").otherwise(line).alias("payload"))


def label_contents(files: DataFrame, keys: Sequence[str] = ("spec_id", "file_name")) -> DataFrame:
    """Content of each ``labels`` file: its stem and one LF."""
    return files.select(*keys, F.concat("stem", F.lit("\n")).alias("payload"))
