"""Scans of real files: whole files with their paths, and numbered lines.

The whole-file scan gives the same columns as the ``part_files`` listing table
(path, file_name, content, size_bytes, modified_at), so every operator runs on
either. Behaviour worth knowing:

- The executors list the folder (:mod:`partweave.sources.byte_ranges`) and read each file
  where its content is used; empty files are rows like others.
- Names starting with ``_`` or ``.`` are skipped, as Hadoop readers do.
- Text that is not UTF-8 gets U+FFFD, as from a Java decoder, and packed text is unpacked.
- A glob looks at names only; one that matches nothing is an error, as it is for Hadoop readers.

These scans read each file as one value, so a single file must stay below 2 GB;
:func:`read_lines` splits files of any size.
"""

from __future__ import annotations

import contextlib
import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.functions.names import basename
from partweave.functions.text import text_lines
from partweave.session import session_conf
from partweave.sources.byte_ranges import file_content, list_files

#: Bytes of small files that one task reads.
TASK_BYTES = 128 * 1024 * 1024


def scan_folder(spark: SparkSession, path: str, *, glob: str | None = None, recursive: bool = False,
                min_partitions: int | None = None) -> DataFrame:
    """(path, file_name, size_bytes, modified_at) of the visible files, dealt out to the tasks that will read them.

    ``min_partitions`` asks for at least so many tasks.
    """
    files = list_files(spark, path, recursive=recursive, hidden=False).withColumn("file_name", basename("path"))
    if glob:
        files = files.where(F.col("file_name").rlike("^" + fnmatch.translate(glob)))
    count, size = files.agg(F.count("*"), F.sum("size_bytes")).first()
    if glob and not count:
        raise FileNotFoundError(f"no file under {path} matches {glob}")
    tasks = max((size or 0) // TASK_BYTES + 1, min(count, spark.sparkContext.defaultParallelism), min_partitions or 1)
    return files.repartition(tasks, "path")


def read_whole_files(spark: SparkSession, path: str, *, glob: str | None = None,
                     recursive: bool = False, min_partitions: int | None = None) -> DataFrame:
    """One row per file under ``path`` (optionally only names matching ``glob``) with its text."""
    files = scan_folder(spark, path, glob=glob, recursive=recursive, min_partitions=min_partitions)
    text = F.make_valid_utf8(file_content("path", unpack=True).cast("string"))
    return files.select("path", "file_name", text.alias("content"), "size_bytes", "modified_at")


def read_binary_files(spark: SparkSession, path: str, *, glob: str | None = None,
                      recursive: bool = False) -> DataFrame:
    """One row per file under ``path`` with its exact bytes: path, file_name, content (BINARY), size_bytes."""
    files = scan_folder(spark, path, glob=glob, recursive=recursive)
    return files.select("path", "file_name", file_content("path").alias("content"), "size_bytes")


def read_text_lines(spark: SparkSession, path: str, *, glob: str | None = None) -> DataFrame:
    """One row per line of each file: path, line_no (1-based), line.

    Lines end at LF, CR LF or a lone CR; text after the last terminator is a
    line only if it is not empty.
    """
    files = read_whole_files(spark, path, glob=glob)
    return files.select("path", F.posexplode(text_lines("content")).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``, unnumbered: line. Large files are read by many tasks."""
    return spark.read.text(path).select(F.make_valid_utf8("value").alias("line"))


@contextlib.contextmanager
def scan_hint(spark: SparkSession, min_partitions: int | None):
    """Ask file scans run inside the block for at least ``min_partitions`` splits.

    Spark packs small files into shared splits; this lowers the split size so
    many small files are read by many tasks. Rows never change.
    """
    if min_partitions is not None and (not isinstance(min_partitions, int) or min_partitions < 1):
        raise ValueError(f"minimum partition count must be a positive integer: {min_partitions!r}")
    with session_conf(spark, {"spark.sql.files.minPartitionNum": min_partitions}):
        yield
