"""Files as ranges of bytes: listed by the executors, read undecoded, whatever their size.

:func:`list_files` walks folders level by level: each folder is a row that some task lists,
so neither the walk nor its result passes through Spark's driver. Empty and hidden files
are files like others. :func:`byte_ranges` cuts the files into ranges, a thin table that
can be placed and sorted at will, and :func:`read_ranges` then reads each range where it
lies. Nothing is decoded or unpacked on the way.

Storage is reached through ``pyarrow.fs`` from the Python tasks, as in the file writer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partweave.session import store_table

LISTING_SCHEMA = "path string, size_bytes long, modified_at timestamp, is_folder boolean"
#: Bytes of a range, and of the blocks in which a range is handed on.
RANGE_BYTES, BLOCK_BYTES = 64 * 1024 * 1024, 4 * 1024 * 1024


def storage_fn() -> Callable:
    """A self-contained function from a URI or path to (filesystem, path in it)."""
    known = {}

    def storage(uri):
        from pyarrow import fs
        if uri.startswith("file:") or "://" not in uri:
            return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
        scheme, _, rest = uri.partition("://")
        authority, _, path = rest.partition("/")
        if (scheme, authority) not in known:
            known[scheme, authority] = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        filesystem, base = known[scheme, authority]
        return filesystem, f"{base.rstrip('/')}/{path}"

    return storage


def _list_fn(hidden: bool) -> Callable:
    storage = storage_fn()

    def run(batches):
        import pyarrow as pa
        from pyarrow import fs
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                filesystem, path = storage(folder)
                found = [i for i in filesystem.get_file_info(fs.FileSelector(path)) if hidden or i.base_name[:1] not in ("_", ".")]
                for at in range(0, len(found), 10_000):
                    part = found[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([f"{folder.rstrip('/')}/{i.base_name}" for i in part], pa.string()),
                        pa.array([i.size or 0 for i in part], pa.int64()),
                        pa.array([i.mtime for i in part], pa.timestamp("us", "UTC")),
                        pa.array([i.type == fs.FileType.Directory for i in part], pa.bool_())],
                        names=["path", "size_bytes", "modified_at", "is_folder"])
    return run


def list_files(spark: SparkSession, folder: str, *, recursive: bool = False, hidden: bool = True) -> DataFrame:
    """(path, size_bytes, modified_at) of every file in ``folder``, and below it if ``recursive``.

    With ``hidden`` off, names that start with ``_`` or ``.`` are left out, folders included.
    A local path is written ``file:/...``. A missing folder is an error.
    """
    if "://" not in folder or folder.startswith("file:"):
        folder = "file:/" + folder.removeprefix("file:").lstrip("/")
    tasks = spark.sparkContext.defaultParallelism
    level, files = spark.createDataFrame([(folder,)], "folder string"), None
    while True:
        found = store_table(level.repartition(tasks, "folder").mapInArrow(_list_fn(hidden), LISTING_SCHEMA), "listing")
        here = found.where("NOT is_folder").drop("is_folder")
        files = here if files is None else files.unionByName(here)
        level = found.where("is_folder").select(F.col("path").alias("folder"))
        if not recursive or level.isEmpty():
            return files


def byte_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``files`` with one row for each range: adds ``start`` and ``length``. An empty file keeps one empty range."""
    last = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    return (files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(range_bytes).cast("long"))))
            .withColumn("length", F.least(F.lit(range_bytes), F.col("size_bytes") - F.col("start"))))


def spread(ranges: DataFrame) -> DataFrame:
    """Deal ranges out to tasks; Spark would keep such a small table together."""
    tasks = min(max(ranges.count(), 1), 32 * ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, "path", "start")


def read_ranges(ranges: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The bytes of each range in column ``data``, in the order of the rows and their partitions.

    A range comes as one row for each block, with the block's own ``start`` and ``length``;
    other columns are repeated. A file that has become shorter is an error.
    """
    storage = storage_fn()

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            path_at, start_at, length_at = map(batch.schema.get_field_index, ("path", "start", "length"))
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                path, at, left = (row.column(c)[0].as_py() for c in (path_at, start_at, length_at))
                filesystem, name = storage(path)
                with filesystem.open_input_file(name) as file:
                    while True:
                        size = min(left, block_bytes)
                        data = file.read_at(size, at) if size else b""
                        if len(data) != size:
                            raise OSError(f"{path} ends before byte {at + size}")
                        columns = list(row.columns)
                        columns[start_at], columns[length_at] = pa.array([at], pa.int64()), pa.array([size], pa.int64())
                        yield pa.RecordBatch.from_arrays([*columns, pa.array([data], pa.binary())], names=[*row.schema.names, "data"])
                        at, left = at + size, left - size
                        if not left:
                            break

    ranges = ranges.withColumns({"start": F.col("start").cast("long"), "length": F.col("length").cast("long")})
    return ranges.mapInArrow(run, T.StructType([*ranges.schema.fields, T.StructField("data", T.BinaryType())]))


def read_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``files`` with one row for each line of the file at ``path``: its bytes without the line feed, in column ``line``.

    A task holds about ``block_bytes`` of lines at a time, however long the file is.
    """
    storage = storage_fn()

    def run(batches):
        import io

        import pyarrow as pa
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                filesystem, name = storage(path)
                with filesystem.open_input_file(name) as file, io.BufferedReader(file, 1 << 20) as reader:
                    while lines := reader.readlines(block_bytes):
                        rows = batch.take(pa.array([i] * len(lines)))
                        yield rows.append_column("line", pa.array([x.removesuffix(b"\n") for x in lines], pa.binary()))

    return files.mapInArrow(run, T.StructType([*files.schema.fields, T.StructField("line", T.BinaryType())]))


def range_digests(ranges: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``ranges`` (path, start, length) with the ``md5`` of the bytes in each, read block by block."""
    storage = storage_fn()

    def run(batches):
        import hashlib

        import pyarrow as pa
        for batch in batches:
            digests = []
            for path, at, left in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length"))):
                filesystem, name = storage(path)
                digest = hashlib.md5()
                with filesystem.open_input_file(name) as file:
                    while left:
                        data = file.read_at(min(left, block_bytes), at)
                        if not data:
                            raise OSError(f"{path} ends before byte {at + left}")
                        digest.update(data)
                        at, left = at + len(data), left - len(data)
                digests.append(digest.hexdigest())
            yield batch.append_column("md5", pa.array(digests, pa.string()))

    return ranges.mapInArrow(run, T.StructType([*ranges.schema.fields, T.StructField("md5", T.StringType())]))


def file_content(path: Column | str, unpack: bool = False) -> Column:
    """All bytes of the file at ``path``, which must be fewer than 2 GB.

    ``unpack`` decompresses files whose names say that they are packed (``.gz``, ``.bz2``,
    ``.zst``). As a column it is only read where it is used, so questions about names and
    sizes open no file.
    """
    storage = storage_fn()

    @F.arrow_udf("binary")
    def read(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in paths:
            for uri in batch.to_pylist():  # one file at a time, so that a batch of names never is a batch of files
                filesystem, name = storage(uri)
                with filesystem.open_input_stream(name, compression="detect" if unpack else None) as file:
                    yield pa.array([file.read()], pa.binary())

    return read(path)
