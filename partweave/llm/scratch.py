"""Tables an operator writes between its steps, in the folder all executors share."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.session import new_work_dir


_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextlib.contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that operators store within the block once it ends.

    Write results inside the block: they are read from those tables. Yields the list of
    folders to remove, to which the caller may add others that it made itself.
    """
    folders: list[str] = []
    token = _PASSING.set(folders)
    try:
        yield folders
    finally:
        _PASSING.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor lose it with an executor. The
    folders stay until the cluster clears its checkpoint folder, since results that
    are read later may still need them; within ``passing_tables`` they go when its block ends.
    """
    path = new_work_dir(df.sparkSession, label)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str) -> Column:
    """(id, position): a key that tells rows apart even where ids repeat or are null.

    It holds for one reading only: the position depends on how the input is cut into
    partitions, which changes with the number of cores. See ``numbered`` for a lasting key.
    """
    return F.struct(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("at"))


def numbered(docs: DataFrame, id_col: str, columns: list[str] | None = None) -> DataFrame:
    """(key, row): the rows of ``docs`` (or some of their columns), written once with their ``row_key``.

    Whatever reads the result, in whatever job, finds the same key at the same row.
    """
    return stored(docs.select(row_key(id_col).alias("key"), F.struct(*(columns or ["*"])).alias("row")), "rows")
