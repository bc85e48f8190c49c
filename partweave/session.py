"""Session helpers: building a session and finding shared working folders.

Jobs that write side tables (manifests, quarantine tables, streaming state)
put them under the shared folder the cluster names in ``spark.checkpoint.dir``.
A machine-local folder is only used when Spark runs in local mode and the
setting is absent.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Folders made for local applications without the setting, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def build_session(app_name: str = "partweave", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with settings the jobs rely on.

    UTC session time (hour and day buckets are UTC), adaptive execution with
    skew-join splitting, no web UI, and the RocksDB state store for streaming
    (deduplication state spans every key ever seen, so it lives on local disk
    rather than on the JVM heap).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for side tables, from ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, one fresh local
    folder serves the application, also for checkpoints. On a
    cluster a missing setting is an error, since a machine-local folder would
    not be visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    value = conf.get(CHECKPOINT_KEY, None)
    if not value:
        with contextlib.suppress(Exception):
            value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder all executors share; jobs keep manifests "
            "and state there")
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[application] = tempfile.mkdtemp(prefix="partweave-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FOLDERS[application])
    return _LOCAL_FOLDERS[application]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/partweave/{label}-{uuid.uuid4().hex[:12]}"


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Only rows of successful task attempts survive, and later steps do not repeat the work.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str | int | None]):
    """Set session settings for the duration of a block, then restore them.

    Settings whose value is None are left alone.
    """
    old = {}
    for key, value in settings.items():
        if value is None:
            continue
        old[key] = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with ``os`` calls."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def path_exists(uri: str) -> bool:
    """Whether a local or ``file:`` path exists (other schemes: via pyarrow)."""
    if "://" not in uri or uri.startswith("file:"):
        return os.path.exists(local_path(uri))
    from pyarrow import fs as pafs
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound
