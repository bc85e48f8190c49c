"""Structured Streaming versions of the jobs.

Sources are folders of Parquet files read with ``readStream`` (new files are new
input). Spark keeps all progress and state in the streaming checkpoint, so a stopped job
resumes where it left off without losing or repeating input:

- aggregations (word counts, hourly counts) live in Spark's state store, and
  :func:`current_counts` reads their current answer from there;
- copies of an input row (equal path, line or record id) are removed with
  streaming ``dropDuplicates``, whose state spans all batches;
- the merge adds each batch of new parts to a table and writes the files of the chunks it touches again;
- the split writes only a batch's new lines, as further segments of their keys' files;
  :func:`join_segments` puts the files together when they are wanted.

A batch that runs again after a stop replaces its own partition of those tables.

The ``stream_*`` functions taking ``(spark, data_dir)`` run a job over the
tables of a data folder until all available input is processed and return the
final result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from partweave.functions.names import is_hidden, unsafe_name_reason
from partweave.functions.text import space_tokens
from partweave.operators import skew
from partweave.operators.files import with_file_name, with_parse
from partweave.plans.jobs import join_files, write_chunks
from partweave.session import new_work_dir, store_table
from partweave.sinks.named_files import digest_slices, storable_name, write_named_files
from partweave.sources.byte_ranges import read_lines
from partweave.sources.files import TASK_BYTES
from partweave.sources.tables import read_table

# Buckets by which the table of parts is partitioned; a batch reads only those it touches.
PART_BUCKETS = 64
# Records of a key that one segment file holds at most, about.
SEGMENT_RECORDS = 1_000_000
# Lateness allowed before an hourly window closes in the watermarked count.
DEFAULT_LATENESS = "2 hours"


# ---------------------------------------------------------------- plumbing


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a data folder, whether ``<name>.parquet`` is a file or a folder of files."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a stream accepts no plain path of a single file, but does accept a pattern that matches one
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None):
    """Stream every Parquet file that lands in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that works off what there is, or with ``available_now`` off runs on."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_counts(counts: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a streaming aggregation current in Spark's state store, for :func:`current_counts` to read."""
    return start(counts.writeStream.outputMode("update").format("noop"), checkpoint, available_now)


def current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups of a streaming aggregation after its last finished batch: its keys, ``count`` and ``sum``."""
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")


# ---------------------------------------------------------------- aggregations


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming word counts; a repeated (path, line_no) counts once, however late."""
    distinct_lines = lines.dropDuplicates(["path", "line_no"])
    return (distinct_lines.where(F.col("line").isNotNull())
            .select(F.explode(space_tokens("line")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def arrivals_hourly_updates(files: DataFrame) -> DataFrame:
    """Visible files counted once per path, per UTC hour of modified_at."""
    visible = with_file_name(files).where(~is_hidden("file_name")).select("path", "size_bytes", "modified_at")
    distinct_files = visible.dropDuplicates(["path"])
    return (distinct_files.groupBy(F.window("modified_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
            .select(F.col("w.start").alias("window_start"), "file_count", "size_bytes"))


def key_counts_hourly_updates(records: DataFrame) -> DataFrame:
    """Records counted once per record_id, per key and UTC hour of logged_at; nothing dropped."""
    keyed = records.where(F.col("k").isNotNull()).select("record_id", "k", "logged_at")
    return (keyed.dropDuplicates(["record_id"])
            .groupBy("k", F.window("logged_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("record_count"))
            .select("k", F.col("w.start").alias("window_start"), "record_count"))


def key_counts_watermarked(records: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Hourly per-key counts that close an hour once the watermark passes it.

    Records later than ``lateness`` behind the newest seen logged_at are
    dropped; copies of a record within the lateness are counted once. State
    for closed hours is discarded, so memory stays bounded.
    """
    keyed = (records.where(F.col("k").isNotNull()).select("record_id", "k", "logged_at")
             .withWatermark("logged_at", lateness))
    return (keyed.dropDuplicatesWithinWatermark(["record_id"])
            .groupBy("k", F.window("logged_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("record_count"))
            .select("k", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "record_count"))


def landed_part_updates(landings: DataFrame) -> DataFrame:
    """The earliest file of each part of each delivery; repeated rows change nothing."""
    named = with_parse(with_file_name(landings).where(~is_hidden("file_name"))).where("valid")
    return named.groupBy("spec_id", "delivery_id", "chunk", "part").agg(F.min("modified_at").alias("landed_at"))


def complete_chunks(specs: DataFrame, landed: DataFrame) -> DataFrame:
    """Chunks whose promised parts have all landed: spec_id, delivery_id, chunk, completed_at.

    ``landed`` has one row per part (spec_id, delivery_id, chunk, part, landed_at).
    """
    promised = specs.select("spec_id", "chunk_count", F.array_distinct(F.array_compact("part_ids")).alias("promised"))
    number = F.col("chunk").try_cast("int")
    asked = number.between(1, F.col("chunk_count")) & (number.cast("string") == F.col("chunk")) & F.array_contains("promised", F.col("part"))
    return (landed.join(promised, "spec_id").where(asked)
            .groupBy("spec_id", "delivery_id", "chunk", F.size("promised").alias("parts"))
            .agg(F.count("*").alias("there"), F.max("landed_at").alias("completed_at"))
            .where("there = parts").select("spec_id", "delivery_id", "chunk", "completed_at"))


# ---------------------------------------------------------------- merge


def merge_parts_batch(state_dir: str, out_dir: str):
    """foreachBatch function that adds new parts to a table and merges the chunks they belong to again."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_parse(with_file_name(batch).where(~is_hidden("file_name"))).withColumns(
            {"bucket": F.pmod(F.xxhash64("chunk"), F.lit(PART_BUCKETS)).cast("int"), "batch": F.lit(batch_id)})
        # one partition for each batch, so running it again replaces it; bad names have no chunk and no bucket
        (parsed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "bucket").parquet(f"{state_dir}/parts"))
        parts = spark.read.parquet(f"{state_dir}/parts").where("valid")
        touched = parts.where(F.col("batch") == batch_id).select("chunk", "bucket").distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        written = write_chunks(parts.where(F.col("bucket").isin(buckets)), touched, out_dir)
        (written.select("file_name", F.col("rows").alias("part_count"), "size_bytes", "md5")
         .write.mode("overwrite").parquet(f"{state_dir}/written/batch={batch_id}"))

    return run


def start_merge_parts(files: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the streaming part-order merge of a stream of part files."""
    return start(files.dropDuplicates(["path"]).writeStream.foreachBatch(merge_parts_batch(state_dir, out_dir)),
                 checkpoint, available_now)


def merge_parts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current merged files: file_name, part_count, size_bytes, md5, as last written."""
    last = F.max_by(F.struct("part_count", "size_bytes", "md5"), "batch").alias("last")
    return spark.read.parquet(f"{state_dir}/written").groupBy("file_name").agg(last).select("file_name", "last.*")


def misnamed_parts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files that the streaming merge set aside for their names: path, file_name, field_count."""
    return spark.read.parquet(f"{state_dir}/parts").where("NOT valid").select("path", "file_name", "field_count")


# ---------------------------------------------------------------- split


def split_by_key_batch(state_dir: str, out_dir: str, segment_records: int = SEGMENT_RECORDS):
    """foreachBatch function that writes new records as further segments of their keys' files.

    The table ``segments`` says which segments count; files that a stopped batch left behind are not in it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("record_id", "k", "body", unsafe_name_reason("k").alias("reason")).persist()
        try:
            (records.where("reason IS NOT NULL").select("record_id", "k", "reason")
             .write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}"))
            lines = records.where("reason IS NULL AND body IS NOT NULL")
            bounds = skew.plan_slices(lines.select("k", "record_id", F.lit(1).alias("one")), "k", "record_id", "one",
                                      slice_weight=segment_records)
            lines = (skew.assign_slices(lines, bounds, "k", "record_id").withColumn("file_name", storable_name("k"))
                     .withColumn("part", F.concat(F.lit("part-"), "slice")))
            folder = f"{out_dir}/batch-{batch_id:09d}-{uuid.uuid4().hex[:8]}"
            written = write_named_files(lines, folder, "file_name", "body", ["record_id"], keys=["file_name", "k", "part"],
                                        folder="part", row_terminator=b"\n")
            (written.select("k", "file_name", F.concat(F.lit(f"{folder}/"), "stored_name").alias("path"), "rows", "size_bytes")
             .write.mode("overwrite").parquet(f"{state_dir}/segments/batch={batch_id}"))
        finally:
            records.unpersist()

    return run


def start_split_by_key(records: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                       available_now: bool = True, segment_records: int = SEGMENT_RECORDS) -> StreamingQuery:
    """Start the streaming per-key split of a stream of keyed records."""
    return start(records.select("record_id", "k", "body").dropDuplicates(["record_id"]).writeStream.foreachBatch(
        split_by_key_batch(state_dir, out_dir, segment_records)), checkpoint, available_now)


def join_segments(spark: SparkSession, state_dir: str, out_dir: str) -> DataFrame:
    """Put the segments written so far together, one file for each key: k, file_name, size_bytes, md5."""
    segments = spark.read.parquet(f"{state_dir}/segments").select("k", "file_name", "path", "size_bytes")
    return join_files(segments, out_dir, "file_name", "k")


def split_by_key_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per safe key: record_count, size_bytes and lines_md5 (md5 of its sorted lines). Runs when called."""
    segments = spark.read.parquet(f"{state_dir}/segments")
    tasks = segments.agg(F.sum("size_bytes")).first()[0] or 0
    files = segments.select("k", "path").repartition(tasks // TASK_BYTES + spark.sparkContext.defaultParallelism, "path")
    lines = store_table(read_lines(files).select("k", F.col("line").alias("raw")), "lines")
    lines = lines.withColumn("body", F.col("raw").cast("string"))
    bounds = skew.plan_text_slices(lines.select("k", "raw", (F.length("raw") + 1).alias("size")), "k", "raw", "size",
                                   group_weights=segments.select("k", F.col("size_bytes").alias("size")))
    digest = digest_slices(skew.assign_slices(lines, bounds, "k", "raw"), "k", "body", ["body"], row_terminator=b"\n")
    return digest.select("k", F.col("rows").alias("record_count"), "size_bytes", F.col("md5").alias("lines_md5"))


# ---------------------------------------------------------------- runs over a data folder


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the text_lines stream, once all of it is processed."""
    checkpoint = new_work_dir(spark, "stream-words")
    _run(start_counts(word_count_updates(table_stream(spark, data_dir, "text_lines")), checkpoint))
    return current_counts(spark, checkpoint).select("word", F.col("count").alias("n"))


def stream_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per UTC hour of modification, from the part_files stream."""
    checkpoint = new_work_dir(spark, "stream-arrivals")
    _run(start_counts(arrivals_hourly_updates(table_stream(spark, data_dir, "part_files")), checkpoint))
    return current_counts(spark, checkpoint).select(
        F.col("window.start").alias("window_start"), F.col("count").alias("file_count"), F.col("sum").alias("size_bytes"))


def stream_key_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key and UTC hour of logging, late records included."""
    checkpoint = new_work_dir(spark, "stream-key-hours")
    _run(start_counts(key_counts_hourly_updates(table_stream(spark, data_dir, "key_records")), checkpoint))
    return current_counts(spark, checkpoint).select(
        "k", F.col("window.start").alias("window_start"), F.col("count").alias("record_count"))


def stream_complete_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks that can be merged, as their last promised part has landed.

    Spark's state store holds the parts seen so far; the list is read from it after any batch.
    """
    checkpoint = new_work_dir(spark, "stream-landed")
    _run(start_counts(landed_part_updates(table_stream(spark, data_dir, "spec_landings")), checkpoint))
    landed = current_counts(spark, checkpoint).withColumnRenamed("min", "landed_at")
    return complete_chunks(read_table(spark, data_dir, "gen_specs"), landed)


def stream_key_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly per-key counts (hours still open at the end are not reported)."""
    out = new_work_dir(spark, "stream-key-closed")
    closed = key_counts_watermarked(table_stream(spark, data_dir, "key_records"))
    _run(start(closed.writeStream.format("parquet").option("path", out), new_work_dir(spark, "stream-key-closed-state")))
    return spark.read.schema(closed.schema).parquet(out)


def stream_merge_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming part-order merge run until all part files are processed."""
    state = new_work_dir(spark, "stream-merge-state")
    _run(start_merge_parts(table_stream(spark, data_dir, "part_files"), new_work_dir(spark, "stream-merged"), state,
                           new_work_dir(spark, "stream-merge-checkpoint")))
    return merge_parts_result(spark, state)


def stream_split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming per-key split run until all records are processed."""
    state = new_work_dir(spark, "stream-split-state")
    _run(start_split_by_key(table_stream(spark, data_dir, "key_records"), new_work_dir(spark, "stream-split"), state,
                            new_work_dir(spark, "stream-split-checkpoint")))
    return split_by_key_result(spark, state)
