"""End-to-end jobs: merges, splits, generators and the word-character report.

Each job takes an input DataFrame (a whole-file scan or a listing table with the
same columns), an output folder and its parameters; it writes files through
:func:`write_named_files` and returns the materialised manifest of what it wrote.

Merge jobs (one output file per chunk or key):

================  ==============  =====  ==============  ==============  ==========
job               input           key    order           name            bytes
================  ==============  =====  ==============  ==============  ==========
merge_parts       all visible     strict distinct content <chunk>_abc.log UTF-8 + LF
merge_glob        ``*_[a-c].txt`` strict distinct content <chunk>         UTF-8 + LF
merge_directory   all visible     strict distinct content <chunk>         UTF-8 + LF
reassemble_parts  all visible     strict part id          <chunk>_abc.log UTF-8 + LF
merge_utf16       ``*_[a-c].txt`` path   name, then path  <key>.txt       UTF-16BE
================  ==============  =====  ==============  ==============  ==========

The strict merges fail before writing anything when a read file breaks the
``<chunk>_<part>`` rule (the check reads only paths). ``set_aside_bad_names`` takes such
files out first and lists them in a table; ``reassemble_parts`` does so on its own.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.functions.hashing import java_bucket
from partweave.functions.names import (MERGED_SUFFIX, UTF16_SUFFIX, basename, folder, is_hidden, is_unsafe_name,
                                       is_valid_part_name, lenient_key, matches_letter_glob, unsafe_name_reason)
from partweave.operators import generate, skew
from partweave.operators.file_words import count_file_words
from partweave.operators.files import parsed_files, valid_files, with_file_name
from partweave.operators.merge import MODES, sliced_merge_rows
from partweave.operators.utf16 import file_states, utf16_to_utf8
from partweave.operators.words import count_report, frequent_word_chars
from partweave.session import ensure_checkpoint_dir, path_exists, store_table
from partweave.sinks.named_files import storable_name, write_named_files
from partweave.sources.byte_ranges import RANGE_BYTES, byte_ranges, list_files, read_ranges, storage_fn
from partweave.sources.files import read_whole_files, scan_hint

# Partition hints of the merge presets.
GLOB_MIN_PARTITIONS = 50
DIRECTORY_MIN_PARTITIONS = 5
# Partitions that write the texts of the UTF-16 merge: one per Java hash bucket.
UTF16_BUCKETS = 10


class BadPartNameError(ValueError):
    """A file read by a strict merge does not follow ``<chunk>_<part>``."""


def _only_glob(files: DataFrame) -> DataFrame:
    files = with_file_name(files)
    return files.where(matches_letter_glob("file_name"))


def check_part_names(files: DataFrame) -> None:
    """Fail when a visible file's name breaks the strict rule (reads only paths)."""
    bad = parsed_files(files, []).where(~F.col("valid")).select("path").limit(1).collect()
    if bad:
        raise BadPartNameError(f"file name does not split into <chunk>_<part>: {bad[0]['path']}")


def set_aside_bad_names(files: DataFrame, quarantine_dir: str, glob: bool = False) -> DataFrame:
    """List visible files that break the strict rule in a table and return all other rows.

    The Parquet table (path, file_name, field_count) goes to ``quarantine_dir``. With
    ``glob`` only files that the letter-part pattern reads are looked at and returned.
    """
    if glob:
        files = _only_glob(files)
    (parsed_files(files, []).where(~F.col("valid"))
     .select("path", "file_name", "field_count").write.parquet(quarantine_dir))
    name = basename("path")
    return files.where(is_hidden(name) | is_valid_part_name(name))


def check_glob_matches(files: DataFrame) -> None:
    """Fail when no file matches the letter-part glob."""
    if not _only_glob(files).select("path").limit(1).collect():
        raise FileNotFoundError("no input file matches *_[a-c].txt")


def merge_parts(files: DataFrame, out_dir: str, *, mode: str = "by_content",
                suffix: str = MERGED_SUFFIX, min_partitions: int | None = None,
                glob: bool = False, strict: bool = True,
                slice_bytes: int | None = None) -> DataFrame:
    """Merge every chunk's parts into ``<out_dir>/<chunk><suffix>``; returns the manifest.

    ``mode`` is ``by_content`` (distinct contents in content order),
    ``by_part`` (winning contents in part-id order) or ``all``. Each file gets
    one LF at its end. The folder must not exist; ``_SUCCESS`` is written
    after every file is in place. Manifest: file_name, chunk, rows, size_bytes, md5.

    A chunk heavier than ``slice_bytes`` (default: 256 MiB, raised to keep at
    most 100,000 slices) is cut into ranges of part id, file name or content
    that are sorted and written in parallel and then concatenated.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}: {mode!r}")
    spark = files.sparkSession
    if glob:
        files = _only_glob(files)
        check_glob_matches(files)
    if strict:
        check_part_names(files)
    data, order, distinct_on = sliced_merge_rows(files, mode, slice_bytes=slice_bytes)
    data = data.withColumn("out_name", F.concat("chunk", F.lit(suffix)))
    with scan_hint(spark, min_partitions):
        manifest = write_named_files(data, out_dir, "out_name", "content", order,
                                     keys=["out_name", "chunk"], distinct_on=distinct_on,
                                     file_terminator=b"\n", folder_exists="error", file_exists="error",
                                     sliced=True)
    return manifest.withColumnRenamed("out_name", "file_name")


def merge_glob(files: DataFrame, out_dir: str) -> DataFrame:
    """Letter parts ``*_[a-c].txt`` merged by content into ``<chunk>`` files."""
    return merge_parts(files, out_dir, suffix="", glob=True, min_partitions=GLOB_MIN_PARTITIONS)


def merge_directory(files: DataFrame, out_dir: str) -> DataFrame:
    """All parts of a folder merged by content into ``<chunk>`` files."""
    return merge_parts(files, out_dir, suffix="", min_partitions=DIRECTORY_MIN_PARTITIONS)


def reassemble_parts(files: DataFrame, out_dir: str, quarantine_dir: str,
                     slice_bytes: int | None = None) -> DataFrame:
    """Part-order merge into ``<chunk>_abc.log`` files, quarantining bad names.

    Badly named visible files are written as a Parquet table (path, file_name,
    field_count) to ``quarantine_dir``. Manifest: file_name, chunk, part_count,
    size_bytes, md5.
    """
    if path_exists(out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    set_aside_bad_names(files, quarantine_dir)
    manifest = merge_parts(files, out_dir, mode="by_part", strict=False, slice_bytes=slice_bytes)
    return manifest.withColumnRenamed("rows", "part_count")


def utf16_input(files: DataFrame, slice_bytes: int | None = None) -> DataFrame:
    """Glob-matched files with their lenient key, output name, Java bucket and slice."""
    data = _only_glob(files).withColumn("key", lenient_key("path"))
    sizes = data.select("key", "path", "file_name", "size_bytes").distinct()
    bounds = skew.plan_slices(sizes, "key", "file_name", "size_bytes", slice_weight=slice_bytes)
    data = (data.withColumn("out_name", F.concat("key", F.lit(UTF16_SUFFIX)))
            .withColumn("bucket", java_bucket("key", UTF16_BUCKETS))
            .withColumn("content", F.coalesce("content", F.lit(""))))
    return skew.assign_slices(data, bounds, "key", "file_name")


def merge_utf16(files: DataFrame, out_dir: str, slice_bytes: int | None = None) -> DataFrame:
    """All contents of each lenient key, in name then path order, as ``<key>.txt`` in UTF-16BE.

    Any task may sort a slice of a key; the partition equal to the key's Java hash bucket,
    one of ten, then writes the text. The folder may exist but no file is ever
    overwritten; retried tasks write to fresh staging files. Manifest: file_name, key,
    bucket, rows, size_bytes, md5.
    """
    check_glob_matches(files)
    manifest = write_named_files(utf16_input(files, slice_bytes), out_dir, "out_name",
                                 F.encode("content", "UTF-16BE"), ["file_name", "path"],
                                 keys=["out_name", "key", "bucket"], distinct_on="path", folder_exists="ok",
                                 file_exists="error", publish_success=False, join_by=("bucket", UTF16_BUCKETS),
                                 sliced=True)
    return manifest.withColumnRenamed("out_name", "file_name")


def merge_two_sinks(files: DataFrame, utf8_dir: str, utf16_dir: str, slice_bytes: int | None = None) -> DataFrame:
    """The lenient all-content merge computed once and written through both sinks.

    The rows are placed by key and slice and sorted once, then checkpointed to the shared
    folder; both writers read that checkpoint as it is, without a shuffle. UTF-8 ``<key>``
    files end with LF and get ``_SUCCESS``; UTF-16 ``<key>.txt`` files have no terminator.
    """
    ensure_checkpoint_dir(files.sparkSession)
    check_glob_matches(files)
    placed = (utf16_input(files, slice_bytes)
              .select("key", "out_name", "bucket", "slice", "whole", "file_name", "path", "content")
              .repartition("key", "slice").sortWithinPartitions("key", "slice", "file_name", "path")
              .checkpoint(eager=True))
    utf8 = write_named_files(placed, utf8_dir, "key", "content", distinct_on="path", file_terminator=b"\n",
                             folder_exists="error", presorted=True, sliced=True)
    utf16 = write_named_files(placed, utf16_dir, "out_name", F.encode("content", "UTF-16BE"),
                              keys=["out_name", "key", "bucket"], distinct_on="path", folder_exists="ok",
                              file_exists="error", publish_success=False, join_by=("bucket", UTF16_BUCKETS),
                              presorted=True, sliced=True)
    return (utf8.select("key", F.col("key").alias("utf8_name"), F.col("size_bytes").alias("utf8_size"),
                        F.col("md5").alias("utf8_md5"))
            .join(utf16.select("key", F.col("out_name").alias("utf16_name"),
                               F.col("size_bytes").alias("utf16_size"), F.col("md5").alias("utf16_md5")),
                  "key"))


def concat_directory(files: DataFrame, out_dir: str, slice_bytes: int | None = None) -> DataFrame:
    """Join the files of each folder, in path order, into one file per folder.

    Every file counts, hidden names included; sources are not touched. The
    output of a folder is named by its URL-encoded path. Contents may be texts or bytes;
    bytes are joined as they are. Manifest: folder, out_name, rows (files), size_bytes, md5.
    """
    data = (files.select("path", "content")
            .withColumn("folder", folder("path"))
            .withColumn("out_name", F.url_encode("folder")))
    meta = files.select("path", "size_bytes").distinct().withColumn("folder", folder("path"))
    bounds = skew.plan_slices(meta, "folder", "path", "size_bytes", slice_weight=slice_bytes)
    data = skew.assign_slices(data, bounds, "folder", "path")
    return write_named_files(data, out_dir, "out_name", "content", ["path"],
                             keys=["out_name", "folder"], distinct_on="path",
                             folder_exists="error", sliced=True)


def join_stored_outputs(files: DataFrame, out_dir: str, slice_bytes: int | None = None) -> DataFrame:
    """Join each folder's stored bytes (path, content BINARY) into one file, or leave a damaged folder out.

    Content NULL means that a file cannot be read; its folder is not joined. One row per
    folder: folder, file_count, unreadable_count, size_bytes and md5, the last two NULL if
    it is not joined.
    """
    sized = files.withColumn("size_bytes", F.octet_length("content").cast("long"))
    listed = store_table(sized.select("path", "size_bytes").distinct().withColumn("folder", folder("path")), "listing")
    folders = listed.groupBy("folder").agg(F.count("*").alias("file_count"),
                                           F.count(F.when(F.col("size_bytes").isNull(), True)).alias("unreadable_count"))
    whole = (sized.withColumn("folder", folder("path"))
             .join(folders.where("unreadable_count > 0"), "folder", "left_anti").drop("folder"))
    joined = concat_directory(whole, out_dir, slice_bytes).select("folder", "size_bytes", "md5")
    return folders.join(joined, "folder", "left")


def join_files(files: DataFrame, out_dir: str, name: str, group: str, slice_bytes: int | None = None,
               range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Join the bytes of all files with equal ``group``, in path order, into one file called ``name``.

    ``files`` has path, size_bytes and the two columns. Only ranges of the files are placed
    and sorted: each is read by the task that writes it, so contents are never shuffled.
    One row per file written: the two columns, size_bytes, md5.
    """
    spark = files.sparkSession
    ranges = byte_ranges(files, range_bytes).withColumn("place", F.struct("path", "start"))
    bounds = skew.plan_slices(ranges, group, "place", "length", slice_weight=slice_bytes)
    keys = [name, group, "slice", "whole"]
    placed = skew.assign_slices(ranges, bounds, group, "place")
    tasks = min(max(placed.select(group, "slice").distinct().count(), 1), 32 * spark.sparkContext.defaultParallelism)
    placed = (placed.select(*keys, "path", "start", "length").repartition(tasks, group, "slice")
              .sortWithinPartitions(*keys, "path", "start"))
    return write_named_files(read_ranges(placed), out_dir, name, "data", keys=[name, group], folder_exists="error",
                             presorted=True, sliced=True).select(name, group, "size_bytes", "md5")


def join_folders(spark: SparkSession, in_dir: str, out_dir: str, slice_bytes: int | None = None,
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Join the files of each folder under ``in_dir``, byte for byte and in path order, into one file per folder.

    Files of any size and encoding count, hidden, packed and empty ones too. Outputs are
    named as by :func:`concat_directory`. One row per folder with files: folder, file_count,
    size_bytes, md5.
    """
    files = (list_files(spark, in_dir, recursive=True).withColumn("folder", folder("path"))
             .withColumn("out_name", F.url_encode("folder")))
    joined = join_files(files, out_dir, "out_name", "folder", slice_bytes, range_bytes)
    return (files.groupBy("folder").agg(F.count("*").alias("file_count"))
            .join(joined.select("folder", "size_bytes", "md5"), "folder"))


def merged_word_count(files: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Reassemble the part files, then count the words of the merged files: word, n, file_count.

    A word cut in two between parts counts as one. Merged files are read as byte ranges, so
    neither their size nor that of a line matters. Badly named files are listed in ``quarantine_dir``.
    """
    written = reassemble_parts(files, out_dir, quarantine_dir)
    path = F.concat(F.lit(out_dir.rstrip("/") + "/"), "stored_name")
    return count_file_words(written.select(path.alias("path"), "size_bytes"))


# Records per slice of a hot key in the split (weights are record counts).
SPLIT_SLICE_RECORDS = 4_000_000


def key_file_names(keys: DataFrame, key: str = "k") -> DataFrame:
    """(k, file_name) of each distinct key: the key itself, or a shortened name if it is too long.

    Fails if two keys would share a name.
    """
    named = keys.select(key).distinct().withColumn("file_name", storable_name(key))
    shared = named.groupBy("file_name").agg(F.min(key).alias("a"), F.max(key).alias("b")).where("a != b").head()
    if shared:
        raise ValueError(f"two keys share the file name {shared['file_name']!r}: {shared['a']!r}, {shared['b']!r}")
    return named


def split_by_key(records: DataFrame, out_dir: str, quarantine_dir: str, names_dir: str,
                 slice_records: int | None = None) -> DataFrame:
    """Route each record's body, as one line, into the file named by its key.

    Records are hash-partitioned by key once (a key with more records than a
    slice is cut into record-id ranges written in parallel and concatenated);
    copies of a record (equal record_id) sort together and are written once. Records with NULL body are
    skipped; records whose key cannot name a file go to a Parquet quarantine
    table (record_id, k, reason). No existing file is overwritten.

    The Parquet table ``names_dir`` (k, file_name) says which file holds which key: a key
    over 255 bytes gets a shorter name, and two keys with one name are an error, both
    settled before any record is written. Manifest: k, file_name, rows (records), size_bytes, md5.
    """
    (records.where(is_unsafe_name("k")).select("record_id", "k", unsafe_name_reason("k").alias("reason"))
     .distinct().write.parquet(quarantine_dir))
    data = records.where(~is_unsafe_name("k") & F.col("body").isNotNull()).select("k", "record_id", "body")
    key_file_names(data).write.parquet(names_dir)
    meta = data.select("k", "record_id").withColumn("one", F.lit(1))
    bounds = skew.plan_slices(meta, "k", "record_id", "one", slice_weight=slice_records,
                              minimum=SPLIT_SLICE_RECORDS)
    data = skew.assign_slices(data, bounds, "k", "record_id")
    return write_named_files(data.withColumn("file_name", storable_name("k")), out_dir, "file_name", "body",
                             ["record_id"], keys=["file_name", "k"], distinct_on="record_id",
                             row_terminator=b"\n", folder_exists="ok", file_exists="error",
                             publish_success=False, sliced=True)


def _generation_partitions(spark: SparkSession, n_files: int) -> int:
    return max(1, min(n_files, 4 * spark.sparkContext.defaultParallelism))


def generate_number_parts(specs: DataFrame, out_dir: str, slice_lines: int = generate.SLICE_LINES) -> DataFrame:
    """Write the numbered-line part files of every ``numbers`` spec into ``<out>/<spec_id>/``.

    A file of more than ``slice_lines`` lines is generated by many tasks and then joined. Each file is created new (an existing file is an error). Manifest: spec_id,
    file_name, size_bytes, md5.
    """
    spark = specs.sparkSession
    files = generate.line_slices(generate.spec_files(specs, generate.LAYOUT_NUMBERS), slice_lines)
    n = _generation_partitions(spark, files.count())
    lines = generate.number_lines(generate.spread(files, n)).withColumn(
        "spec_dir", F.col("spec_id").cast("string"))
    manifest = write_named_files(lines, out_dir, "file_name", "payload", keys=["file_name", "spec_id", "spec_dir"],
                                 folder="spec_dir", folder_exists="ok", file_exists="error",
                                 publish_success=False, presorted=True, sliced=True)
    return manifest.select("spec_id", "file_name", "size_bytes", "md5")


def generate_label_parts(specs: DataFrame, out_dir: str) -> DataFrame:
    """Write the self-describing part files of every ``labels`` spec into ``<out>/<spec_id>/``."""
    spark = specs.sparkSession
    files = generate.spec_files(specs, generate.LAYOUT_LABELS)
    n = _generation_partitions(spark, generate.file_count(specs.where(F.col("layout") == "labels")))
    data = generate.label_contents(generate.spread(files, n)).withColumn(
        "spec_dir", F.col("spec_id").cast("string"))
    manifest = write_named_files(data, out_dir, "file_name", "payload", keys=["file_name", "spec_id", "spec_dir"],
                                 folder="spec_dir", folder_exists="ok", file_exists="error",
                                 publish_success=False, presorted=True)
    return manifest.select("spec_id", "file_name", "size_bytes", "md5")


def frequent_word_chars_job(lines: DataFrame, threshold, dedup: bool = True) -> DataFrame:
    """Count characters of words seen at least ``threshold`` times and print the report.

    ``threshold`` must be an integer (a bool or a string is an error). Returns
    the character counts (ch, n); the one-line report is printed. ``dedup`` drops
    copies of a (path, line_no); lines scanned from files have none.
    """
    if isinstance(threshold, bool) or not isinstance(threshold, int):
        raise TypeError(f"threshold must be an integer: {threshold!r}")
    ensure_checkpoint_dir(lines.sparkSession)
    counts = frequent_word_chars(lines, threshold, dedup=dedup).checkpoint()  # counted once for report and result
    print(count_report(counts).first()["report"])
    return counts


def write_chunks(files: DataFrame, chunks: DataFrame, out_dir: str) -> DataFrame:
    """Write the part-order merge of the given ``chunks`` only, replacing their files in ``out_dir``.

    Contents of other chunks are not read. An old file stays until its new one is complete.
    """
    chosen = valid_files(files, ["content", "size_bytes"], distinct=False).join(chunks.select("chunk"), "chunk", "left_semi")
    rows, order, distinct_on = sliced_merge_rows(chosen, "by_part")
    # the parts' own file_name decides which of them wins
    manifest = write_named_files(rows.withColumn("out_name", F.concat("chunk", F.lit(MERGED_SUFFIX))), out_dir,
                                 "out_name", "content", order, keys=["out_name", "chunk"], distinct_on=distinct_on,
                                 file_terminator=b"\n", folder_exists="ok", file_exists="replace",
                                 publish_success=False, sliced=True)
    return manifest.withColumnRenamed("out_name", "file_name")


def resume_reassembly(files: DataFrame, out_dir: str, plan: DataFrame) -> DataFrame:
    """Write the planned files marked 'write' into ``out_dir``, leaving finished ones alone.

    Files are rewritten in place through the staged writer (a partial file
    from the stopped run is replaced). Staged files the stopped run left under
    ``_temporary`` are never published; removing them is left to whoever owns
    them. ``_SUCCESS`` is written once every file marked 'write' has been
    written with its planned size ('keep' files were verified by the listing
    the plan came from). Returns the manifest of the files written now.
    """
    todo = plan.where(F.col("action") == "write")
    name = F.regexp_replace("file_name", f"{MERGED_SUFFIX.replace('.', '[.]')}$", "")
    manifest = write_chunks(files, todo.select(name.alias("chunk")), out_dir)
    written = manifest.select("file_name", F.col("size_bytes").alias("written"))
    unfinished = (todo.join(written, "file_name", "left")
                  .where(F.col("written").isNull() | (F.col("written") != F.col("size_bytes")))
                  .limit(1).count())
    if unfinished == 0:
        _mark_complete(out_dir)
    return manifest


def _mark_complete(folder: str) -> None:
    filesystem, root = storage_fn()(folder)
    with filesystem.open_output_stream(f"{root}/_SUCCESS", compression=None):
        pass


def refresh_merged(files: DataFrame, present: DataFrame, out_dir: str) -> DataFrame:
    """Merge again, in part order, only the chunks without an output or with files newer than it.

    ``present`` lists the outputs there are (file_name, size_bytes, modified_at); an empty
    one counts as missing. Which chunks to write is decided from names and times alone. One
    row per file written: file_name, reason ('new' or 'outdated'), newest_at, size_bytes, md5.
    """
    newest = (valid_files(files, ["modified_at"]).groupBy("chunk").agg(F.max("modified_at").alias("newest_at"))
              .withColumn("file_name", F.concat("chunk", F.lit(MERGED_SUFFIX))))
    there = present.where("size_bytes > 0").select("file_name", F.col("modified_at").alias("written_at"))
    reason = F.when(F.col("written_at").isNull(), "new").when(F.col("newest_at") > F.col("written_at"), "outdated")
    todo = store_table(newest.join(there, "file_name", "left").withColumn("reason", reason).where("reason IS NOT NULL"), "refresh")
    written = write_chunks(files, todo, out_dir).select("file_name", "size_bytes", "md5")
    return todo.join(written, "file_name").select("file_name", "reason", "newest_at", "size_bytes", "md5")


def convert_utf16(blocks: DataFrame, out_dir: str, failed_dir: str) -> DataFrame:
    """Write UTF-16BE files again in UTF-8, under their names, in one new folder for each source folder.

    ``blocks`` (path, start, data) is as for :func:`partweave.operators.utf16.utf16_to_utf8`.
    Files that are not valid or cannot be read are not converted; the table ``failed_dir``
    (path, state) lists them. One row per file: path, state, char_count, size_bytes, md5.
    The files are decoded twice: first to find the valid ones, then to write them.
    """
    decoded = utf16_to_utf8(blocks)
    states = store_table(file_states(decoded), "states")
    states.where("state != 'converted'").select("path", "state").write.parquet(failed_dir)
    good = (decoded.join(states.where("state = 'converted'"), "path", "left_semi")
            .withColumn("file_name", basename("path")).withColumn("folder", F.url_encode(folder("path"))))
    written = write_named_files(good, out_dir, "file_name", "data", ["start"], keys=["file_name", "folder", "path"],
                                folder="folder", distinct_on="start", folder_exists="error")
    return states.join(written.select("path", "size_bytes", "md5"), "path", "left")


def utf16_file_blocks(spark: SparkSession, in_dir: str) -> DataFrame:
    """The blocks of the visible ``.txt`` files under ``in_dir``, each file read by one task."""
    files = list_files(spark, in_dir, recursive=True, hidden=False).where(F.col("path").endswith(".txt"))
    tasks = min(max(files.count(), 1), 32 * spark.sparkContext.defaultParallelism)
    return read_ranges(byte_ranges(files).repartition(tasks, "path").sortWithinPartitions("path", "start"))


def generate_then_merge(specs: DataFrame, parts_dir: str, out_dir: str) -> DataFrame:
    """Generate the part files of every spec, then merge each spec's folder by content.

    Part files go to ``<parts_dir>/<spec_id>/``; what was written there is read again and
    merged into ``<out_dir>/<spec_id>/<chunk>_abc.log``. One run merges all folders. Each
    appears at once, complete with its ``_SUCCESS``; if one of them exists already, nothing
    is written. Specs of numbered lines without a number of lines or repeats are left
    out. One row per merged file: spec_id, file_name, part_count, size_bytes, md5.
    """
    spark, storage = specs.sparkSession, storage_fn()
    filesystem, root = storage(out_dir)
    sized = F.col("lines_per_part").isNotNull() & F.col("repeats_per_line").isNotNull()
    specs = specs.where((F.col("layout") != generate.LAYOUT_NUMBERS) | sized)
    for row in specs.select("spec_id").distinct().collect():  # one row for each folder to publish
        if path_exists(f"{out_dir}/{row['spec_id']}"):
            raise FileExistsError(f"output folder already exists: {out_dir}/{row['spec_id']}")
    filesystem.create_dir(storage(parts_dir)[1], recursive=True)
    generate_number_parts(specs, parts_dir)
    generate_label_parts(specs, parts_dir)
    spec = F.element_at(F.split("path", "/"), -2)
    # the spec becomes part of the chunk's name, so that equal chunks of two specs stay apart
    files = read_whole_files(spark, parts_dir, recursive=True)
    files = files.withColumn("file_name", F.concat(spec, F.lit(":"), "file_name"))
    rows, order, distinct_on = sliced_merge_rows(files, "by_content")
    spec_dir, chunk = F.substring_index("chunk", ":", 1), F.substring_index("chunk", ":", -1)
    rows = rows.withColumn("spec_dir", spec_dir).withColumn("out_name", F.concat(chunk, F.lit(MERGED_SUFFIX)))
    pending = f"{root}/_pending-{uuid.uuid4().hex}"
    uri = out_dir.rstrip("/") + pending.removeprefix(root)
    merged = write_named_files(rows, uri, "out_name", "content", order, keys=["out_name", "chunk", "spec_dir"], folder="spec_dir",
                               distinct_on=distinct_on, file_terminator=b"\n", publish_success=False, sliced=True)
    for made in filesystem.get_file_info(pafs.FileSelector(pending)):
        _mark_complete(f"{uri}/{made.base_name}")
        filesystem.move(made.path, f"{root}/{made.base_name}")
    filesystem.delete_dir(pending)
    parts = valid_files(files, []).groupBy("chunk").agg(F.count("*").alias("part_count"))
    return merged.join(parts, "chunk").select(F.col("spec_dir").cast("long").alias("spec_id"), F.col("out_name").alias("file_name"),
                                              "part_count", "size_bytes", "md5")


__all__ = [
    "BadPartNameError", "check_part_names", "set_aside_bad_names", "key_file_names", "merge_parts", "merge_glob", "merge_directory",
    "reassemble_parts", "merge_utf16", "merge_two_sinks", "concat_directory", "join_stored_outputs",
    "join_files", "join_folders", "merged_word_count", "split_by_key",
    "generate_number_parts", "generate_label_parts", "frequent_word_chars_job",
    "write_chunks", "resume_reassembly", "refresh_merged", "convert_utf16", "utf16_file_blocks", "generate_then_merge",
    "check_glob_matches",
]
