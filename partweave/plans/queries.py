"""Named queries over a data folder of listing tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (see :mod:`partweave.sources.tables`) and returns a DataFrame with
a fixed schema. Jobs that write files put them in a new folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.

The ``part_files`` table is itself a whole-file scan of landing folders, so the
scan queries apply the scan rules (one row per path, hidden names skipped) to
it; :mod:`partweave.sources.files` reads real folders into the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.functions.hashing import java_bucket
from partweave.functions.names import (MERGED_SUFFIX, UTF16_SUFFIX, basename, folder, is_hidden,
                                       lenient_key, matches_letter_glob)
from partweave.functions.names import strip_extension as names_strip_extension
from partweave.functions.text import text_lines as split_lines
from partweave.functions.text import code_points, utf16_unit_count
from partweave.operators import approx, audit, generate, keys, merge, placement, words
from partweave.operators.files import distinct_paths, valid_files, visible_files
from partweave.plans import file_sets, jobs
from partweave.session import ensure_checkpoint_dir, new_work_dir
from partweave.sinks.named_files import stream_digest, write_named_files
from partweave.sources import tables
from partweave.sources.files import read_binary_files, read_whole_files

# Output folders whose listing (the output_listing table) the audits read.
MERGED_OUTPUT_PREFIX = "hdfs://nn-1.example:8020/out/merged/"
UTF16_OUTPUT_PREFIX = "hdfs://nn-1.example:8020/out/utf16/"
# Threshold the word-character report uses unless told otherwise.
DEFAULT_THRESHOLD = 3
# Sizes that parts of cut texts, packs and sorted files keep to unless told otherwise.
PART_BYTES, PACK_BYTES, SORTED_FILE_BYTES = 8192, 65536, 65536


def _pf(spark, data_dir):
    return tables.part_files(spark, data_dir)


def _tl(spark, data_dir):
    return tables.text_lines(spark, data_dir)


def _kr(spark, data_dir):
    return tables.key_records(spark, data_dir)


# ---------------------------------------------------------------- scans


def scan_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visible file: path, file_name, content, size_bytes."""
    return visible_files(_pf(spark, data_dir), ["content", "size_bytes"]).select(
        "path", "file_name", "content", "size_bytes")


def scan_min_partitions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The whole-file scan with a minimum-partition hint of ``n``.

    The scan is planned when the result is used, so the hint is a setting of a session of
    its own and later scans are not affected. Rows never change with it.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"minimum partition count must be a positive integer: {n!r}")
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", str(n))
    return scan_whole_files(own, data_dir)


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of each visible file: path, line_no, line."""
    files = visible_files(_pf(spark, data_dir), ["content"])
    return (files.select("path", F.posexplode(split_lines("content")).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a whole-file scan of ``*_[a-c].txt`` reads: path, file_name, size_bytes."""
    files = visible_files(_pf(spark, data_dir), ["size_bytes"]).where(matches_letter_glob("file_name"))
    jobs.check_glob_matches(files)
    return files.select("path", "file_name", "size_bytes")


# ---------------------------------------------------------------- names


def parse_part_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of every distinct path's base name: path, file_name, valid, chunk, part."""
    from partweave.operators.files import with_parse
    data = with_parse(distinct_paths(_pf(spark, data_dir), []))
    return data.select("path", "file_name", "valid", "chunk", "part")


def path_prefix_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient merge key of every distinct path: path, key."""
    return (_pf(spark, data_dir).select("path").distinct()
            .select("path", lenient_key("path").alias("key")))


def part_name_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible files a strict merge fails on, written as a table and read back."""
    out = new_work_dir(spark, "quarantine")
    audit.part_name_quarantine(_pf(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- merges and file sets


def group_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk of valid files: file_count and every file's part id, sorted as text."""
    return merge.group_parts(_pf(spark, data_dir))


def dedup_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (chunk, part): the winning file (smallest name, then path), its content and the files sharing the part."""
    return merge.dedup_parts(_pf(spark, data_dir))


def concat_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: the distinct winning contents joined in content order (count, size, md5)."""
    d = merge.merge_digest(_pf(spark, data_dir), "by_content")
    return d.select("chunk", F.col("rows").alias("distinct_contents"), "size_bytes", "md5")


def concat_by_content_utf16_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """As concat_by_content, with contents ordered by UTF-16 code units."""
    d = merge.merge_digest(_pf(spark, data_dir), "by_content", utf16_order=True)
    return d.select("chunk", F.col("rows").alias("distinct_contents"), "size_bytes", "md5")


def concat_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: winning contents joined in part-id order (size, md5)."""
    return merge.merge_digest(_pf(spark, data_dir), "by_part").select("chunk", "size_bytes", "md5")


def concat_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: every file's content joined in file-name, then path order (count, size, md5)."""
    d = merge.merge_digest(_pf(spark, data_dir), "all")
    return d.select("chunk", F.col("rows").alias("file_count"), "size_bytes", "md5")


def merged_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part file behind every byte range and line of the merged files."""
    return merge.merged_source_map(_pf(spark, data_dir))


def merge_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks whose content-order and part-order merges differ, with both md5s."""
    return merge.merge_mode_diff(_pf(spark, data_dir))


def duplicate_parts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts delivered as two or more files: how many, which wins, how many distinct contents."""
    return audit.duplicate_parts_report(_pf(spark, data_dir))


def chunk_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: files, distinct parts, listed bytes and first and last modification time."""
    return audit.chunk_inventory(_pf(spark, data_dir))


def late_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files modified more than an hour after the first file of their chunk, with the delay."""
    return audit.late_parts(_pf(spark, data_dir))


def empty_and_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible files with empty ('empty') or unreadable (NULL, 'unreadable') content."""
    return audit.empty_and_unreadable_files(_pf(spark, data_dir))


def incomplete_letter_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks holding some but not all of the parts a, b and c."""
    return audit.incomplete_letter_chunks(_pf(spark, data_dir))


def numeric_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of digit part ids that reassemble wrongly as text or repeat a number."""
    return audit.numeric_order_risk(_pf(spark, data_dir))


def cross_folder_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base names delivered into two or more folders, with their paths and distinct contents."""
    return audit.cross_folder_name_clashes(_pf(spark, data_dir))


def _utf16_keys(files: DataFrame) -> DataFrame:
    """Keys of the UTF-16 merge with their output names."""
    return (visible_files(files, []).where(matches_letter_glob("file_name"))
            .select(lenient_key("path").alias("key")).distinct()
            .withColumn("file_name", F.concat("key", F.lit(UTF16_SUFFIX))))


def output_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned merged and UTF-16 outputs that already exist in the listed output folders."""
    files = _pf(spark, data_dir)
    listing = tables.output_listing(spark, data_dir)
    merged = merge.group_parts(files).select(F.concat("chunk", F.lit(MERGED_SUFFIX)).alias("file_name"))
    utf16 = _utf16_keys(files).select("file_name")
    return (audit.output_conflicts(merged, listing, MERGED_OUTPUT_PREFIX, "merged")
            .unionByName(audit.output_conflicts(utf16, listing, UTF16_OUTPUT_PREFIX, "utf16")))


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged outputs in the listed output folder whose chunk has no input file any more."""
    files = _pf(spark, data_dir)
    chunks = merge.group_parts(files).select("chunk")
    return audit.stale_outputs(chunks, tables.output_listing(spark, data_dir), MERGED_OUTPUT_PREFIX)


def stopped_run_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files staged under a _temporary folder by a run that never committed."""
    return audit.stopped_run_leftovers(tables.output_listing(spark, data_dir))


def _reassembly_plan(files: DataFrame) -> DataFrame:
    d = merge.merge_digest(files, "by_part", terminator=b"\n")
    return d.select(F.concat("chunk", F.lit(MERGED_SUFFIX)).alias("file_name"),
                    F.col("rows").alias("part_count"), "size_bytes", "md5")


def merge_parts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a stopped reassembly: write the unfinished outputs and return the plan.

    Each planned output is finished ('keep') or must be written ('write'). The files are
    written to a new folder, since the listed one belongs to the stopped run.
    """
    files = _pf(spark, data_dir)
    plan = audit.resume_plan(_reassembly_plan(files), tables.output_listing(spark, data_dir), MERGED_OUTPUT_PREFIX)
    ensure_checkpoint_dir(spark)
    plan = plan.checkpoint()  # decided once, then read by every step of the writing
    jobs.resume_reassembly(files, new_work_dir(spark, "resumed"), plan)
    return plan


# ---------------------------------------------------------------- jobs that write files


def merge_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict content-order merge into <chunk>_abc.log files; badly named files are set aside first."""
    files = jobs.set_aside_bad_names(_pf(spark, data_dir), new_work_dir(spark, "merge-quarantine"))
    return jobs.merge_parts(files, new_work_dir(spark, "merged")).select("file_name", "size_bytes", "md5")


def merge_glob_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict content-order merge of well named *_[a-c].txt files into <chunk> files."""
    files = jobs.set_aside_bad_names(_pf(spark, data_dir), new_work_dir(spark, "merge-glob-quarantine"), glob=True)
    return jobs.merge_glob(files, new_work_dir(spark, "merged-glob")).select("file_name", "size_bytes", "md5")


def merge_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict content-order merge of all well named files into <chunk> files."""
    files = jobs.set_aside_bad_names(_pf(spark, data_dir), new_work_dir(spark, "merge-dir-quarantine"))
    return jobs.merge_directory(files, new_work_dir(spark, "merged-dir")).select("file_name", "size_bytes", "md5")


def reassemble_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-order reassembly into <chunk>_abc.log files, quarantining badly named files."""
    m = jobs.reassemble_parts(_pf(spark, data_dir), new_work_dir(spark, "reassembled"),
                              new_work_dir(spark, "reassembly-quarantine"))
    return m.select("file_name", "part_count", "size_bytes", "md5")


def merge_utf16_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All contents per lenient key written as UTF-16BE <key>.txt files in bucket partitions."""
    m = jobs.merge_utf16(_pf(spark, data_dir), new_work_dir(spark, "utf16"))
    return m.select("file_name", "bucket", "size_bytes", "md5")


def merge_two_sinks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lenient merge written as UTF-8 <key> files and as UTF-16BE <key>.txt files."""
    return jobs.merge_two_sinks(_pf(spark, data_dir), new_work_dir(spark, "two-sinks-utf8"),
                                new_work_dir(spark, "two-sinks-utf16"))


def concat_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One file per folder joining its files in path order; sources stay untouched."""
    m = jobs.concat_directory(_pf(spark, data_dir), new_work_dir(spark, "concat-dir"))
    return m.select("folder", F.col("rows").alias("file_count"), "size_bytes", "md5")


def join_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stored output folder joined into one file, byte for byte; damaged folders are left out."""
    return jobs.join_stored_outputs(tables.read_table(spark, data_dir, "written_files"), new_work_dir(spark, "joined"))


def merged_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the merged files, so that words cut between two parts count as whole words."""
    return jobs.merged_word_count(_pf(spark, data_dir), new_work_dir(spark, "merged-words"),
                                  new_work_dir(spark, "merged-words-quarantine"))


def refresh_merged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged outputs that are missing or older than a file of their chunk, written anew.

    They go to a new folder, since the listed one belongs to another system.
    """
    prefix = F.lit(MERGED_OUTPUT_PREFIX)
    listing = tables.output_listing(spark, data_dir)
    present = (listing.where(F.startswith("path", prefix) & (folder("path") == prefix))
               .withColumn("file_name", F.substring("path", len(MERGED_OUTPUT_PREFIX) + 1, 1_000_000)))
    return jobs.refresh_merged(_pf(spark, data_dir), present, new_work_dir(spark, "refreshed"))


def convert_utf16_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored .txt outputs, which are UTF-16, written again as UTF-8; damaged ones are listed."""
    name = basename("path")
    files = tables.read_table(spark, data_dir, "written_files").where(name.endswith(".txt") & ~is_hidden(name))
    blocks = files.select("path", F.lit(0).cast("long").alias("start"), F.col("content").alias("data"))
    return jobs.convert_utf16(blocks, new_work_dir(spark, "utf8"), new_work_dir(spark, "not-converted"))


def generate_then_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part files of every spec, generated and then merged in one run."""
    return jobs.generate_then_merge(tables.gen_specs(spark, data_dir), new_work_dir(spark, "generated"),
                                    new_work_dir(spark, "generated-merged"))


def split_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's body written as a line of the file named by its key; unsafe keys quarantined."""
    m = jobs.split_by_key(_kr(spark, data_dir), new_work_dir(spark, "split"),
                          new_work_dir(spark, "split-quarantine"), new_work_dir(spark, "split-names"))
    return m.select("k", "file_name", F.col("rows").alias("record_count"), "size_bytes", "md5")


def cut_texts_into_parts_job(spark: SparkSession, data_dir: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Each text file cut at line ends into numbered part files, which the merge jobs can join again."""
    return file_sets.cut_texts(_tl(spark, data_dir), new_work_dir(spark, "cut"), new_work_dir(spark, "cut-names"), part_bytes)


def sort_records_job(spark: SparkSession, data_dir: str, file_bytes: int = SORTED_FILE_BYTES) -> DataFrame:
    """All records as one series of text files sorted by key, and where each key lies in it."""
    return file_sets.sort_records(_kr(spark, data_dir), new_work_dir(spark, "sorted"), new_work_dir(spark, "sorted-index"), file_bytes)


def pack_small_files_job(spark: SparkSession, data_dir: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """The stored output files packed into few large ones, each read back through the index."""
    return file_sets.pack_files(tables.read_table(spark, data_dir, "written_files"), new_work_dir(spark, "packs"),
                                new_work_dir(spark, "pack-index"), new_work_dir(spark, "not-packed"), pack_bytes)


def publish_intact_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest undamaged copy of every output file of all runs, gathered in one folder."""
    return file_sets.publish_intact(tables.read_table(spark, data_dir, "write_manifests"), tables.read_table(spark, data_dir, "written_files"),
                                    new_work_dir(spark, "published"), new_work_dir(spark, "lost"))


def complete_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promised part files that landed sets lack, generated so that each set can be merged."""
    return file_sets.complete_deliveries(tables.gen_specs(spark, data_dir), tables.read_table(spark, data_dir, "spec_landings"),
                                         new_work_dir(spark, "completed"))


def generate_number_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered-line part files of every 'numbers' spec, each spec in its own folder."""
    return jobs.generate_number_parts(tables.gen_specs(spark, data_dir), new_work_dir(spark, "gen-numbers"))


def generate_label_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-describing part files of every 'labels' spec, each spec in its own folder."""
    return jobs.generate_label_parts(tables.gen_specs(spark, data_dir), new_work_dir(spark, "gen-labels"))


def cross_chunk_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk-and-part stem each generator spec asks for."""
    return generate.cross_chunk_parts(tables.gen_specs(spark, data_dir))


# ---------------------------------------------------------------- placement


def key_hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routing key's Java string hash and its bucket among 10."""
    return keys.key_hash_bucket(_kr(spark, data_dir))


def partition_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the UTF-16 merge placed in the write partition named by their bucket."""
    ks = _utf16_keys(_pf(spark, data_dir)).select("key")
    placed = placement.partition_ids(placement.place_by_bucket(ks, "key"))
    return placed.select("key", "bucket", F.col("partition_id").cast("int").alias("partition_id"))


def repartition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routing key: its rows and the number of partitions holding them after co-location."""
    return placement.key_partition_report(_kr(spark, data_dir), "k")


def bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, input files and UTF-16 bytes of the UTF-16 merge per write bucket 0..9."""
    # sizes are taken before copies are removed, so contents never travel
    sized = _pf(spark, data_dir).withColumn("bytes", utf16_unit_count(F.coalesce("content", F.lit(""))) * 2)
    files = (visible_files(sized, ["bytes"]).where(matches_letter_glob("file_name"))
             .select(lenient_key("path").alias("key"), "bytes"))
    per_key = files.groupBy("key").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    per_bucket = (per_key.withColumn("bucket", java_bucket("key", jobs.UTF16_BUCKETS))
                  .groupBy("bucket").agg(F.count("*").alias("key_count"),
                                         F.sum("files").alias("file_count"),
                                         F.sum("bytes").alias("size_bytes")))
    all_buckets = spark.range(jobs.UTF16_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(per_bucket, "bucket", "left")
            .select("bucket", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("key_count", "file_count", "size_bytes")]))


# ---------------------------------------------------------------- keys


def unsafe_key_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing keys that cannot name a file, why, and how many records carry them."""
    return keys.unsafe_key_names(_kr(spark, data_dir))


def key_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing keys whose files would collide where case or Unicode form is ignored."""
    return keys.key_case_collisions(_kr(spark, data_dir))


# ---------------------------------------------------------------- words


def tokenize_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every distinct line, split at single spaces."""
    return words.tokenize(_tl(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact word over the distinct lines."""
    return words.word_count(_tl(spark, data_dir))


def filter_min_count(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Words seen at least ``threshold`` times."""
    return words.filter_min_count(words.word_count(_tl(spark, data_dir)), threshold)


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of all distinct non-empty words, each word counted once."""
    return words.char_count(words.word_count(_tl(spark, data_dir)))


def frequent_word_chars_job(spark: SparkSession, data_dir: str,
                            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Characters of the words seen at least ``threshold`` times; prints the report line."""
    return jobs.frequent_word_chars_job(_tl(spark, data_dir), threshold)


def char_count_utf16_units(spark: SparkSession, data_dir: str,
                           threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """As frequent_word_chars_job, counting UTF-16 code units instead of code points."""
    return words.frequent_word_chars(_tl(spark, data_dir), threshold, unit="utf16")


def sink_count_report(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The bracketed character report of frequent words; also printed."""
    report = words.count_report(words.frequent_word_chars(_tl(spark, data_dir), threshold))
    out = new_work_dir(spark, "count-report")
    report.write.parquet(out)
    result = spark.read.parquet(out)
    print(result.first()["report"])
    return result


def sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as '(word,n)' text part files, then read back as lines."""
    counts = words.word_count(_tl(spark, data_dir))
    out = new_work_dir(spark, "word-count-text")
    (counts.select(F.format_string("(%s,%d)", "word", "n").alias("value")).write.text(out))
    return spark.read.text(out).select(F.col("value").alias("line"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words with their counts and ranks."""
    return words.top_words(words.word_count(_tl(spark, data_dir)), 100)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file: distinct lines, tokens and distinct words."""
    return words.word_count_by_file(_tl(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For thresholds 1 to 10: surviving words and the characters they hold."""
    return words.threshold_sweep(words.word_count(_tl(spark, data_dir)), 10)


def threshold_for_vocabulary_limit(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """The smallest threshold leaving at most ``limit`` distinct words."""
    return words.threshold_for_vocabulary_limit(words.word_count(_tl(spark, data_dir)), limit)


# ---------------------------------------------------------------- estimates


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the number of distinct words."""
    return approx.approx_distinct_words(_tl(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated counts of the 100 most frequent words."""
    return approx.approx_top_words(_tl(spark, data_dir), 100)


def approx_part_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of part file sizes."""
    return approx.approx_part_size_quantiles(_pf(spark, data_dir))


def approx_distinct_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routing keys per UTC day."""
    return approx.approx_distinct_keys_daily(_kr(spark, data_dir))


# ---------------------------------------------------------------- single operators, end to end


def path_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct path with its base name (text after the last '/' or '\\')."""
    return _pf(spark, data_dir).select("path").distinct().select("path", basename("path").alias("file_name"))


def strip_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible file's base name with its last extension removed: path, file_name, stem."""
    files = visible_files(_pf(spark, data_dir), [])
    return files.select("path", "file_name", names_strip_extension("file_name").alias("stem"))


def output_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk of valid files, the names its merged outputs get in each job."""
    chunks = merge.group_parts(_pf(spark, data_dir)).select("chunk")
    return chunks.select("chunk", F.concat("chunk", F.lit(MERGED_SUFFIX)).alias("merged_name"),
                         F.col("chunk").alias("plain_name"),
                         F.concat("chunk", F.lit(UTF16_SUFFIX)).alias("utf16_name"))


def explode_chars(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per character position of each distinct frequent word: word, pos (1-based), ch."""
    kept = words.filter_min_count(words.word_count(_tl(spark, data_dir)), threshold).where(F.col("word") != "")
    return (kept.select("word", F.posexplode(code_points("word")).alias("p", "ch"))
            .select("word", (F.col("p") + 1).cast("int").alias("pos"), "ch"))


def encode_utf16be(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each distinct frequent word as UTF-16BE bytes: word, hex (upper case), byte_length."""
    kept = words.filter_min_count(words.word_count(_tl(spark, data_dir)), threshold)
    encoded = F.encode("word", "UTF-16BE")
    return kept.select("word", F.hex(encoded).alias("hex"), F.octet_length(encoded).cast("long").alias("byte_length"))


def repeat_number_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every 'numbers' spec: spec_id, number, line (the number R times, then LF)."""
    specs = tables.gen_specs(spark, data_dir).where(F.col("layout") == generate.LAYOUT_NUMBERS)
    total = F.col("lines_per_part").cast("long") * F.size("part_ids")
    numbers = specs.select("spec_id", "repeats_per_line",
                           F.explode(generate.count_up(F.lit(1).cast("long"), total)).alias("number"))
    return numbers.select("spec_id", "number",
                          generate.number_line(F.col("number"), F.col("repeats_per_line")).alias("line"))


def sort_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid file's position in its chunk when part ids sort as text: chunk, pos, part."""
    from pyspark.sql import Window
    files = valid_files(_pf(spark, data_dir), [])
    w = Window.partitionBy("chunk").orderBy("part", "path")
    return files.select("chunk", F.row_number().over(w).cast("int").alias("pos"), "part")


def sink_file_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-order merges written as one UTF-8 file per chunk, read back from storage.

    file_name, size_bytes and md5 come from scanning the written folder, so they
    check the bytes on disk rather than the writer's own count.
    """
    out = new_work_dir(spark, "file-per-key")
    jobs.merge_parts(_pf(spark, data_dir), out, mode="by_part", suffix="", strict=False)
    back = read_whole_files(spark, out)
    return back.select("file_name", "size_bytes", F.md5(F.encode("content", "UTF-8")).alias("md5"))


def sink_utf16_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient all-content merge written as UTF-16BE ``<key>.txt`` files, read back as bytes."""
    out = new_work_dir(spark, "utf16-per-key")
    jobs.merge_utf16(_pf(spark, data_dir), out)
    back = read_binary_files(spark, out)
    return back.select("file_name", "size_bytes", F.md5("content").alias("md5"))


def sink_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible file re-created with exactly its content bytes, then read back.

    Files land in one subfolder per source folder (named by a digest of the
    folder), so equal names from different folders never collide. Returns the
    source path, and size_bytes and md5 of the bytes read back.
    """
    out = new_work_dir(spark, "raw-files")
    files = (visible_files(_pf(spark, data_dir), ["content"])
             .withColumn("folder", folder("path"))
             .withColumn("folder_dir", F.substring(F.sha1("folder"), 1, 20))
             .withColumn("content", F.coalesce("content", F.lit(""))))
    write_named_files(files, out, "file_name", "content", keys=["file_name", "folder_dir"],
                      folder="folder_dir", distinct_on="path", folder_exists="error",
                      file_exists="error")
    back = (read_binary_files(spark, out, recursive=True)
            .select(F.element_at(F.split("path", "/"), -2).alias("folder_dir"), "file_name",
                    "size_bytes", F.md5("content").alias("md5")))
    folders = files.select("folder", "folder_dir").distinct()
    return (back.join(folders, "folder_dir")
            .select(F.concat("folder", "file_name").alias("path"), "size_bytes", "md5"))


def merge_parts_after_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main merge under its older name: badly named files are set aside, the rest is merged."""
    return merge_parts_job(spark, data_dir)


def utf16_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-16 merge outputs read back, decoded and checked against the UTF-8 lenient merge.

    Per written ``<key>.txt``: its size on disk, the md5 of its decoded text as
    UTF-8, and whether that text equals the lenient all-content merge computed
    independently from the listing.
    """
    files = _pf(spark, data_dir)
    out = new_work_dir(spark, "utf16-round-trip")
    jobs.merge_utf16(files, out)
    back = read_binary_files(spark, out).select(
        "file_name", "size_bytes", F.md5(F.encode(F.decode("content", "UTF-16BE"), "UTF-8")).alias("text_md5"))
    data = jobs.utf16_input(files).select(F.col("out_name").alias("name"), "file_name", "path", "content")
    expected = stream_digest(data, ["name"], ["file_name", "path"], "content", distinct_on="path")
    return (back.join(expected.select(F.col("name").alias("file_name"), F.col("md5").alias("merged_md5")),
                      "file_name", "left")
            .select("file_name", "size_bytes", "text_md5",
                    F.coalesce(F.col("text_md5") == F.col("merged_md5"), F.lit(False)).alias("round_trip_ok")))


# ---------------------------------------------------------------- further audits


def size_mismatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible files whose listed size differs from their content's UTF-8 length."""
    return audit.size_mismatch_files(_pf(spark, data_dir))


def merged_output_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored bytes of written outputs against the manifests of their runs."""
    return audit.verify_outputs(tables.read_table(spark, data_dir, "write_manifests"),
                                tables.read_table(spark, data_dir, "written_files"))


def chunk_spec_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and duplicated parts of every landed part-file set."""
    return audit.spec_coverage(tables.gen_specs(spark, data_dir), tables.read_table(spark, data_dir, "spec_landings"))


def key_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routing key: records and the sum, minimum and maximum of their values."""
    return keys.key_value_totals(_kr(spark, data_dir))


def word_weights_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of each text file, weighed by its count there and by how few files hold it."""
    return words.word_weights_by_file(_tl(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Words that stand side by side more often than chance."""
    return words.word_pairs(_tl(spark, data_dir), threshold)


def duplicated_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text files delivered with repeated lines, and how many copies."""
    return words.duplicated_lines_by_file(_tl(spark, data_dir))


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", "") == __name__]
