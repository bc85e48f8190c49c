"""Audits of a part-file listing and of earlier outputs.

These answer operational questions before or after a merge: which files a
strict merge would fail on, which parts arrived twice or late, which chunks
are incomplete, which planned outputs already exist or are stale, and which
staged files a stopped run left behind. All are metadata questions; none of
them reads file contents except where contents are compared, and there only a
SHA-256 digest of each content travels through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partweave.functions.names import MERGED_SUFFIX, folder, is_hidden
from partweave.operators.files import parsed_files, valid_files, visible_files, with_file_name
from partweave.operators.generate import count_up

# One hour in microseconds: default lateness for late_parts.
HOUR_US = 3_600_000_000


def _content_digest(c="content"):
    """Digest standing in for a content when counting distinct contents (NULL as '')."""
    return F.sha2(F.coalesce(F.col(c), F.lit("")), 256)


def part_name_quarantine(files: DataFrame) -> DataFrame:
    """Visible files whose base name breaks the strict rule: path, file_name, field_count."""
    return (parsed_files(files, []).where(~F.col("valid"))
            .select("path", "file_name", "field_count"))


def duplicate_parts_report(files: DataFrame) -> DataFrame:
    """(chunk, part) held by two or more files: file_count, winner_path, distinct_contents."""
    data = valid_files(files.withColumn("digest", _content_digest()), ["digest"]).select(
        "chunk", "part", "file_name", "path", "digest")
    return (data.groupBy("chunk", "part")
            .agg(F.count("*").alias("file_count"),
                 F.min(F.struct("file_name", "path")).alias("w"),
                 F.size(F.collect_set("digest")).cast("long").alias("distinct_contents"))
            .where(F.col("file_count") >= 2)
            .select("chunk", "part", "file_count", F.col("w.path").alias("winner_path"),
                    "distinct_contents"))


def chunk_inventory(files: DataFrame) -> DataFrame:
    """Per chunk: file_count, part_count, total_bytes, first_modified, last_modified.

    Two levels of partial aggregation, (chunk, part) then chunk, so the parts of
    a hot chunk are combined in many tasks before the per-chunk step.
    """
    per_part = (valid_files(files, ["size_bytes", "modified_at"])
                .groupBy("chunk", "part")
                .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"),
                     F.min("modified_at").alias("first"), F.max("modified_at").alias("last")))
    return (per_part.groupBy("chunk")
            .agg(F.sum("files").cast("long").alias("file_count"),
                 F.count("*").cast("long").alias("part_count"),
                 F.sum("bytes").cast("long").alias("total_bytes"),
                 F.min("first").alias("first_modified"),
                 F.max("last").alias("last_modified")))


def late_parts(files: DataFrame, lag_us: int = HOUR_US) -> DataFrame:
    """Files modified more than ``lag_us`` after the first file of their chunk.

    The per-chunk minimum is a partial aggregation; joining it back is an
    equi-join on chunk, which adaptive execution splits when one chunk is hot.
    """
    data = valid_files(files, ["modified_at"])
    first = data.groupBy("chunk").agg(F.min("modified_at").alias("first_at"))
    return (data.join(first, "chunk")
            .select("path", "chunk", "part",
                    (F.unix_micros("modified_at") - F.unix_micros("first_at")).alias("delay_us"))
            .where(F.col("delay_us") > F.lit(lag_us)))


def empty_and_unreadable_files(files: DataFrame) -> DataFrame:
    """Visible files with content '' (status 'empty') or NULL ('unreadable')."""
    data = visible_files(files, ["content", "size_bytes"])
    return (data.where(F.col("content").isNull() | (F.col("content") == ""))
            .select("path", F.when(F.col("content").isNull(), F.lit("unreadable"))
                    .otherwise(F.lit("empty")).alias("status"), "size_bytes"))


def size_mismatch_files(files: DataFrame) -> DataFrame:
    """Visible readable files whose listed size differs from the UTF-8 length of their content.

    Such files were truncated, re-encoded or changed after listing; merging them
    gives outputs whose sizes no longer add up. Columns: path, size_bytes, content_bytes.
    """
    data = visible_files(files.withColumn("content_bytes", F.octet_length("content").cast("long")),
                         ["size_bytes", "content_bytes"])
    return (data.where(F.col("content_bytes").isNotNull() & (F.col("content_bytes") != F.col("size_bytes")))
            .select("path", "size_bytes", "content_bytes"))


def incomplete_letter_chunks(files: DataFrame, letters: tuple[str, ...] = ("a", "b", "c")) -> DataFrame:
    """Chunks with some but not all of the given part ids: present, missing."""
    wanted = F.array(*[F.lit(x) for x in letters])
    return (valid_files(files, []).where(F.col("part").isin(*letters))
            .groupBy("chunk").agg(F.array_sort(F.collect_set("part")).alias("present"))
            .where((F.size("present") >= 1) & (F.size("present") < len(letters)))
            .select("chunk", "present", F.array_sort(F.array_except(wanted, "present")).alias("missing")))


def numeric_order_risk(files: DataFrame) -> DataFrame:
    """Chunks of all-digit part ids that sort wrongly as text or repeat a number.

    ``order_differs``: text order and numeric order (text breaking ties) of the
    distinct ids differ -- found as a pair of neighbours in text order whose
    numeric values fall. ``same_number``: two distinct ids have one value ('01'
    and '1'). Numbers are compared as digit strings (length, then text after
    leading zeros), so ids of any length work.
    """
    parts = valid_files(files, []).select("chunk", "part").distinct()
    norm = F.regexp_replace("part", r"^0+(?=.)", "")
    parts = parts.withColumn("norm", norm).withColumn("digits", F.col("part").rlike(r"\A[0-9]+\z"))
    w = Window.partitionBy("chunk").orderBy("part")
    prev_len = F.lag(F.length("norm")).over(w)
    prev_norm = F.lag("norm").over(w)
    falls = ((prev_len > F.length("norm"))
             | ((prev_len == F.length("norm")) & (prev_norm > F.col("norm"))))
    flagged = parts.withColumn("falls", F.coalesce(falls, F.lit(False)))
    order = (flagged.groupBy("chunk")
             .agg(F.count("*").alias("part_count"),
                  F.bool_and("digits").alias("all_digits"),
                  F.bool_or("falls").alias("order_differs"))
             .where(F.col("all_digits") & (F.col("part_count") >= 2)))
    repeats = (parts.groupBy("chunk", "norm").agg(F.count("*").alias("ids"))
               .groupBy("chunk").agg((F.max("ids") > 1).alias("same_number")))
    return (order.join(repeats, "chunk")
            .where(F.col("order_differs") | F.col("same_number"))
            .select("chunk", "part_count", "order_differs", "same_number"))


def cross_folder_name_clashes(files: DataFrame) -> DataFrame:
    """Base names present in two or more folders: file_name, paths, distinct_contents."""
    data = visible_files(files.withColumn("digest", _content_digest()), ["digest"]).select(
        "file_name", "path", folder("path").alias("folder"), "digest")
    return (data.groupBy("file_name")
            .agg(F.size(F.collect_set("folder")).alias("folders"),
                 F.array_sort(F.collect_list("path")).alias("paths"),
                 F.size(F.collect_set("digest")).cast("long").alias("distinct_contents"))
            .where(F.col("folders") >= 2)
            .select("file_name", "paths", "distinct_contents"))


def listed_in_folder(listing: DataFrame, prefix: str) -> DataFrame:
    """Listing rows directly inside the folder ``prefix`` (ending in '/'), with ``name``."""
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (listing.where(F.col("path").startswith(prefix))
            .withColumn("name", name)
            .where(~F.col("name").contains("/") & (F.col("name") != "")))


def output_conflicts(planned: DataFrame, listing: DataFrame, prefix: str, sink: str) -> DataFrame:
    """Planned names (column ``file_name``) that already exist directly under ``prefix``."""
    listed = listed_in_folder(listing, prefix)
    return (planned.select("file_name").distinct()
            .join(listed.select(F.col("name").alias("file_name"), "size_bytes", "modified_at"), "file_name")
            .select(F.lit(sink).alias("sink"), "file_name", "size_bytes", "modified_at"))


def stale_outputs(chunks: DataFrame, listing: DataFrame, prefix: str,
                  suffix: str = MERGED_SUFFIX) -> DataFrame:
    """Merged outputs under ``prefix`` whose chunk (name minus suffix) has no input file."""
    listed = (listed_in_folder(listing, prefix).where(F.col("name").endswith(suffix))
              .withColumn("chunk", F.expr(f"substring(name, 1, length(name) - {len(suffix)})")))
    return (listed.join(chunks.select("chunk").distinct(), "chunk", "left_anti")
            .select("path", "size_bytes"))


def stopped_run_leftovers(listing: DataFrame) -> DataFrame:
    """Listed files under a ``_temporary`` folder: path, attempt, file_name, size_bytes."""
    segs = F.split("path", "/")
    folders = F.slice(segs, 1, F.size(segs) - 1)
    attempts = F.filter(segs, lambda s: s.startswith("attempt_"))
    return (listing.where(F.array_contains(folders, "_temporary"))
            .select("path", F.try_element_at(attempts, F.lit(1)).alias("attempt"),
                    F.element_at(segs, -1).alias("file_name"), "size_bytes"))


def resume_plan(planned: DataFrame, listing: DataFrame, prefix: str) -> DataFrame:
    """Mark each planned file 'keep' when listed directly under ``prefix`` with its size, else 'write'."""
    listed = listed_in_folder(listing, prefix).select(
        F.col("name").alias("file_name"), F.col("size_bytes").alias("listed_size"))
    return (planned.join(listed, "file_name", "left")
            .select("file_name", "size_bytes", "md5",
                    F.when(F.col("listed_size") == F.col("size_bytes"), F.lit("keep"))
                    .otherwise(F.lit("write")).alias("action")))



def verify_outputs(manifests: DataFrame, stored: DataFrame) -> DataFrame:
    """Check the stored bytes of written files against what their runs noted.

    One row per path of ``manifests`` and per visible stored file that none lists: path,
    run_id, size_bytes and md5 of the stored bytes, and state. Sizes and digests are
    taken where the bytes are read; only they travel.
    """
    noted = manifests.select("path", "run_id", F.col("size_bytes").alias("noted_size"),
                             F.lower("md5").alias("noted_md5"), F.lit(True).alias("listed")).dropDuplicates(["path"])
    found = with_file_name(stored).select(
        "path", "file_name", F.octet_length("content").cast("long").alias("size_bytes"),
        F.md5("content").alias("md5"), F.lit(True).alias("found")).distinct()
    state = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("found").isNull(), "missing")
             .when(F.col("md5").isNull(), "unreadable").when(~F.col("size_bytes").eqNullSafe(F.col("noted_size")), "size")
             .when(~F.col("md5").eqNullSafe(F.col("noted_md5")), "content").otherwise("ok"))
    return (noted.join(found, "path", "full").where(F.col("listed") | ~is_hidden("file_name"))
            .select("path", "run_id", "size_bytes", "md5", state.alias("state")))


def spec_coverage(specs: DataFrame, landings: DataFrame) -> DataFrame:
    """Parts that deliveries lack, hold several times, or hold although their spec never asked for them.

    A spec without any delivery counts as one empty delivery with a null ``delivery_id``.
    """
    keys = ["spec_id", "delivery_id", "chunk", "part"]
    landed = valid_files(landings, ["spec_id", "delivery_id"]).groupBy(*keys).agg(F.count("*").alias("files"))
    chunks = F.explode(count_up(F.lit(1), F.col("chunk_count")).cast("array<string>"))
    promised = (specs.join(landings.select("spec_id", "delivery_id").distinct(), "spec_id", "left")
                .select("spec_id", "delivery_id", "part_ids", chunks.alias("chunk"))
                .select("spec_id", "delivery_id", "chunk", F.explode(F.array_distinct("part_ids")).alias("part"),
                        F.lit(True).alias("promised")))
    problem = (F.when(F.col("promised").isNull(), "extra").when(F.col("files").isNull(), "missing")
               .when(F.col("files") > 1, "duplicated"))
    return (promised.join(landed, keys, "full").withColumn("problem", problem).where("problem IS NOT NULL")
            .select(*keys, "problem", F.coalesce("files", F.lit(0)).cast("long").alias("file_count")))
