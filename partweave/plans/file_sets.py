"""Jobs that cut, pack, sort, complete and publish whole sets of files.

Each writes a new folder through :func:`write_named_files`, with ``_SUCCESS`` once all
files are in place, and tables beside it that say what lies where. Positions come from
:func:`partweave.operators.running.running_totals`, which moves keys and sizes only;
the contents follow when they are written. No task handles a whole text, key or folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partweave.functions.names import is_hidden
from partweave.operators import generate, skew
from partweave.operators.audit import spec_coverage, verify_outputs
from partweave.operators.running import running_totals
from partweave.session import path_exists, store_table
from partweave.sinks.named_files import digest_slices, write_named_files
from partweave.sources.byte_ranges import range_digests


def _check_new(folder: str) -> None:
    if path_exists(folder):
        raise FileExistsError(f"output folder already exists: {folder}")


def _check_size(name: str, size: int) -> None:
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise ValueError(f"{name} must be a positive integer: {size!r}")


def _line_bytes(line: str) -> Column:
    return (F.octet_length(line) + 1).cast("long")


def cut_texts(lines: DataFrame, out_dir: str, names_dir: str, part_bytes: int) -> DataFrame:
    """Cut each text (path, line_no, line) at line ends into part files ``<chunk>_<part>.txt``.

    A part ends with the line that reaches the next multiple of ``part_bytes``. Part numbers
    are padded with zeros, so their order as text is that of the text, and the merge jobs put it
    together again. Copies of a line count once, NULL lines not at all. A chunk is named by
    the SHA-1 of its path; the table ``names_dir`` (path, chunk) lists them. One row per file:
    path, part, file_name, line_count, size_bytes, md5.
    """
    _check_size("part_bytes", part_bytes)
    _check_new(out_dir)
    lines = lines.where("line IS NOT NULL").select("path", "line_no", "line")
    sized = lines.select("path", "line_no", _line_bytes("line").alias("size")).distinct()
    placed = store_table(running_totals(sized, ["path"], ["line_no"], ["size"])
                         .select("path", "line_no", F.expr(f"size_before DIV {part_bytes}").alias("cell")), "places")
    cells = placed.select("path", "cell", F.lit(1).alias("one")).distinct()
    numbers = store_table(running_totals(cells, ["path"], ["cell"], ["one"])
                          .select("path", "cell", (F.col("one_before") + 1).cast("string").alias("number")), "numbers")
    widths = numbers.groupBy("path").agg(F.max(F.length("number")).alias("width"))
    widths.select("path", F.sha1("path").alias("chunk")).write.parquet(names_dir)
    parts = numbers.join(widths, "path").select("path", "cell", F.lpad("number", F.col("width"), F.lit("0")).alias("part"))
    rows = (lines.join(placed.join(parts, ["path", "cell"]), ["path", "line_no"])
            .withColumn("file_name", F.concat(F.sha1("path"), F.lit("_"), "part", F.lit(".txt"))))
    written = write_named_files(rows, out_dir, "file_name", "line", ["line_no"], keys=["file_name", "path", "part"],
                                distinct_on="line_no", row_terminator=b"\n")
    return written.select("path", "part", "file_name", F.col("rows").alias("line_count"), "size_bytes", "md5")


def sort_records(records: DataFrame, out_dir: str, index_dir: str, file_bytes: int,
                 slice_bytes: int | None = None) -> DataFrame:
    """Write all records (record_id, k, body) as lines of one sorted series of files.

    The order is k (NULL first), then record_id; reading the files by name gives it. Copies of
    a record count once, those without a body not at all. No file is longer than ``file_bytes``
    unless it holds a single record: lines that begin within the same half of that size
    share a file, and a line longer than half has its own. The table ``index_dir`` says
    where each key begins in the series: k, start_byte, record_count, size_bytes, md5.
    """
    _check_size("file_bytes", file_bytes)
    _check_new(out_dir)
    records = records.where("body IS NOT NULL").select("record_id", "k", "body")
    sized = records.select("record_id", "k", _line_bytes("body").alias("size")).distinct()
    placed = store_table(running_totals(sized, [], ["k", "record_id"], ["size"]), "places")

    group = F.coalesce(F.concat(F.lit("="), "k"), F.lit(""))  # a null key is a key of its own
    bounds = skew.plan_slices(placed.withColumn("group", group), "group", "record_id", "size", slice_weight=slice_bytes)
    digests = digest_slices(skew.assign_slices(records.withColumn("group", group), bounds, "group", "record_id"),
                            "group", "body", ["record_id"], distinct_on="record_id", row_terminator=b"\n")
    starts = placed.groupBy(group.alias("group")).agg(F.min("k").alias("k"), F.min("size_before").alias("start_byte"))
    (starts.join(digests, "group").select("k", "start_byte", F.col("rows").alias("record_count"), "size_bytes", "md5")
     .write.parquet(index_dir))

    half = max(file_bytes // 2, 1)
    name = F.format_string("records-%018d-%d.txt", F.expr(f"size_before DIV {half}"), (F.col("size") > half).cast("int"))
    rows = records.select("record_id", "body").join(placed.select("record_id", "size_before", name.alias("file_name")), "record_id")
    write_named_files(rows, out_dir, "file_name", "body", ["size_before"], distinct_on="size_before", row_terminator=b"\n")
    return records.sparkSession.read.parquet(index_dir)


def pack_files(files: DataFrame, out_dir: str, index_dir: str, unreadable_dir: str, pack_bytes: int) -> DataFrame:
    """Pack the bytes of many files (path, content BINARY) into few, with an index to read each back alone.

    A file of more than half a pack has one for itself. The others fill packs in path
    order, each with the files that begin within the same half of ``pack_bytes``, so files of
    one folder stay together. The table ``index_dir`` (path, pack_name, start_byte, size_bytes)
    is the index; files that cannot be read (content NULL) are listed in ``unreadable_dir``. One row
    per path: the index and the md5 of the bytes read back through it, NULL if unreadable.
    """
    _check_size("pack_bytes", pack_bytes)
    _check_new(out_dir)
    sized = store_table(files.select("path", F.octet_length("content").cast("long").alias("size_bytes")).distinct(), "sizes")
    unreadable = sized.where("size_bytes IS NULL")
    unreadable.select("path").write.parquet(unreadable_dir)
    alone = F.col("size_bytes") * 2 > pack_bytes
    large = sized.where(alone).select("path", F.concat(F.lit("file-"), F.sha1("path"), F.lit(".pack")).alias("pack_name"),
                                      F.lit(0).cast("long").alias("start_byte"), "size_bytes")
    small = store_table(running_totals(sized.where(~alone), [], ["path"], ["size_bytes"])
                        .withColumn("pack", F.expr(f"size_bytes_before * 2 DIV {pack_bytes}")), "places")
    begins = small.groupBy("pack").agg(F.min("size_bytes_before").alias("begin"))
    small = small.join(begins, "pack").select("path", F.format_string("files-%018d.pack", "pack").alias("pack_name"),
                                              (F.col("size_bytes_before") - F.col("begin")).alias("start_byte"), "size_bytes")
    large.unionByName(small).write.parquet(index_dir)

    index = files.sparkSession.read.parquet(index_dir)
    rows = files.select("path", "content").join(index, "path")
    write_named_files(rows, out_dir, "pack_name", "content", ["start_byte", "path"], distinct_on="path")
    return read_packed(index, out_dir).unionByName(unreadable, allowMissingColumns=True)


def read_packed(index: DataFrame, pack_dir: str) -> DataFrame:
    """``index`` (path, pack_name, start_byte, size_bytes) with the md5 of each file's bytes in its pack."""
    pack = F.concat(F.lit(f"{pack_dir.rstrip('/')}/"), "pack_name")
    ranges = index.select(F.col("path").alias("source"), "pack_name", pack.alias("path"), F.col("start_byte").alias("start"),
                          F.col("size_bytes").alias("length"))
    return range_digests(ranges.repartition("path", "start")).select(
        F.col("source").alias("path"), "pack_name", F.col("start").alias("start_byte"), F.col("length").alias("size_bytes"), "md5")


def publish_intact(manifests: DataFrame, stored: DataFrame, out_dir: str, lost_dir: str) -> DataFrame:
    """Gather the newest undamaged copy of each output file of all runs in one folder.

    ``manifests`` (path, run_id, size_bytes, md5) says what runs wrote, ``stored`` (path, content)
    holds the bytes there are now. A copy counts if its bytes are as noted; the greatest
    run_id is the newest. Names without such a copy are 'lost' and listed in ``lost_dir``. One row per
    name: file_name, state, path, run_id, skipped_count (newer copies passed over), size_bytes, md5.
    """
    _check_new(out_dir)
    name = F.substring_index("path", "/", -1)
    copies = store_table(verify_outputs(manifests, stored).where("state != 'unlisted'").withColumn("file_name", name)
                         .where(~is_hidden("file_name") & (F.col("file_name") != "")), "copies")
    # smallest of (age, path): the newest run, and in it the first path
    best = F.min(F.when(F.col("state") == "ok", F.struct((-F.col("run_id")).alias("age"), "path", "run_id"))).alias("best")
    names = copies.groupBy("file_name").agg(best, F.count("*").alias("listed"))
    names = store_table(names.select("file_name", "listed", "best.path", "best.run_id"), "names")
    names.where("path IS NULL").select("file_name").write.parquet(lost_dir)
    newer = (copies.select("file_name", F.col("run_id").alias("other")).join(names.where("path IS NOT NULL"), "file_name")
             .where("other > run_id").groupBy("file_name").agg(F.count("*").alias("newer")))
    chosen = stored.select("path", "content").join(names.select("path", "file_name"), "path")
    written = write_named_files(chosen, out_dir, "file_name", "content", ["path"], distinct_on="path")
    lost = F.col("path").isNull()
    return (names.join(newer, "file_name", "left").join(written.select("file_name", "size_bytes", "md5"), "file_name", "left")
            .select("file_name", F.when(lost, "lost").otherwise("published").alias("state"), "path", "run_id",
                    F.when(lost, F.col("listed")).otherwise(F.coalesce("newer", F.lit(0))).alias("skipped_count"), "size_bytes", "md5"))


def complete_deliveries(specs: DataFrame, landings: DataFrame, out_dir: str,
                        slice_lines: int = generate.SLICE_LINES) -> DataFrame:
    """Generate the promised part files that deliveries lack, and no others.

    Each delivery gets a folder ``<spec_id>-<delivery_id>`` under ``out_dir``, a spec that never
    landed ``<spec_id>-none``; landed files are not touched. Specs of unknown layout, and of numbered lines
    without a number of lines or repeats, are left out. One row per file: spec_id,
    delivery_id, file_name, size_bytes, md5.
    """
    spark, numbered = specs.sparkSession, F.col("layout") == generate.LAYOUT_NUMBERS
    sized = F.col("lines_per_part").isNotNull() & F.col("repeats_per_line").isNotNull()
    keys = ["file_name", "spec_id", "delivery_id", "folder"]
    missing = spec_coverage(specs, landings).where("problem = 'missing' AND part IS NOT NULL").drop("problem", "file_count")
    stem = F.concat("chunk", F.lit("_"), "part")
    files = store_table(
        missing.join(specs.where((numbered & sized) | (F.col("layout") == generate.LAYOUT_LABELS)), "spec_id")
        .withColumns({"stem": stem, "file_name": F.concat(stem, F.coalesce("extension", F.lit(""))),
                      "part_pos": F.array_position("part_ids", F.col("part")) - 1,  # a repeated part id counts where it stands first
                      "folder": F.concat(F.col("spec_id").cast("string"), F.lit("-"), F.coalesce(F.col("delivery_id").cast("string"), F.lit("none")))}),
        "missing")
    tasks = min(max(files.count(), 1), 4 * spark.sparkContext.defaultParallelism)
    slices = generate.line_slices(files.where(numbered), slice_lines).repartition(tasks, *keys, "slice")
    labels = files.where(~numbered).repartition(tasks, *keys).withColumns({"slice": F.lit(0).cast("long"), "whole": F.lit(True)})
    rows = generate.number_lines(slices, keys).unionByName(generate.label_contents(labels, [*keys, "slice", "whole"]))
    written = write_named_files(rows, out_dir, "file_name", "payload", keys=keys, folder="folder", presorted=True, sliced=True)
    return written.select("spec_id", "delivery_id", "file_name", "size_bytes", "md5")


__all__ = ["cut_texts", "sort_records", "pack_files", "read_packed", "publish_intact", "complete_deliveries"]
