"""Word and character counts over numbered text lines.

Input: ``(path, line_no, line)`` rows where equal (path, line_no) rows are copies
of one line. Tokens split at single spaces (see :func:`space_tokens`); words
compare exactly (case, punctuation, tabs and Unicode form all matter).

Every count is a ``groupBy`` with Spark's partial aggregation, so hot words and
hot files are combined on the map side before any shuffle. The character
histogram counts each *distinct* surviving word once, whatever its frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.functions.text import code_points, space_tokens, utf16_units
from partweave.session import store_table

#: Neighbouring lines of a file that stay together where words are counted by file.
BLOCK_LINES = 1_000


def distinct_lines(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """One row per (path, line_no); copies of a line are equal rows, so ``distinct``
    removes them with a keys-only hash aggregation (map-side first).

    ``by_file`` keeps each block of neighbouring lines in one partition, so that the words of
    a file are added up before they are shuffled; a long file still spreads over many tasks.
    """
    rows = lines.select("path", "line_no", "line")
    if not by_file:
        return rows.distinct()
    blocks = rows.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    return blocks.repartition("path", "block").distinct().drop("block")


def tokenize(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per token: path, line_no, token_pos (1-based), token. NULL lines give none."""
    data = distinct_lines(lines) if dedup else lines
    return (data.where(F.col("line").isNotNull())
            .select("path", "line_no", F.posexplode(space_tokens("line")).alias("pos", "token"))
            .select("path", "line_no", (F.col("pos") + 1).cast("int").alias("token_pos"), "token"))


def word_count(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """word, n: occurrences of each exact token ('' included)."""
    data = distinct_lines(lines) if dedup else lines
    words = data.where(F.col("line").isNotNull()).select(F.explode(space_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def filter_min_count(counts: DataFrame, threshold: int) -> DataFrame:
    """Rows of a word count whose n is at least ``threshold``."""
    return counts.where(F.col("n") >= F.lit(threshold))


def char_count(words: DataFrame, unit: str = "code_point") -> DataFrame:
    """Characters of distinct words, each word once: ch (or unit), n.

    ``unit='code_point'`` cuts words into Unicode code points; ``'utf16'`` into
    UTF-16 code units written as four upper-case hex digits.
    """
    distinct_words = words.select("word").where(F.col("word") != "").distinct()
    if unit == "utf16":
        return (distinct_words.select(F.explode(utf16_units("word")).alias("unit"))
                .groupBy("unit").agg(F.count("*").alias("n")))
    return (distinct_words.select(F.explode(code_points("word")).alias("ch"))
            .groupBy("ch").agg(F.count("*").alias("n")))


def frequent_word_chars(lines: DataFrame, threshold: int, unit: str = "code_point",
                        dedup: bool = True) -> DataFrame:
    """Character histogram of the words seen at least ``threshold`` times."""
    return char_count(filter_min_count(word_count(lines, dedup), threshold), unit)


def count_report(char_counts: DataFrame, key: str = "ch") -> DataFrame:
    """One row, ``report``: '[(c,n), (c,n)]' in ascending code-point order of the key.

    The list is bounded by the alphabet, not by the data.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col("n").alias("n"))))
    text = F.array_join(F.transform(entries, lambda e: F.format_string("(%s,%d)", e["k"], e["n"])), ", ")
    return char_counts.agg(F.concat(F.lit("["), text, F.lit("]")).alias("report"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words (n descending, then word ascending) with rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge of
    at most k rows per partition.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def duplicated_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per text file with repeated deliveries: rows, distinct_lines and copies (rows beyond the first).

    Counts come from a (path, line_no) aggregation on numbers only, so line
    texts never move; files without copies give no row.
    """
    per_line = lines.groupBy("path", "line_no").agg(F.count("*").alias("rows"))
    per_file = per_line.groupBy("path").agg(F.sum("rows").cast("long").alias("rows"),
                                            F.count("*").cast("long").alias("distinct_lines"))
    return (per_file.withColumn("copies", F.col("rows") - F.col("distinct_lines"))
            .where(F.col("copies") > 0))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Per path: line_count (distinct line numbers), token_count, distinct_words.

    One pass over the distinct lines: every line yields its tokens (or one empty
    row when it has none) and marks itself once, so lines, tokens and distinct
    words come from one (path, word) aggregation and one per-path aggregation.
    """
    data = distinct_lines(lines, by_file=True)
    tokens = data.select("path", F.posexplode_outer(space_tokens("line")).alias("pos", "word"))
    marked = tokens.withColumn("first", (F.col("pos").isNull() | (F.col("pos") == 0)).cast("long"))
    per_word = marked.groupBy("path", "word").agg(F.count("word").alias("n"), F.sum("first").alias("lines"))
    return per_word.groupBy("path").agg(
        F.sum("lines").cast("long").alias("line_count"),
        F.sum("n").cast("long").alias("token_count"),
        F.count(F.when(F.col("n") > 0, True)).cast("long").alias("distinct_words"))


def word_weights_by_file(lines: DataFrame) -> DataFrame:
    """How much each word says about each file that holds it: path, word, n, file_count, weight.

    ``weight`` is n times the logarithm of all files with words over those with this word:
    0 for a word that every file holds. A word in many files is counted once for each, so
    the join that brings the counts back can be split where a word is hot. The words of each
    file are counted when this is called and stored, as the result takes them in three places.
    """
    words = tokenize(distinct_lines(lines, by_file=True), dedup=False).where("token != ''").select("path", F.col("token").alias("word"))
    per_file = store_table(words.groupBy("path", "word").agg(F.count("*").alias("n")), "file-words")
    holders = per_file.groupBy("word").agg(F.count("*").alias("file_count"))
    files = per_file.agg(F.count_distinct("path").alias("files"))
    weight = F.col("n") * F.log(F.col("files") / F.col("file_count"))
    return per_file.join(holders, "word").crossJoin(F.broadcast(files)).select("path", "word", "n", "file_count", weight.alias("weight"))


def word_pairs(lines: DataFrame, threshold: int) -> DataFrame:
    """Neighbouring words that meet more often than chance: first, second, n, lift.

    ``lift`` is how many times more often a pair occurs (n) than if its words were drawn
    independently. Pairs seen fewer than ``threshold`` times, or with a lift of 1 or less, are
    left out. Spaces between words do not matter; pairs do not cross lines.
    """
    words = F.filter(space_tokens("line"), lambda w: w != "")
    later = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = (distinct_lines(lines).where("line IS NOT NULL").select(words.alias("words"))
             .select(F.explode(F.zip_with(later, F.col("words"), lambda second, first: F.struct(first.alias("first"), second.alias("second")))).alias("pair"))
             .where("pair.second IS NOT NULL"))  # the last word has no neighbour
    counts = store_table(pairs.groupBy("pair.first", "pair.second").agg(F.count("*").alias("n")), "pairs")
    firsts = counts.groupBy("first").agg(F.sum("n").alias("f"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("s"))
    joined = (counts.where(F.col("n") >= threshold).join(firsts, "first").join(seconds, "second")
              .crossJoin(F.broadcast(counts.agg(F.sum("n").alias("total")))))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("n", "total", "f", "s")}  # products of counts pass 64 bits
    return (joined.where(exact["n"] * exact["total"] > exact["f"] * exact["s"])
            .select("first", "second", "n", (F.col("n").cast("double") * F.col("total") / (F.col("f").cast("double") * F.col("s"))).alias("lift")))


def threshold_sweep(counts: DataFrame, max_threshold: int = 10) -> DataFrame:
    """For t in 1..max_threshold: surviving_words, char_kinds and char_total.

    One pass over the word counts: each word yields itself and its distinct
    characters as items; an item survives threshold t when the largest count of
    a word holding it is at least t. Items are expanded over t up to that count
    (at most ``max_threshold`` rows each) and counted per t.
    """
    spark = counts.sparkSession
    item = F.concat(
        F.array(F.struct(F.lit("w").alias("kind"), F.col("word").alias("key"))),
        F.transform(F.array_distinct(code_points("word")),
                    lambda c: F.struct(F.lit("c").alias("kind"), c.alias("key"))))
    items = (counts.select("n", F.explode(item).alias("it"))
             .groupBy(F.col("it.kind").alias("kind"), F.col("it.key").alias("key"))
             .agg(F.max("n").alias("n")))
    capped = F.least(F.col("n"), F.lit(max_threshold)).cast("int")
    per_t = (items.select("kind", "key", F.explode(F.sequence(F.lit(1), capped)).alias("t"))
             .groupBy("t").agg(
                 F.count(F.when(F.col("kind") == "w", True)).alias("surviving_words"),
                 F.count(F.when(F.col("kind") == "c", True)).alias("char_kinds"),
                 F.sum(F.when(F.col("kind") == "w", F.length("key")).otherwise(0)).alias("char_total")))
    ts = spark.range(1, max_threshold + 1).select(F.col("id").cast("int").alias("t"))
    return (ts.join(per_t, "t", "left")
            .select(F.col("t").alias("threshold"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("surviving_words", "char_kinds", "char_total")]))


def threshold_for_vocabulary_limit(counts: DataFrame, limit: int = 1000) -> DataFrame:
    """Smallest threshold t >= 1 with at most ``limit`` distinct words of n >= t.

    Works on the histogram of counts (one row per distinct n), whose size is
    bounded by the square root of twice the token count.
    """
    from pyspark.sql import Window
    hist = counts.groupBy("n").agg(F.count("*").alias("words"))
    w = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("n", F.sum("words").over(w).alias("at_least"))
    # at_least falls as n rises: counts above the limit decide the threshold,
    # the largest at_least within the limit is what survives it.
    return cum.agg(
        F.coalesce(F.max(F.when(F.col("at_least") > limit, F.col("n"))) + 1, F.lit(1))
        .cast("long").alias("threshold"),
        F.coalesce(F.max(F.when(F.col("at_least") <= limit, F.col("at_least"))), F.lit(0))
        .cast("long").alias("surviving_words"))
