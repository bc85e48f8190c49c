"""Reject texts of low quality by a score whose cutoffs keep good texts safe.

Several measures each show one sign of junk, such as symbols per word. A text's score is
its worst measure, each on a fixed scale. The cutoff is not guessed: texts with known
quality show how many good ones each cutoff would reject. A cutoff may be used only if an
exact binomial test shows that it rejects at most a stated share of good texts, for each
language on its own. Cutoffs are tested from the most lenient on, up to the first that
fails, so the tests of one language need no correction among themselves; languages share
the allowed error. The scales do not depend on the known texts, or the tests would prove
nothing. Of the cutoffs that pass, the one that rejects most junk for the fewest good
texts is taken. Where there are too few known texts to prove anything (217 good ones with
four languages), nothing is rejected by score.

All of it is DataFrame expressions; texts are read once, and only their measures are
stored, joined and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partweave.llm.scratch import numbered, row_key, stored

SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Share of good texts that the score may reject in a language, and the chance to be wrong about it.
FALSE_REJECTIONS, ERROR = 0.02, 0.05
#: Good texts that one more piece of rejected junk must not cost.
GOOD_TEXT_WORTH = 5

#: Signs of junk, each as a percentage of what is doubtful in prose: a symbol or exclamation mark on every tenth
#: word, ten characters a word, three tenths of the lines repeated, half of the words repeated.
SIGNS = ("n_symbols * 1000 div nullif(n_words, 0)", "n_exclamations * 1000 div nullif(n_words, 0)",
         "word_chars * 10 div nullif(n_words, 0)", "n_dup_lines * 1000 div nullif(n_lines * 3, 0)",
         "n_repeat_words * 200 div nullif(n_words, 0)")
SCORE = f"greatest({', '.join(SIGNS)})"


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def measure(docs: DataFrame, text_col: str, keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` and the measures of every text; a null text has no words.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words that lie in a
    window of three words found twice or more. Windows are compared by 64-bit hashes within one text.
    """
    text, flat = F.coalesce(F.col(text_col), F.lit("")), F.col("text")
    for space in "\t\n\x0b\f\r":
        flat = F.replace(flat, F.lit(space), F.lit(" "))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*keep, text.alias("text")).select("*", lines.alias("lines"), flat.alias("flat"))
    rows = rows.select("*", F.array_remove(F.split("flat", " "), "").alias("words"))
    windows = F.expr("CASE WHEN size(words) > 2 THEN transform(sequence(0, size(words) - 3), "
                     "i -> xxhash64(words[i], words[i + 1], words[i + 2])) ELSE array() END")
    rows = rows.select("*", windows.alias("windows"))
    # windows in order of their hash, so equal ones are neighbours; most texts have none and skip this
    placed = F.expr("CASE WHEN size(array_distinct(windows)) < size(windows) "
                    "THEN sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))) END")
    rows = rows.select("*", placed.alias("placed"))
    twice = F.expr("array_sort(transform(filter(placed, (w, n) -> w.h <=> get(placed, n - 1).h "
                   "OR w.h <=> get(placed, n + 1).h), w -> w.i))")
    covered = F.aggregate(twice, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                          lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["upto"])).alias("n"), (i + 3).alias("upto")),
                          lambda a: a["n"])
    kept = [c for c in rows.columns if c not in {"text", "lines", "flat", "words", "windows", "placed"}]
    return rows.select(
        *kept, F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("flat"), " ")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.length(_without(F.col("text"), "!"))).cast("long").alias("n_exclamations"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def most_rejections(known: Column, share: Column, error: Column) -> Column:
    """The most rejections among ``known`` good texts that still prove a rate below ``share``.

    That is the largest k with P(Binomial(known, share) <= k) <= error, or -1. The terms of the
    sum follow from one another as logarithms.
    """
    start = F.struct((known * F.log1p(-share)).alias("term"), F.exp(known * F.log1p(-share)).alias("sum"),
                     F.when(F.exp(known * F.log1p(-share)) <= error, 0).otherwise(-1).cast("long").alias("k"))

    def add(a: Column, k: Column) -> Column:
        term = a["term"] + F.log((known - k + 1) / k) + F.log(share / (1 - share))
        total = a["sum"] + F.exp(term)
        return F.struct(term.alias("term"), total.alias("sum"), F.when(total <= error, k).otherwise(a["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1), F.ceil(known * share)).cast("long")),
                       start, add, lambda a: a["k"])


def learn_cutoffs(known: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """(stratum, cutoff): the proven cutoff of the score in each stratum that has one.

    ``known`` has the measures of texts with known quality, ``stratum`` and ``good``.
    """
    counts = (known.select("stratum", "good", F.expr(SCORE).alias("value")).groupBy("stratum", "value")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    down = Window.partitionBy("stratum").orderBy(F.desc("value"))  # a cutoff at a value rejects it and all above
    sums = counts.select("stratum", "value", F.sum("good").over(down).alias("good"), F.sum("bad").over(down).alias("bad"))
    strata = known.groupBy("stratum").agg(F.count_if("good").alias("known"))
    tests = strata.agg(F.count("*").alias("tests"))
    most = most_rejections(F.col("known"), F.lit(false_rejections), error / F.col("tests"))
    proof = strata.crossJoin(F.broadcast(tests)).select("stratum", most.alias("most"))
    gain = F.col("bad") - GOOD_TEXT_WORTH * F.col("good")
    return (sums.join(proof, "stratum").where((F.col("good") <= F.col("most")) & (gain > 0))
            .groupBy("stratum").agg(F.max(F.struct(gain, "value"))["value"].alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", label_col: str = "quality", **limits: float) -> DataFrame:
    """One row per row of ``docs``: its key and id, measures, ``base_failed`` and ``kept``.

    ``labels`` names texts by the same id and has 1 for good ones; other labels and ids without a
    text are ignored, and an id that repeats with different labels counts as junk. A null
    stratum is a stratum of its own.
    """
    rows = docs.select(row_key(id_col).alias("key"), F.col(text_col).alias("text"), F.col(stratum_col).alias("stratum"))
    judged = _judge(rows, labels, id_col, label_col, **limits)
    return judged.select("key", F.col("key.id").cast(docs.schema[id_col].dataType).alias(id_col), *judged.columns[1:])


def _judge(rows: DataFrame, labels: DataFrame, id_col: str, label_col: str = "quality", **limits: float) -> DataFrame:
    """What judge_quality says of each row (key, text, stratum), without the id."""
    keep = ["key", F.coalesce(F.col("stratum").cast("string"), F.lit("")).alias("stratum")]
    measured = stored(measure(rows, "text", keep).withColumn("base_failed", base_failed()), "measures")
    quality = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
               .groupBy(F.col(id_col).cast("long").alias("id")).agg((F.min(label_col) == 1).alias("good")))
    known = measured.where("NOT base_failed").withColumn("id", F.col("key.id")).join(quality, "id")
    cutoffs = stored(learn_cutoffs(known, **limits), "cutoffs")
    fails = F.coalesce(F.expr(SCORE) >= F.col("cutoff"), F.lit(False))
    return (measured.join(cutoffs, "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~fails)
            .select("key", *[c for c in measured.columns if c not in {"key", "stratum", "base_failed"}], "base_failed", "kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang", **options) -> DataFrame:
    """``docs`` without the rows that judge_quality rejects."""
    rows = numbered(docs, id_col)
    texts = rows.select("key", F.col("row")[text_col].alias("text"), F.col("row")[stratum_col].alias("stratum"))
    rejected = _judge(texts, labels, id_col, **options).where("NOT kept").select("key")
    return rows.join(rejected, "key", "left_anti").select("row.*")
