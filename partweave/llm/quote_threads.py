"""Turn messages that quote each other into conversations without the quotes.

A reply repeats what earlier messages wrote behind ``>`` marks, one more for each time it
was quoted before. Each message is a stack of passages: its own words, what it quotes,
what was quoted there, and so on. In a reply the same stack lies one level deeper, so the
passages are normalised, hashed and compared from the top down. The message that agrees
to the deepest level is the one replied to, and among equal ones the latest before the reply.

Where no whole passage agrees, because only some lines were quoted, each quoted line
points to the latest message that wrote it. The line that the fewest different texts hold
decides, so shared notices and signatures do not; further lines settle what is left open.

Everything is joins and aggregations of thin rows; a passage that many messages share is
looked up in sorted ranges, so it neither multiplies nor meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partweave.llm.scratch import stored

_MARKS = r"^((?:[ \t]*>)+)[ \t]?"
#: The line mail programs put before a quote, by its last word in English, German, French and Spanish.
_INTRODUCTION = r"(?i)(?:wrote|schrieb|écrit|escribió)\s*:\s*$"


def quote_lines(text: Column) -> Column:
    """The lines of a text with their quote ``level`` and their ``body`` without the marks."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), "\n")
    return F.transform(lines, lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), r"[ \t]", "")).alias("level"),
        F.regexp_replace(x, _MARKS, "").alias("body")))


def without_introductions(lines: str) -> Column:
    """The column ``lines`` without those that introduce a deeper quote."""
    return F.expr(f"filter({lines}, (x, i) -> NOT (x.body RLIKE '{_INTRODUCTION}' "
                  f"AND coalesce(get({lines}, i + 1).level, 0) > x.level))")


def unquoted(lines: Column) -> Column:
    """The text of a message without what it quotes."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["body"])
    return F.trim(F.array_join(own, "\n"), F.lit(" \t\n"))


def passage_hash(line: Column) -> Column:
    """A hash of a line's letters and digits in lower case; null if it has none."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.trim(plain) != "", F.xxhash64(F.trim(plain)))


def latest_writers(asked: DataFrame, written: DataFrame) -> DataFrame:
    """``asked`` (passage, id, ...) with ``writer``, the largest smaller id in ``written`` (passage, id) for its passage.

    Both are sorted into ranges together; what a range needs from those before it is one
    row for each, so a passage of any number of rows is spread over many tasks.
    """
    both = asked.withColumn("writer", F.lit(None).cast(written.schema["id"].dataType)).unionByName(
        written.select("passage", "id", F.col("id").alias("writer")), allowMissingColumns=True)
    # where ids are equal, questions (null writers) come first: nobody answers himself
    ranged = stored(both.repartitionByRange("passage", "id").withColumn("range", F.spark_partition_id()), "passages")
    earlier = Window.partitionBy("passage", "range").orderBy("id", F.asc_nulls_first("writer")).rowsBetween(
        Window.unboundedPreceding, -1)
    found = ranged.withColumn("found", F.max("writer").over(earlier)).where("writer IS NULL").drop("writer")
    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("passage", "range").agg(F.max("writer").alias("last"))
               .select("passage", "range", F.max("last").over(before).alias("carried")))
    return (found.join(carried, ["passage", "range"]).withColumn("writer", F.coalesce("found", "carried"))
            .drop("found", "carried", "range").where("writer IS NOT NULL"))


def passage_stacks(levels: DataFrame, top: int) -> DataFrame:
    """(id, depth, passage): a hash of the first ``depth`` levels of each message, counted from level ``top``."""
    depth = F.col("level") - top + 1
    down = Window.partitionBy("id").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    return (levels.where(F.col("level") >= top).withColumn("depth", depth)
            .withColumn("sum", F.sum(F.xxhash64("depth", "text").cast("decimal(38,0)")).over(down))
            .select("id", "depth", F.xxhash64("depth", "sum").alias("passage")))


def link_replies(messages: DataFrame) -> DataFrame:
    """(id, parent) for each message that quotes an earlier one; ``messages`` has ``id`` and ``lines``."""
    lines = stored(messages.select("id", F.posexplode("lines").alias("at", "line"))
                   .select("id", "line.level", "at", passage_hash(F.col("line.body")).alias("passage"), F.length("line.body").alias("n"))
                   .where("passage IS NOT NULL").distinct(), "lines")  # a message may be stored twice
    levels = stored(lines.groupBy("id", "level").agg(F.sum(F.col("passage").cast("decimal(38,0)")).alias("text")), "levels")
    agree = latest_writers(passage_stacks(levels, 1), passage_stacks(levels, 0).select("passage", "id"))
    whole = agree.groupBy("id").agg(F.max(F.struct("depth", "writer"))["writer"].alias("parent"))
    own = lines.where("level = 0").select("id", "passage").distinct()
    texts = (own.join(levels.where("level = 0").select("id", "text"), "id").select("passage", "text").distinct()
             .groupBy("passage").agg(F.count("*").alias("texts")))
    quoted = (lines.where("level = 1").join(whole, "id", "left_anti")
              .groupBy("id", "passage").agg(F.max("n").alias("n")))
    votes = (latest_writers(quoted, own).join(texts, "passage")
             .groupBy("id", "writer").agg((-F.min("texts")).alias("rarest"), F.sum(F.col("n") / F.col("texts")).alias("votes")))
    partly = votes.groupBy("id").agg(F.max(F.struct("rarest", "votes", "writer"))["writer"].alias("parent"))
    return whole.unionByName(partly)


def find_roots(parents: DataFrame) -> DataFrame:
    """(id, root, depth) of every message with a parent.

    Each turn doubles the steps taken upwards. Messages that have reached their root are done
    and only looked up, so a few long conversations do not cost the others further turns.
    """
    climbing, done = parents.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth")), None
    while True:
        known = climbing if done is None else climbing.unionByName(done)
        above = known.select(F.col("id").alias("root"), F.col("root").alias("top"), F.col("depth").alias("more"))
        longer = stored(climbing.join(above, "root", "left")
                        .select("id", F.coalesce("top", "root").alias("root"),
                                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                F.col("top").isNotNull().alias("moved")), "threads")
        arrived = longer.where("NOT moved").drop("moved")
        done = arrived if done is None else done.unionByName(arrived)
        climbing = longer.where("moved").drop("moved")
        if climbing.isEmpty():
            return done


def build_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                        role_col: str = "role") -> DataFrame:
    """The messages of every conversation: ``conversation_id``, ``turn``, id, ``parent_id``, role, text, ``chat``.

    Ids number the messages in the order they were sent. ``conversation_id`` is the message
    that opened the conversation, ``turn`` counts replies from it (0 for itself), and
    ``chat`` is the text marked with its role for training. Ordering a conversation by turn
    and id gives every reply after what it answers.

    Messages without quotes, or whose quotes no earlier message wrote, open a
    conversation. A null text is empty; a message with a null id opens a conversation
    without an id; rows that repeat an id each give a row, and share one parent. Other columns are ignored.
    """
    rows = messages.select(F.col(id_col).alias("id"), F.coalesce(F.col(role_col), F.lit("user")).alias("role"),
                           quote_lines(F.col(text_col)).alias("lines"))
    rows = rows.withColumn("lines", without_introductions("lines")).withColumn("own", unquoted(F.col("lines")))
    parents = stored(link_replies(rows.where("id IS NOT NULL")), "replies")
    places = parents.join(find_roots(parents), "id")
    chat = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "own", F.lit("\n"))
    return (rows.select("id", "role", "own").join(places, "id", "left")
            .select(F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("turn"),
                    F.col("id").alias(id_col), F.col("parent").alias("parent_id"), "role", F.col("own").alias("text"),
                    chat.alias("chat")))
