"""Find texts that are identical, by sorting them into ever finer radix groups.

The first digit of a text is its length and its opening bytes; each later digit is
a longer run of the bytes that follow. Texts with equal digits so far share a
group. A group of one is finished, and so is a group whose texts have ended: its
members are equal byte for byte, without any digest. Only groups that are still
open go on to the next digit, so most texts are looked at once and only copies are
read to their end.

A group is named by the largest row key in it, found by an aggregation that starts
before the shuffle. Rows of groups that hold a large share of all rows are dealt over many
tasks when they learn that name, so a group of any size never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.llm.scratch import numbered, stored

#: Bytes in the opening digit, and how many times longer each digit is than the one before.
OPENING_BYTES, GROWTH = 48, 64
#: A group with more than this share of all rows is large, and into how many tasks its rows go.
LARGE_SHARE, SPREAD = 1 / 256, 64


def _tell_groups(rows: DataFrame, shared: DataFrame, large_size: float) -> DataFrame:
    """Join ``rows`` with the groups of their digits, the rows of large groups spread over many tasks.

    Large groups are known by a hash, which only says where rows go; there are at most
    ``1 / LARGE_SHARE`` of them.
    """
    place = F.xxhash64("within", "digit")
    large = [r[0] for r in shared.where(F.col("size") > large_size).select(place).distinct().collect()]
    is_large = place.isin(large) if large else F.lit(False)
    dealt = rows.withColumn("deal", F.when(is_large, F.pmod("key.at", F.lit(SPREAD)).cast("int")).otherwise(0))
    every = F.when(is_large, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    # named, so that small inputs take the same path as large ones
    return dealt.join(shared.withColumn("deal", F.explode(every)).hint("merge"), ["within", "digit", "deal"])


def copy_groups(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``key``, ``group`` (the largest key) and ``size`` of each row of ``numbered`` documents that has exact copies."""
    body = F.encode(F.coalesce(F.col("row")[text_col], F.lit("")), "UTF-8")
    length, large_size = OPENING_BYTES, rows.count() * LARGE_SHARE
    rows = rows.select("key", F.length(body).alias("within"), body.alias("rest"))
    groups = None
    while True:
        rows = rows.select("key", "within", F.substring("rest", 1, length).alias("digit"),
                           F.expr(f"substring(rest, {length + 1})").alias("rest"))
        shared = stored(rows.groupBy("within", "digit").agg(F.max("key").alias("group"), F.count("*").alias("size"))
                        .where("size > 1"), "groups")
        found = stored(_tell_groups(rows, shared, large_size).select("key", "group", "size", "rest"), "copies")
        ended = found.where(F.length("rest") == 0).drop("rest")
        groups = ended if groups is None else groups.unionByName(ended)
        rows = found.where(F.length("rest") > 0).select("key", F.col("group").alias("within"), "rest")
        if rows.isEmpty():
            return groups
        length *= GROWTH


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``, saying which of its exact copies stays.

    Returns the columns ``carry`` (default: the id), then ``keep_id`` (the id of the copy
    that stays), ``group_size`` and ``kept``. The row with the largest id stays. A null
    text counts as empty, null ids count as smallest, and of rows that repeat the largest
    id exactly one stays.
    """
    carry = carry or [id_col]
    rows = numbered(docs, id_col, list(dict.fromkeys([*carry, text_col])))
    groups = copy_groups(rows, text_col)
    stays = F.coalesce("group", "key")
    return (rows.select("key", *[F.col("row")[c].alias(f"carry_{i}") for i, c in enumerate(carry)])
            .join(groups, "key", "left")
            .select(*[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)], stays["id"].cast(docs.schema[id_col].dataType).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (stays == F.col("key")).alias("kept")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without exact copies: of each group the row that mark_copies keeps."""
    rows = numbered(docs, id_col)
    dropped = copy_groups(rows, text_col).where("key != group").select("key")
    return rows.join(dropped, "key", "left_anti").select("row.*")
