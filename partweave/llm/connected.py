"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.llm.scratch import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (columns ``a`` and ``b``): the smallest reachable node.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Paths shrink to stars in a
    logarithmic number of turns. A node's neighbours are never gathered; only their
    minimum is, which is taken before the shuffle.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        wide = (both.where("b > a").join(least, "a").where("b != m")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = (wide.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.*").where("a != b").distinct())
        new = stored(near, "links")
        # a star forest: no node is both a leaf and a root, and no leaf has two roots
        tail = new.groupBy("a").count().where("count > 1")
        if tail.isEmpty() and new.join(new.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            leaves = new.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return leaves.unionByName(leaves.select("root", "root").toDF("node", "root").distinct())
        links = new
