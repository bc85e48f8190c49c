"""Cutting heavy groups into ordered slices.

A group (a chunk, a routing key) becomes one output file, so its bytes are
concatenated in order. Sorting and writing a group that holds a large share of the
data in one task would be the bottleneck. These helpers cut every group heavier than a
slice into consecutive ranges of its order key: each range is sorted and written by its
own task, and only the final, sequential concatenation touches the group as a whole.
Every job takes this path whatever the size of its groups; a light group is one slice.

The table of bounds is broadcast. Its size is bounded: there are at most
``total / slice_weight`` slices plus one per range that Spark sorts, and the slice weight
grows with the total so that the bounds stay within ``MAX_SLICES`` rows and, for texts as
order keys, ``MAX_BOUND_BYTES``. Rows with equal order value always share a slice, so
"first row per value" rules (part winners) and copy skipping keep working.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partweave.session import ensure_checkpoint_dir

# Smallest slice worth its own task, in weight units (bytes for file merges).
DEFAULT_SLICE_WEIGHT = 256 * 1024 * 1024
# Upper bound on the number of slices.
MAX_SLICES = 100_000
# Upper bound on the texts that mark where slices start.
MAX_BOUND_BYTES = 64 * 1024 * 1024
# Leading bytes of a text that place it at first, and how many times longer they get
# where more than a slice shares them.
LEAD_BYTES, LEAD_GROWTH = 32, 8


def _slice_weight(total: int | None, minimum: int, most: int) -> int:
    return max(int(minimum), -(-int(total or 0) // most), 1)


def _heavy_groups(weights: DataFrame, group: str, weight: str, slice_weight: int) -> DataFrame:
    """Groups heavier than a slice: at most ``total / slice_weight`` rows."""
    return weights.groupBy(group).agg(F.sum(weight).alias("t")).where(F.col("t") > slice_weight).select(group)


def plan_slices(weights: DataFrame, group: str, order: str, weight: str, *,
                slice_weight: int | None = None, minimum: int = DEFAULT_SLICE_WEIGHT) -> DataFrame:
    """(group, slice, lo, hi) for every group heavier than a slice.

    ``weights`` has one row per item (file, record) with its group, order value and
    weight. Slice s of a group covers order values in [lo, hi); the last one has hi NULL.
    """
    if slice_weight is None:
        slice_weight = _slice_weight(weights.agg(F.sum(weight)).first()[0], minimum, MAX_SLICES)
    return slice_bounds(weights, group, order, weight, slice_weight)


def slice_bounds(weights: DataFrame, group: str, order: str, weight: str, slice_weight: int) -> DataFrame:
    """The bounds for a given slice weight.

    Spark sorts the order values into ranges first, and each range is cut on its own, so
    no task sees all values of a heavy group.
    """
    per_value = weights.groupBy(group, order).agg(F.sum(weight).alias("w"))
    values = per_value.join(F.broadcast(_heavy_groups(weights, group, weight, slice_weight)), group, "left_semi")
    ranges = values.repartitionByRange(group, order).withColumn("range", F.spark_partition_id())
    before = F.sum("w").over(Window.partitionBy(group, "range").orderBy(order)
                             .rowsBetween(Window.unboundedPreceding, -1))
    cut = F.floor(F.coalesce(before, F.lit(0)) / F.lit(slice_weight))
    starts = ranges.withColumn("cut", cut).groupBy(group, "range", "cut").agg(F.min(order).alias("lo"))
    by_start = Window.partitionBy(group).orderBy("lo")
    return starts.select(group, (F.row_number().over(by_start) - 1).alias("slice"), "lo",
                         F.lead("lo").over(by_start).alias("hi"))


def plan_text_slices(texts: DataFrame, group: str, body: str, weight: str, *,
                     slice_weight: int | None = None, minimum: int = DEFAULT_SLICE_WEIGHT,
                     group_weights: DataFrame | None = None) -> DataFrame:
    """As :func:`plan_slices`, for groups ordered by a whole text ``body`` (BINARY).

    Texts are weighed by their leading bytes. Where more than a slice shares them, those
    texts alone are weighed again by longer ones, down to their ends if need be, so only
    equal texts are sure to stay together. Texts of light groups are not read.

    ``group_weights`` holds the same weights in fewer rows (group, weight), such as the sizes
    of the files that the texts come from; without it, ``texts`` is read twice to add them up.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    weights = texts if group_weights is None else group_weights
    total = weights.agg(F.sum(weight)).first()[0]
    chosen = slice_weight or _slice_weight(total, minimum, MAX_SLICES)
    rows = texts.join(F.broadcast(_heavy_groups(weights, group, weight, chosen)), group, "left_semi")
    length, weighed = LEAD_BYTES, None
    while True:
        rows = rows.select(group, body, weight, F.substring(body, 1, length).alias("lead"))
        leads = (rows.groupBy(group, "lead")
                 .agg(F.sum(weight).alias("w"), F.max(F.length(body) > length).alias("longer")).checkpoint())
        shared = (F.col("w") > chosen) & F.col("longer")
        done = leads.where(~shared).select(group, "lead", "w")
        weighed = done if weighed is None else weighed.unionByName(done)
        rest = leads.where(shared).select(group, "lead")
        if rest.isEmpty():
            break
        rows = rows.join(rest, [group, "lead"], "left_semi")
        length *= LEAD_GROWTH
    if slice_weight is None:
        chosen = max(chosen, _slice_weight(total, minimum, MAX_BOUND_BYTES // length or 1))
    return slice_bounds(weighed, group, "lead", "w", chosen)


def assign_slices(df: DataFrame, bounds: DataFrame, group: str, order: str | Column) -> DataFrame:
    """Add ``slice`` (0 for groups that are not cut) and ``whole`` (the group is one slice).

    A broadcast hash join on the group with a range condition on the order
    value; every row of a cut group matches exactly one slice.
    """
    b = bounds.select(F.col(group).alias("__g"), F.col("slice").alias("__slice"),
                      F.col("lo").alias("__lo"), F.col("hi").alias("__hi"))
    value = F.col(order) if isinstance(order, str) else order
    cond = ((F.col(group) == F.col("__g")) & (value >= F.col("__lo"))
            & (F.col("__hi").isNull() | (value < F.col("__hi"))))
    joined = df.join(F.broadcast(b), cond, "left")
    return (joined.withColumn("slice", F.coalesce(F.col("__slice"), F.lit(0)))
            .withColumn("whole", F.col("__g").isNull())
            .drop("__g", "__slice", "__lo", "__hi"))
