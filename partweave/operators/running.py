"""Running totals over groups of any size.

A window over a whole group would sort it in one task. Here Spark sorts all rows into
ranges first, each range sums on its own, and what the earlier ranges hold is added. A
range has at most one group that began before it, so that table has no more rows than
there are ranges, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partweave.session import store_table


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``<value>_before`` for each of ``values``: its sum over the earlier rows of the group.

    Without ``group`` all rows are one group. Group columns and values must not be null, and
    ``order`` must tell the rows of a group apart. The rows are stored once, so keep them narrow.
    """
    ranged = store_table(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(*group, "range").agg(*[F.sum(v).alias(v) for v in values])
               .select(*group, "range", *[F.sum(v).over(earlier).alias(f"{v}_carried") for v in values])
               .where(F.col(f"{values[0]}_carried").isNotNull()))
    within = Window.partitionBy(*group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.select("*", *[F.sum(v).over(within).alias(f"{v}_within") for v in values])
    before = [(F.coalesce(f"{v}_within", F.lit(0)) + F.coalesce(f"{v}_carried", F.lit(0))).alias(f"{v}_before") for v in values]
    return summed.join(F.broadcast(carried), [*group, "range"], "left").select(*rows.columns, *before)
