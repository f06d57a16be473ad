"""Running totals over a whole table in a given order, without gathering any key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch


def running_totals(rows: DataFrame, order: list, values: dict[str, Column], scratch: Scratch) -> DataFrame:
    """``rows`` with, for each name in ``values``, the sum of its column over all rows ahead in ``order``.

    Rows are cut into ranges of ``order`` of about equal length, wherever the keys fall, and each range
    starts from the total of those before it. Only one number per range and value passes through a
    single task. ``order`` has to tell rows apart; the order of rows that are equal in it is not fixed.
    """
    ranges = scratch.keep(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy("_range").agg(*[F.sum(value).alias(f"_{name}") for name, value in values.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in values])
    ahead = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = {n: F.col(f"_{n}") + F.coalesce(F.sum(value).over(ahead), F.lit(0)) for n, value in values.items()}
    return ranges.join(F.broadcast(starts), "_range").withColumns(totals).drop("_range", *[f"_{n}" for n in values])
