"""Keep-first and newest-n operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST = "_first"


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row with the smallest ``order`` tuple per ``keys``.

    Written as a combining aggregation over a struct so that a hot group is
    reduced inside each map task before the shuffle. Order columns sort with
    nulls first, as Spark's struct ordering does.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias(_FIRST))
        .select(*keys, *[F.col(f"{_FIRST}.{c}").alias(c) for c in [*order, *rest]])
        .select(*df.columns)
    )


def newest_rows(df: DataFrame, partition: Sequence[str], order: Column | str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``order`` per partition (rows, not days)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    order = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*partition).orderBy(order.desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
