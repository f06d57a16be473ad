"""Missing-value flags and group-wise fills.

Fills are window aggregates over ``user_id`` (and optionally the weekday), so
one user's values never fill another's. An all-null group stays null. Filled
columns are returned as doubles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_flags(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """``{flag: column}``: flag is 1 where the column is null, else 0."""
    return df.withColumns({flag: F.col(col).isNull().cast("int") for flag, col in flags.items()})


def fill_with_group_stat(
    df: DataFrame,
    min_columns: Iterable[str],
    median_columns: Iterable[str],
    min_partition: Sequence[str],
    median_partition: Sequence[str],
) -> DataFrame:
    """Fill nulls with the group minimum or the group median (interpolated, exact).

    When the minimum's grouping is coarser than the median's (for example
    ``user_id`` against ``user_id, day_of_week``), the two windows share one
    exchange: the second only re-sorts.
    """
    min_columns, median_columns = list(min_columns), list(median_columns)
    out = df
    if min_columns:
        w_min = Window.partitionBy(*min_partition)
        out = out.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.min(F.col(c)).over(w_min).cast("double")) for c in min_columns}
        )
    if median_columns:
        w_med = Window.partitionBy(*median_partition)
        out = out.withColumns(
            {
                c: F.coalesce(F.col(c).cast("double"), F.median(F.col(c)).over(w_med).cast("double"))
                for c in median_columns
            }
        )
    return out
