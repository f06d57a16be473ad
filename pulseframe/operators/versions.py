"""Current version per key.

Refetches land the same record several times: exact copies, and rescored
versions with a later ``updated_at``. The current version of a key is its row
with the greatest ``updated_at``; rows equal in key and ``updated_at`` are
copies of one version.

Both operators are aggregations, not windows: Spark combines rows inside
each map task before the shuffle, so a key holding a large share of all rows
(for example many copies of one record) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NEWEST = "_newest"


def newest_per_key(df: DataFrame, keys: Sequence[str], order: str = "updated_at") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``; columns keep their order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    newest = (
        df.groupBy(*keys)
        .agg(F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias(_NEWEST))
        .select(*keys, *[F.col(f"{_NEWEST}.{c}").alias(c) for c in [order, *rest]])
    )
    return newest.select(*df.columns)


def version_counts(df: DataFrame, keys: Sequence[str], order: str = "updated_at") -> DataFrame:
    """Newest row per key plus ``versions`` (distinct ``order`` values) and ``copies`` (rows).

    Two combining aggregations: first per key and version, then per key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    payload = F.struct(F.col(order), *[F.col(c) for c in rest])
    per_version = df.groupBy(*keys, order).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(payload).alias(_NEWEST)
    )
    per_key = per_version.groupBy(*keys).agg(
        F.max(_NEWEST).alias(_NEWEST),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("copies"),
    )
    return per_key.select(
        *keys,
        *[F.col(f"{_NEWEST}.{c}").alias(c) for c in [order, *rest]],
        "versions",
        "copies",
    ).select(*df.columns, "versions", "copies")


def current_where(df: DataFrame, keys: Sequence[str], condition, order: str = "updated_at") -> DataFrame:
    """Current versions (greatest ``order`` per key) that satisfy ``condition``.

    Equal to filtering ``newest_per_key(df, keys)``, but only the key and
    ``order`` columns are read for every row: the newest ``order`` per key
    comes from a two-column aggregation, while whole rows are read only where
    ``condition`` holds, so the condition reaches the file scan. Exact copies
    collapse in a combining ``dropDuplicates`` before the semi-join on key and
    newest ``order``.
    """
    keys = list(keys)
    newest = df.groupBy(*keys).agg(F.max(order).alias("_newest"))
    candidates = df.where(condition).dropDuplicates()
    matched = candidates.join(
        newest.withColumnRenamed("_newest", order), [*keys, order], "left_semi"
    )
    # Rows equal in key and order are copies of one version; keep one.
    return matched.dropDuplicates([*keys, order]).select(*df.columns)
