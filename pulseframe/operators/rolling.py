"""Row-count rolling statistics with a minimum number of non-null values.

Frames count rows, not days: ``rows_frame(w, -6, 0)`` is the row and the six
before it. A statistic is returned only when the frame holds at least
``min_count`` non-null values, which is how a trailing mean with a minimum
period behaves. All frames of one window spec share one exchange and sort,
so build them in a single ``select``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def rolling(
    agg: Callable[[Column], Column],
    value: Column | str,
    window: WindowSpec,
    start: int,
    end: int,
    min_count: int,
) -> Column:
    """``agg(value)`` over rows ``start..end`` relative to the current row."""
    value = F.col(value) if isinstance(value, str) else value
    frame = window.rowsBetween(start, end)
    stat = agg(value).over(frame)
    if min_count <= 0:
        return stat
    return F.when(F.count(value).over(frame) >= min_count, stat)


def trailing_mean(value: Column | str, window: WindowSpec, rows: int, min_count: int) -> Column:
    """Mean over the row and the ``rows - 1`` before it."""
    return rolling(F.avg, value, window, -(rows - 1), 0, min_count)


def lagged_mean(value: Column | str, window: WindowSpec, rows: int, min_count: int) -> Column:
    """Mean over the ``rows`` rows before the current one (the current row excluded)."""
    return rolling(F.avg, value, window, -rows, -1, min_count)


def lagged_stddev(value: Column | str, window: WindowSpec, rows: int, min_count: int) -> Column:
    """Sample standard deviation over the ``rows`` rows before the current one."""
    return rolling(F.stddev_samp, value, window, -rows, -1, min_count)


def acute_chronic_ratio(value: Column | str, window: WindowSpec) -> Column:
    """7-row mean over 30-row mean; null until the 30-row frame holds 14 values or when it is 0."""
    acute = trailing_mean(value, window, 7, 0)
    chronic = trailing_mean(value, window, 30, 14)
    return F.try_divide(acute, chronic)


CHUNK_ROWS = 100_000


def chunked_rows(
    df: DataFrame,
    partition: str,
    order: list[str],
    time_col: str,
    lookback: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Split each ``partition`` group into time chunks with the rows a trailing frame needs.

    Row-count frames need each group's rows in one ordered window partition,
    so one group holding a large share of all rows would land in one task.
    Here each group's time span is cut into chunks of about ``chunk_rows`` rows
    (``_chunk``, from the group's row count and span; a group below that size
    is one chunk), and every chunk also receives, as ``_own = false`` rows,
    the ``lookback`` rows that precede it in ``order``. A window partitioned by
    ``(partition, _chunk)`` and ordered by ``order`` then gives every own row
    exactly the frame it has over the whole group, for frames reaching at most
    ``lookback`` rows back. ``order`` must start with ``time_col`` (ascending),
    and its columns sort ascending with nulls last.

    Each chunk takes at most ``lookback`` rows from each of at most
    ``lookback`` earlier chunks; per-group bookkeeping runs over chunk counts,
    which are small.

    ``df`` is read once to count the groups' rows. Unless one exceeds ``chunk_rows``, every group is
    a single chunk, which needs neither a join nor copied rows.
    """
    sizes = df.groupBy(partition).count()
    if sizes.where(F.col(partition).isNotNull() & (F.col("count") > chunk_rows)).isEmpty():
        whole = df.where(F.col(partition).isNotNull())
        return whole.withColumns({"_chunk": F.lit(0).cast("long"), "_own": F.lit(True)})
    t = F.unix_micros(F.col(time_col)).cast("double")
    stats = df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_t0"), F.max(t).alias("_t1")
    )
    width = F.greatest(F.lit(1.0), F.ceil((F.col("_t1") - F.col("_t0") + 1) * chunk_rows / F.col("_n")))
    chunked = (
        df.join(stats, partition)
        .withColumn("_chunk", F.floor((t - F.col("_t0")) / width).cast("long"))
        .drop("_n", "_t0", "_t1")
    )
    from_end = Window.partitionBy(partition, "_chunk").orderBy(*[F.col(c).desc_nulls_first() for c in order])
    tails = chunked.withColumn("_from_end", F.row_number().over(from_end)).where(F.col("_from_end") <= lookback)
    by_chunk = Window.partitionBy(partition).orderBy("_chunk")
    chunks = chunked.groupBy(partition, "_chunk").agg(F.count(F.lit(1)).alias("_count"))
    chunks = chunks.select(
        partition,
        "_chunk",
        (F.coalesce(F.sum("_count").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias(
            "_before"
        ),
        "_count",
    )
    following = chunks.select(
        partition,
        "_chunk",
        (F.col("_before") + F.col("_count")).alias("_end"),
        F.collect_list(F.struct(F.col("_chunk").alias("chunk"), F.col("_before").alias("before")))
        .over(by_chunk.rowsBetween(1, lookback))
        .alias("_next"),
    )
    halo = (
        tails.join(following, [partition, "_chunk"])
        .select("*", F.explode("_next").alias("_to"))
        # A tail row k-th from the end of its chunk sits lookback - k rows or
        # fewer before the start of a later chunk that needs it.
        .where(F.col("_to.before") <= F.col("_end") - F.col("_from_end") + lookback)
        .withColumn("_chunk", F.col("_to.chunk"))
        .select(*chunked.columns)
        .withColumn("_own", F.lit(False))
    )
    return chunked.withColumn("_own", F.lit(True)).unionByName(halo)
