"""Date-range selection of interval records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    today: dt.date | None = None,
) -> tuple[dt.datetime, dt.datetime]:
    """Whole-day UTC bounds ``(start 00:00:00, end 23:59:59)``.

    The end defaults to ``today`` and the start to six days before the end.
    Times of day are dropped. A start after the end raises ``ValueError``.
    """
    today = today or dt.datetime.now(dt.timezone.utc).date()
    end = _as_date(end_date) if end_date is not None else today
    start = _as_date(start_date) if start_date is not None else end - dt.timedelta(days=6)
    if start > end:
        raise ValueError(f"start date {start} is after end date {end}")
    lo = dt.datetime.combine(start, dt.time(0, 0, 0))
    hi = dt.datetime.combine(end, dt.time(23, 59, 59))
    return lo, hi


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _utc_instant(value: dt.datetime):
    # Build the instant from epoch seconds so the session zone plays no part.
    seconds = int((value - dt.datetime(1970, 1, 1)).total_seconds())
    return F.timestamp_seconds(F.lit(seconds))


def overlap_condition(lo: dt.datetime, hi: dt.datetime):
    """``start < hi`` and an open (null) or later ``end >= lo``."""
    return (F.col("start") < _utc_instant(hi)) & (F.col("end").isNull() | (F.col("end") >= _utc_instant(lo)))


def overlapping(df: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Records with ``start < hi`` and an open (null) or later ``end >= lo``."""
    return df.where(overlap_condition(lo, hi))
