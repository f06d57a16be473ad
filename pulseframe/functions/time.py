"""Calendar expressions on UTC instants.

All functions take and return ``Column`` values and stay inside Spark's
generated code. Instants are ``TimestampType`` (UTC); a wall clock in a named
zone is produced with ``convert_timezone``, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT_TZ


def local_time(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time (``TimestampNTZType``) of instant ``ts`` in zone ``tz``."""
    return F.convert_timezone(None, F.lit(tz), ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(local_time(ts, "UTC"))


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(local_time(ts, tz))


def day_of_week(day: Column) -> Column:
    """Weekday number of a date, Sunday 1 to Saturday 7."""
    return F.dayofweek(day)


def week_of_year(day: Column) -> Column:
    """Week 0-53 with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def fractional_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local hour plus minute / 60; seconds are ignored."""
    wall = local_time(ts, tz)
    return F.hour(wall).cast("double") + F.minute(wall) / 60


def bedtime_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Fractional local hour, plus 24 before noon, so 00:30 is 24.5; range [12, 36)."""
    wall = local_time(ts, tz)
    h = F.hour(wall)
    return F.when(h < 12, h + 24).otherwise(h).cast("double") + F.minute(wall) / 60


def weekday_name(day: Column) -> Column:
    """English weekday name of a date, e.g. Sunday."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(day))


# Weekday names in Spark's dayofweek order (Sunday is 1).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
