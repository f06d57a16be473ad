"""Calendar and column expressions, in two session time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseframe.functions.columns import flatten, recovery_band, round_numeric, underscore_names
from pulseframe.functions.time import (
    bedtime_hour,
    day_of_week,
    fractional_hour,
    local_date,
    utc_date,
    week_of_year,
    weekday_name,
)


def _epoch(ts: str):
    seconds = int(dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def zoned(spark, request):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


def _one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_week_of_year_starts_on_sunday(zoned):
    days = ["2022-01-01", "2022-01-02", "2023-01-01"]
    row = _one(zoned, *[week_of_year(F.to_date(F.lit(d))).alias(d) for d in days])
    assert [row[d] for d in days] == [0, 1, 1]


def test_local_hours_across_daylight_saving(zoned):
    row = _one(
        zoned,
        fractional_hour(_epoch("2022-03-13T07:30:00")).alias("a"),
        fractional_hour(_epoch("2022-03-13T08:30:00")).alias("b"),
    )
    assert (row["a"], row["b"]) == (1.5, 3.5)


def test_bedtime_wraps_before_noon(zoned):
    # Local (America/Chicago, CDT, UTC-5) bedtimes 23:30, 00:30, 11:59, 12:00.
    starts = ["2022-06-02T04:30:00", "2022-06-02T05:30:00", "2022-06-02T16:59:00", "2022-06-02T17:00:00"]
    row = _one(zoned, *[bedtime_hour(_epoch(s)).alias(str(i)) for i, s in enumerate(starts)])
    got = [round(row[str(i)], 4) for i in range(4)]
    assert got == [23.5, 24.5, 35.9833, 12.0]


def test_recovery_date_is_utc_and_weekday_is_local(zoned):
    ts = _epoch("2022-05-08T02:00:00")
    row = _one(
        zoned,
        utc_date(ts).alias("d"),
        day_of_week(local_date(ts)).alias("dow"),
        weekday_name(utc_date(ts)).alias("name"),
    )
    assert row["d"] == dt.date(2022, 5, 8)
    assert row["dow"] == 7
    assert row["name"] == "Sunday"


def test_recovery_band_edges(spark):
    df = spark.createDataFrame([(33.0,), (34.0,), (67.0,), (68.0,), (None,)], "s double")
    got = [r[0] for r in df.select(recovery_band(F.col("s"))).collect()]
    assert got == ["red", "yellow", "yellow", "green", None]


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(0.25, 7)], "x double, n bigint")
    row = round_numeric(df, 1).first()
    assert row["x"] == 0.2 and row["n"] == 7


def test_flatten_null_struct_gives_null_leaves(spark):
    df = spark.createDataFrame(
        [(1, None), (2, (1.0, (5,)))], "id long, score struct<a:double, zone:struct<z:long>>"
    )
    flat = flatten(df)
    assert flat.columns == ["id", "score_a", "score_zone_z"]
    rows = sorted(flat.collect())
    assert rows[0]["score_a"] is None and rows[0]["score_zone_z"] is None
    assert rows[1]["score_zone_z"] == 5


def test_underscore_names_reject_collisions():
    assert underscore_names(["score.strain", "id"]) == ["score_strain", "id"]
    with pytest.raises(ValueError):
        underscore_names(["a.b", "a_b"])
