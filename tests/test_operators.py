"""General operators: versions, rolling frames, fills, keep-first, split, early stopping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseframe.operators.impute import fill_with_group_stat
from pulseframe.operators.ranking import first_per_group, newest_rows
from pulseframe.operators.rolling import acute_chronic_ratio, lagged_mean, trailing_mean
from pulseframe.operators.split import train_test_label
from pulseframe.operators.versions import newest_per_key, version_counts


def test_newest_version_wins_and_copies_count(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    rows = [(1, t1, "old"), (1, t1, "old"), (1, t2, "new"), (2, t1, "only")]
    df = spark.createDataFrame(rows, "id long, updated_at timestamp, v string")
    got = {r["id"]: r["v"] for r in newest_per_key(df, ["id"]).collect()}
    assert got == {1: "new", 2: "only"}
    counted = {r["id"]: (r["versions"], r["copies"]) for r in version_counts(df, ["id"]).collect()}
    assert counted == {1: (2, 3), 2: (1, 1)}


def _series(spark, values):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "u long, i long, x double")


def test_trailing_and_lagged_means_need_five_values(spark):
    df = _series(spark, [float(v) for v in range(1, 9)])
    w = Window.partitionBy("u").orderBy("i")
    rows = df.select(trailing_mean("x", w, 7, 5).alias("w1"), lagged_mean("x", w, 7, 5).alias("w2")).collect()
    assert [r["w1"] for r in rows] == [None, None, None, None, 3.0, 3.5, 4.0, 5.0]
    assert [r["w2"] for r in rows] == [None, None, None, None, None, 3.0, 3.5, 4.0]


def test_acute_chronic_ratio_guards(spark):
    w = Window.partitionBy("u").orderBy("i")
    tens = _series(spark, [10.0] * 20).select(acute_chronic_ratio("x", w).alias("r")).collect()
    assert [r["r"] for r in tens] == [None] * 13 + [1.0] * 7
    zeros = _series(spark, [0.0] * 20).select(acute_chronic_ratio("x", w).alias("r")).collect()
    assert all(r["r"] is None for r in zeros)


def test_weekday_fills(spark):
    rows = [(1, 2, v) for v in (1.0, 2.0, None, 3.0, 10.0)] + [(1, 3, None)]
    df = spark.createDataFrame(rows, "user_id long, day_of_week int, x double")
    med = fill_with_group_stat(df, [], ["x"], ["user_id"], ["user_id", "day_of_week"])
    filled = sorted(r["x"] for r in med.where("day_of_week = 2").collect())
    assert filled == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert med.where("day_of_week = 3").first()["x"] is None
    low = fill_with_group_stat(df, ["x"], [], ["user_id", "day_of_week"], ["user_id"])
    assert sorted(r["x"] for r in low.where("day_of_week = 2").collect()) == [1.0, 1.0, 2.0, 3.0, 10.0]


def test_first_per_group_takes_earliest_whole_row(spark):
    rows = [(1, "d", 3, "c"), (1, "d", 1, "a"), (1, "e", 2, "b")]
    df = spark.createDataFrame(rows, "u long, day string, t long, v string")
    got = {(r["day"], r["v"]) for r in first_per_group(df, ["u", "day"], ["t"]).collect()}
    assert got == {("d", "a"), ("e", "b")}


def test_newest_rows_keeps_n_per_user(spark):
    df = spark.createDataFrame([(u, i) for u in (1, 2) for i in range(5)], "u long, i long")
    got = sorted((r["u"], r["i"]) for r in newest_rows(df, ["u"], "i", 2).collect())
    assert got == [(1, 3), (1, 4), (2, 3), (2, 4)]


def test_split_ignores_layout_and_other_users(spark):
    base = spark.range(2000).select((F.col("id") % 7).alias("user_id"), F.date_add(F.lit("2022-01-01"), F.col("id").cast("int")).alias("recovery_date"))
    one = {(r[0], r[1]): r[2] for r in base.select("*", train_test_label(["user_id", "recovery_date"])).collect()}
    shuffled = base.repartition(13).orderBy(F.rand(3))
    more = shuffled.unionByName(base.select((F.col("user_id") + 100).alias("user_id"), "recovery_date"))
    two = {(r[0], r[1]): r[2] for r in more.select("*", train_test_label(["user_id", "recovery_date"])).collect()}
    assert all(two[k] == v for k, v in one.items())
    test_share = sum(v == "test" for v in one.values()) / len(one)
    assert 0.17 < test_share < 0.23


def test_date_bounds_defaults_and_order():
    import pytest

    from pulseframe.operators.ranges import date_bounds

    lo, hi = date_bounds(today=dt.date(2023, 3, 12))
    assert lo == dt.datetime(2023, 3, 6, 0, 0, 0) and hi == dt.datetime(2023, 3, 12, 23, 59, 59)
    lo, hi = date_bounds("2022-01-01T15:30:00", "2022-03-31")
    assert lo == dt.datetime(2022, 1, 1) and hi == dt.datetime(2022, 3, 31, 23, 59, 59)
    with pytest.raises(ValueError):
        date_bounds("2022-02-02", "2022-02-01")


def test_overlap_keeps_records_that_start_before_the_range(spark):
    from pulseframe.operators.ranges import overlapping

    rows = [
        (1, dt.datetime(2021, 12, 31, 22), dt.datetime(2022, 1, 1, 6)),
        (2, dt.datetime(2021, 12, 30, 22), dt.datetime(2021, 12, 31, 6)),
        (3, dt.datetime(2022, 1, 5, 22), None),
        (4, dt.datetime(2022, 2, 1, 0), None),
    ]
    df = spark.createDataFrame(rows, "id long, start timestamp, end timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = sorted(r["id"] for r in overlapping(df, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 31, 23, 59, 59)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1, 3]
