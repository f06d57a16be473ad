"""Layout independence, fill safety, hot keys and resumable refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import pulseframe.plans.refresh as refresh
from helpers import data_dir, spark_rows
from pulseframe.operators.versions import newest_per_key
from pulseframe.plans.daily import run_daily_features
from pulseframe.plans.training import MIN_FILL_COLUMNS, load_features, median_fill_columns, training_table
from pulseframe.sources.tables import Tables


def test_features_do_not_depend_on_partition_count(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(str, spark_rows(run_daily_features(spark, data_dir("odd"))))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_fills_never_change_present_values(spark):
    features = load_features(Tables(spark, data_dir("odd")))
    filled = training_table(features)
    columns = [*MIN_FILL_COLUMNS, *median_fill_columns(features)]
    joined = features.select("user_id", "recovery_date", *[F.col(c).alias(f"_{c}") for c in columns]).join(
        filled, ["user_id", "recovery_date"]
    )
    changed = None
    for c in columns:
        cond = F.col(f"_{c}").isNotNull() & (F.col(f"_{c}").cast("double") != F.col(c))
        changed = cond if changed is None else changed | cond
    assert joined.where(changed).count() == 0


def test_hot_key_is_reduced_before_the_shuffle(spark):
    # One key holds a third of the rows, all copies of two versions.
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    hot = [(0, t1 if i % 2 else t2, "hot") for i in range(3000)]
    rest = [(k, t1, "other") for k in range(1, 6001)]
    df = spark.createDataFrame(hot + rest, "id long, updated_at timestamp, v string").repartition(8)
    current = newest_per_key(df, ["id"])
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")
    rows = {r["id"]: (r["updated_at"], r["v"]) for r in current.collect()}
    assert len(rows) == 6001 and rows[0] == (t2, "hot")
