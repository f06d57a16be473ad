"""Record scans, checks, landing and user jobs against their DuckDB statements."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, spark_rows
from pulseframe.plans.daily import run_daily_features
from pulseframe.plans.records import (
    lookup_by_key,
    run_flatten_nested_records,
    run_scan_cycles_range,
    run_scan_recovery_range,
    run_scan_sleep_range,
    run_scan_workouts_range,
    run_validate_raw_records,
)
from pulseframe.plans.training import approx_weekday_medians
from pulseframe.plans.users import run_user_dimension
from pulseframe.sources.tables import Tables

PLANS = Path(__file__).resolve().parent.parent / "pulseframe" / "plans"


@pytest.mark.parametrize(
    "job,order",
    [
        (run_scan_cycles_range, ("start", "id")),
        (run_scan_sleep_range, ("start", "id")),
        (run_scan_workouts_range, ("start", "id")),
        (run_scan_recovery_range, ("sleep_start", "cycle_id")),
    ],
)
def test_scans_come_newest_first(spark, job, order):
    df = job(spark, data_dir("odd"))
    first, second = (df.columns.index(c) for c in order)
    rows = spark_rows(df)

    def key(r):
        missing = r[first] is None
        return (missing, -(r[first].timestamp() if not missing else 0), r[second])

    assert rows == sorted(rows, key=key)


def test_range_start_after_end_raises(spark):
    from pulseframe.plans.records import scan_range
    from pulseframe.sources.tables import Tables

    with pytest.raises(ValueError):
        scan_range(Tables(spark, data_dir("sf0.001")), "cycles", "2022-02-01", "2022-01-01")


def test_approximate_medians_are_close_in_rank(spark):
    features = run_daily_features(spark, data_dir("sf0.01"))
    approx = approx_weekday_medians(features)
    columns = [r["column_name"] for r in approx.select("column_name").distinct().collect()]
    long = features.select(
        "user_id",
        "day_of_week",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])),
    ).where(F.col("v").isNotNull())
    joined = long.join(approx, ["user_id", "day_of_week", "column_name"])
    ranked = joined.groupBy("user_id", "day_of_week", "column_name", "non_null", "median_value").agg(
        F.sum((F.col("v") < F.col("median_value")).cast("int")).alias("below"),
        F.sum((F.col("v") == F.col("median_value")).cast("int")).alias("equal"),
        F.count(F.lit(1)).alias("n"),
    )
    for r in ranked.collect():
        assert r["n"] == r["non_null"] and r["equal"] >= 1
        middle = (r["non_null"] + 1) / 2
        allowed = max(0.01 * r["non_null"], 1)
        low, high = r["below"] + 1, r["below"] + r["equal"]
        assert low - allowed <= middle <= high + allowed
    empty = approx.where("non_null = 0")
    assert empty.where(F.col("median_value").isNotNull()).count() == 0


def test_lookup_reads_four_columns_and_drops_other_rows_before_the_shuffle(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    ids = [row["id"] for row in tables.read("workouts").select("id").distinct().orderBy("id").limit(3).collect()]
    requests = spark.createDataFrame(
        [("workouts", i) for i in [*ids, ids[0], -5]] + [("workouts", None), ("unknown", 1)], "dataset string, requested_id long"
    )
    found = lookup_by_key(tables, requests)
    assert sorted(r["requested_id"] for r in found.collect() if r["found"]) == ids
    assert found.count() == 6
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "workouts" in line]
    # The scan sits below the semi-join, and that below the aggregation and its exchange.
    assert scans and all("GreaterThanOrEqual(id" in line for line in scans)
    assert all(line.split("ReadSchema: ")[1].count(":") == 4 for line in scans)
    before_scan = plan[: plan.index(scans[0])].splitlines()
    joined = max(n for n, line in enumerate(before_scan) if "LeftSemi" in line)
    assert "BroadcastHashJoin" in before_scan[joined]
    assert not any("Exchange hashpartitioning" in line for line in before_scan[joined:])
