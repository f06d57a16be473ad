"""Daily facts, features and workout summaries against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_frame
from pulseframe.plans.daily import (
    DAILY_FEATURE_COLUMNS,
    daily_facts,
    run_daily_facts,
    run_daily_features,
    run_latest_acute_chronic_ratio,
)
from pulseframe.operators.versions import newest_per_key
from pulseframe.plans.records import run_latest_record_versions
from pulseframe.plans.training import (
    run_model_matrix,
    run_serving_table,
    run_train_test_assignment,
    run_training_table,
    run_workout_days,
)
from pulseframe.plans.workouts import run_daily_workout_max, run_workout_summary
from pulseframe.schemas import DATASETS

PLANS = Path(__file__).resolve().parent.parent / "pulseframe" / "plans"

CASES = [
    ("daily_facts", run_daily_facts),
    ("latest_acute_chronic_ratio", run_latest_acute_chronic_ratio),
    ("workout_summary", run_workout_summary),
    ("daily_workout_max", run_daily_workout_max),
    ("latest_record_versions", run_latest_record_versions),
    ("daily_features", run_daily_features),
    ("training_table", run_training_table),
    ("serving_table", run_serving_table),
    ("workout_days", run_workout_days),
    ("train_test_assignment", run_train_test_assignment),
    ("model_matrix", run_model_matrix),
]


def test_daily_facts_independent_of_session_zone(spark):
    tables = data_dir("sf0.001")
    sql = (PLANS / "daily_facts.sql").read_text()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert_same_rows(run_daily_facts(spark, tables), duckdb_frame(sql, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_daily_features_shape_and_key(spark):
    df = run_daily_features(spark, data_dir("odd"))
    assert df.columns == list(DAILY_FEATURE_COLUMNS)
    assert len(df.columns) == 91
    dupes = df.groupBy("user_id", "recovery_date").count().where("count > 1").count()
    assert dupes == 0


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_user_gets_what_they_would_get_alone(spark, scratch_dir):
    tables = data_dir("sf0.001")
    full = run_daily_features(spark, tables)
    one_user = full.select("user_id").distinct().orderBy("user_id").first()["user_id"]
    for name in ("recoveries", "sleeps", "cycles", "workouts"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.col("user_id") == one_user).write.parquet(
            f"{scratch_dir}/{name}.parquet"
        )
    alone = run_daily_features(spark, scratch_dir)
    together = full.where(F.col("user_id") == one_user)
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


def test_workout_grain_instant_or_day(spark):
    from pulseframe.plans.daily import day_workouts

    # Two workouts on one UTC day: strain 5 created first, then strain 12.
    rows = [
        (1, 10, "2022-05-01 10:00:00", 5.0),
        (2, 10, "2022-05-01 18:00:00", 12.0),
    ]
    df = spark.createDataFrame(rows, "id long, user_id long, created string, strain double").select(
        "id",
        "user_id",
        F.to_timestamp("created").alias("created_at"),
        F.struct(
            F.col("strain"),
            *[F.lit(None).cast(t).alias(n) for n, t in [
                ("average_heart_rate", "bigint"), ("max_heart_rate", "bigint"), ("kilojoule", "double"),
                ("percent_recorded", "double")]],
            F.struct(*[F.lit(None).cast("bigint").alias(z) for z in (
                "zone_one_milli", "zone_two_milli", "zone_three_milli", "zone_four_milli", "zone_five_milli")]
            ).alias("zone_duration"),
        ).alias("score"),
    )
    assert day_workouts(df).first()["workout_strain"] == 5.0
    assert day_workouts(df, grain="day").first()["workout_strain"] == 12.0


def test_dedupe_first_keeps_one_row_per_date(spark):
    from pulseframe.plans.daily import current_inputs, daily_features
    from pulseframe.sources.tables import Tables

    c = current_inputs(Tables(spark, data_dir("odd")))
    df = daily_features(c["recoveries"], c["sleeps"], c["cycles"], c["workouts"], dedupe_first=True)
    assert df.groupBy("user_id", "recovery_date").count().where("count > 1").count() == 0
    assert df.count() == run_daily_features(spark, data_dir("odd")).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_small_chunks_give_the_same_features(spark, scale):
    from pulseframe.plans.daily import current_inputs, daily_features, latest_acute_chronic_ratio
    from pulseframe.sources.tables import Tables

    tables = Tables(spark, data_dir(scale))
    c = current_inputs(tables)
    chunked = daily_features(c["recoveries"], c["sleeps"], c["cycles"], c["workouts"], chunk_rows=7)
    assert_same_rows(chunked, duckdb_frame((PLANS / "daily_features.sql").read_text(), data_dir(scale)))
    ratio = latest_acute_chronic_ratio(
        tables.current("recoveries", ("user_id", "created_at")),
        tables.current("cycles", ("user_id", "created_at", "score.strain")),
        chunk_rows=5,
    )
    assert_same_rows(ratio, duckdb_frame((PLANS / "latest_acute_chronic_ratio.sql").read_text(), data_dir(scale)))
    first = daily_features(c["recoveries"], c["sleeps"], c["cycles"], c["workouts"], dedupe_first=True)
    small = daily_features(c["recoveries"], c["sleeps"], c["cycles"], c["workouts"], dedupe_first=True, chunk_rows=7)
    assert first.exceptAll(small).count() == 0 and small.exceptAll(first).count() == 0


def test_records_join_where_they_lie(spark):
    """Sleeps and cycles are shuffled once by id, and another user's sleep or cycle is no match."""
    at = dt.datetime(2022, 3, 2, 14, tzinfo=dt.timezone.utc)
    day = dt.timedelta(days=1)

    def frame(dataset: str, *rows: dict):
        schema = DATASETS[dataset][0]
        return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)

    def sleep(id: int, user: int, created: dt.datetime) -> dict:
        return {"id": id, "user_id": user, "created_at": created, "updated_at": created, "start": created, "end": created, "nap": False}

    own = {"user_id": 1, "created_at": at, "updated_at": at}
    recoveries = frame(
        "recoveries",
        {**own, "cycle_id": 10, "sleep_id": 20},
        {**own, "cycle_id": 11, "sleep_id": 20},
        {**own, "cycle_id": 12, "sleep_id": 21},
    )
    sleeps = frame("sleeps", sleep(20, 1, at), sleep(21, 2, at), sleep(22, 1, at - day))
    strain = {"strain": 5.0}
    cycles = frame("cycles", {**own, "id": 10, "score": strain}, {**own, "id": 11, "user_id": 2, "score": strain})
    current = [newest_per_key(rows, [key]) for rows, key in ((recoveries, "cycle_id"), (sleeps, "id"), (cycles, "id"))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        facts = daily_facts(*current)
        shuffles = facts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        got = {row["cycle_id"]: row["strain"] for row in facts.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {10: 5.0, 11: None}
    # One for each use of a record table, and four for joins by sleep and by day.
    assert shuffles == 9
