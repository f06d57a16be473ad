"""Record-level jobs over the four stored record tables.

Current versions and their counts, rule checks for a load gate, flattening,
date-range scans and bulk key lookups. Every job reduces a record table to
current versions with a combining aggregation first (see
``pulseframe.operators.versions``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import run_dir
from pulseframe.functions.columns import flatten
from pulseframe.operators.ranges import date_bounds, overlap_condition
from pulseframe.operators.versions import current_where, newest_per_key, version_counts
from pulseframe.schemas import DATASET_NAMES, record_key
from pulseframe.sources.tables import Tables

# The date range the range-scan jobs use when run as fixed queries.
SCAN_START = dt.date(2022, 1, 1)
SCAN_END = dt.date(2022, 3, 31)

#: Longest list of requested keys that is sent to every task; eight bytes each.
BROADCAST_KEYS = 1_000_000
FOUND_FIELDS = {"user_id": "bigint", "updated_at": "timestamp", "score_state": "string"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def current_versions_with_counts(tables: Tables, dataset: str) -> DataFrame:
    return version_counts(tables.read(dataset), [record_key(dataset)])


def latest_record_versions(tables: Tables, out_dir: str | None = None) -> DataFrame:
    """Current version per key of each record table, with version and copy counts.

    Writes one current-version table per dataset under ``out_dir`` (replacing
    earlier copies) and returns the summary read back from those tables.
    """
    out_dir = out_dir or run_dir(tables.spark, "current")
    frames = []
    for name in DATASET_NAMES:
        path = f"{out_dir}/{name}"
        current_versions_with_counts(tables, name).write.mode("overwrite").parquet(path)
        stored = tables.spark.read.parquet(path)
        frames.append(
            stored.select(
                F.lit(name).alias("dataset"),
                F.col(record_key(name)).alias("record_id"),
                "user_id",
                "created_at",
                "updated_at",
                "score_state",
                "versions",
                "copies",
            )
        )
    return _union(frames)


def validate_raw_records(tables: Tables, quarantine_dir: str | None = None) -> DataFrame:
    """Rule-violation counts per dataset and check; failing current rows are quarantined.

    Checks for every dataset: ``repeated_row`` (rows minus distinct rows),
    ``superseded_version`` (distinct rows that are not the current version),
    ``null_score``, ``state_mismatch`` (null score while SCORED, or a score
    while not). Interval records also get ``end_before_start``; recoveries get
    ``missing_sleep`` and ``missing_cycle`` (no record of the same user with
    that id).
    """
    spark = tables.spark
    quarantine_dir = quarantine_dir or run_dir(spark, "quarantine", "records")
    results = []
    for name in DATASET_NAMES:
        key = record_key(name)
        # Rows equal in key and updated_at are copies of one version, so the
        # distinct rows of a key are its versions, and these columns tell them all.
        counted = version_counts(tables.read(name).select(key, "updated_at"), [key])
        current = tables.current(name)
        flags = {
            "null_score": F.col("score").isNull(),
            "state_mismatch": (F.col("score").isNull() & (F.col("score_state") == "SCORED"))
            | (F.col("score").isNotNull() & (F.col("score_state") != "SCORED")),
        }
        if name != "recoveries":
            flags["end_before_start"] = F.coalesce(F.col("end") < F.col("start"), F.lit(False))
        checked = current
        if name == "recoveries":
            sleep_ids = tables.current("sleeps", ["user_id"]).select(
                "user_id", F.col("id").alias("sleep_id"), F.lit(True).alias("_has_sleep")
            )
            cycle_ids = tables.current("cycles", ["user_id"]).select(
                "user_id", F.col("id").alias("cycle_id"), F.lit(True).alias("_has_cycle")
            )
            checked = checked.join(sleep_ids, ["user_id", "sleep_id"], "left").join(
                cycle_ids, ["user_id", "cycle_id"], "left"
            )
            flags["missing_sleep"] = F.col("_has_sleep").isNull()
            flags["missing_cycle"] = F.col("_has_cycle").isNull()
        failing = checked.select(
            *current.columns,
            F.explode(
                F.filter(
                    F.array(*[F.when(cond, F.lit(check)) for check, cond in flags.items()]),
                    lambda x: x.isNotNull(),
                )
            ).alias("check"),
        )
        path = f"{quarantine_dir}/{name}"
        failing.write.mode("overwrite").parquet(path)
        per_check = spark.read.parquet(path).groupBy("check").agg(F.count(F.lit(1)).alias("failing"))
        expected = spark.createDataFrame([(c,) for c in flags], "check string")
        current_counts = expected.join(per_check, "check", "left").select(
            "check", F.coalesce("failing", F.lit(0)).cast("long").alias("failing")
        )
        table_counts = counted.agg(
            F.coalesce(F.sum(F.col("copies") - F.col("versions")), F.lit(0)).alias("repeated_row"),
            F.coalesce(F.sum(F.col("versions") - 1), F.lit(0)).alias("superseded_version"),
        ).select(
            F.inline(
                F.array(
                    F.struct(F.lit("repeated_row").alias("check"), F.col("repeated_row").alias("failing")),
                    F.struct(
                        F.lit("superseded_version").alias("check"), F.col("superseded_version").alias("failing")
                    ),
                )
            )
        )
        results.append(
            table_counts.unionByName(current_counts).select(
                F.lit(name).alias("dataset"), "check", F.col("failing").cast("long").alias("failing")
            )
        )
    return _union(results)


def flatten_records(df: DataFrame) -> DataFrame:
    """Every stored row with one column per leaf, named by path with '_' for '.'."""
    return flatten(df)


def _score_leaves(df: DataFrame) -> DataFrame:
    """Top-level fields with the one-level ``score`` struct expanded under its leaf names."""
    return df.select(*[c for c in df.columns if c != "score"], "score.*")


def scan_range(
    tables: Tables,
    dataset: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Current cycles, sleeps or workouts overlapping whole days, newest start first.

    Score leaves become columns named by path; for cycles the leaves keep
    their own names (``strain``, ``kilojoule``...).
    """
    if dataset not in ("cycles", "sleeps", "workouts"):
        raise ValueError(f"no date-range scan for {dataset!r}")
    lo, hi = date_bounds(start_date, end_date, today)
    in_range = current_where(tables.read(dataset), [record_key(dataset)], overlap_condition(lo, hi))
    flat = _score_leaves(in_range) if dataset == "cycles" else flatten(in_range)
    return flat.orderBy(F.col("start").desc(), F.col("id").asc())


def scan_recovery_range(
    tables: Tables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Current recoveries whose cycle overlaps the range, newest related sleep first."""
    lo, hi = date_bounds(start_date, end_date, today)
    cycles = current_where(tables.read("cycles"), ["id"], overlap_condition(lo, hi)).select(
        "user_id", F.col("id").alias("cycle_id")
    )
    sleeps = tables.current("sleeps", ["user_id", "start"]).select(
        "user_id", F.col("id").alias("sleep_id"), F.col("start").alias("sleep_start")
    )
    recoveries = tables.current("recoveries").join(cycles, ["user_id", "cycle_id"], "left_semi")
    flat = _score_leaves(recoveries.join(sleeps, ["user_id", "sleep_id"], "left"))
    columns = [
        "cycle_id",
        "sleep_id",
        "user_id",
        "created_at",
        "updated_at",
        "score_state",
        "user_calibrating",
        "recovery_score",
        "resting_heart_rate",
        "hrv_rmssd_milli",
        "spo2_percentage",
        "skin_temp_celsius",
        "sleep_start",
    ]
    return flat.select(*columns).orderBy(F.col("sleep_start").desc_nulls_last(), F.col("cycle_id").asc())


def lookup_by_key(tables: Tables, requests: DataFrame) -> DataFrame:
    """Bulk key lookup: ``requests(dataset, requested_id)`` against current versions.

    Returns one row per distinct request with ``found`` and the current
    version's ``user_id``, ``updated_at`` and ``score_state`` (null when absent).
    Tables are read between the least and the greatest key asked for, and rows
    nobody asked for are dropped before any are shuffled, unless so many keys
    are asked for that their list is shuffled itself.
    """
    requests = requests.select("dataset", "requested_id").dropDuplicates()
    key = F.col("requested_id")
    per_dataset = requests.where(key.isNotNull()).groupBy("dataset")
    bounds_of = per_dataset.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(key).alias("keys"))
    asked = {row["dataset"]: row for row in bounds_of.collect()}

    def current(name: str) -> DataFrame:
        id_column, bounds = record_key(name), asked[name]
        rows = tables.read(name).select(id_column, "user_id", "updated_at", "score_state")
        wanted = requests.where(F.col("dataset") == name).select(key.alias(id_column))
        if bounds["keys"] <= BROADCAST_KEYS:
            wanted = F.broadcast(wanted)
        matching = rows.where(F.col(id_column).between(bounds["low"], bounds["high"])).join(wanted, id_column, "left_semi")
        return newest_per_key(matching, [id_column]).select(
            F.lit(name).alias("dataset"), F.col(id_column).alias("requested_id"), "user_id", "updated_at", "score_state"
        )

    none = requests.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in FOUND_FIELDS.items()]).limit(0)
    found = _union([none, *[current(name) for name in DATASET_NAMES if name in asked]])
    return requests.join(found.withColumn("found", F.lit(True)), ["dataset", "requested_id"], "left").select(
        "dataset",
        "requested_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        *FOUND_FIELDS,
    )


def run_latest_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_record_versions(Tables(spark, tables_dir))


def run_validate_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_raw_records(Tables(spark, tables_dir))


def run_flatten_nested_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_records(Tables(spark, tables_dir).sleeps)


def run_scan_cycles_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_range(Tables(spark, tables_dir), "cycles", SCAN_START, SCAN_END)


def run_scan_sleep_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_range(Tables(spark, tables_dir), "sleeps", SCAN_START, SCAN_END)


def run_scan_workouts_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_range(Tables(spark, tables_dir), "workouts", SCAN_START, SCAN_END)


def run_scan_recovery_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_recovery_range(Tables(spark, tables_dir), SCAN_START, SCAN_END)
