"""Sleep reports: sleep obtained against sleep needed, and the sleep behind each recovery band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT_TZ
from pulseframe.functions.columns import recovery_band
from pulseframe.functions.time import local_date
from pulseframe.sources.tables import Tables

STAGES = ("total_light_sleep_time_milli", "total_slow_wave_sleep_time_milli", "total_rem_sleep_time_milli")
NEEDS = {
    "baseline": "baseline_milli",
    "debt": "need_from_sleep_debt_milli",
    "strain": "need_from_recent_strain_milli",
    "nap": "need_from_recent_nap_milli",
}
MILLIS_PER_HOUR = 3_600_000


def _asleep():
    return sum((F.col(f"score.stage_summary.{name}") for name in STAGES[1:]), F.col(f"score.stage_summary.{STAGES[0]}"))


def sleep_need_report(tables: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per user and week from Sunday: nights, hours slept, hours needed by cause, and their balance.

    Main sleeps with complete stages and needs count. A split night adds up its sleep, but its need is
    that of its first sleep.
    """
    leaves = ["user_id", "created_at", "nap"]
    leaves += [f"score.stage_summary.{name}" for name in STAGES] + [f"score.sleep_needed.{name}" for name in NEEDS.values()]
    sleeps = tables.current("sleeps", leaves).filter("nap = false")
    counted = sleeps.select(
        "user_id",
        "id",
        "created_at",
        local_date(F.col("created_at"), tz).alias("day"),
        _asleep().alias("obtained"),
        *[F.col(f"score.sleep_needed.{path}").alias(name) for name, path in NEEDS.items()],
    ).dropna(subset=["obtained", *NEEDS])
    days = counted.groupBy("user_id", "day").agg(
        F.sum("obtained").alias("obtained"), F.min(F.struct("created_at", "id", *NEEDS)).alias("first")
    )
    week = F.date_sub("day", F.dayofweek("day") - 1).alias("week_start")
    weeks = days.groupBy("user_id", week).agg(
        F.count(F.lit(1)).alias("nights"),
        F.sum("obtained").alias("obtained"),
        *[F.sum(f"first.{name}").alias(name) for name in NEEDS],
    )
    needed = F.col("baseline") + F.col("debt") + F.col("strain") + F.col("nap")
    return weeks.select(
        "user_id",
        "week_start",
        "nights",
        *[(F.col(name) / MILLIS_PER_HOUR).alias(f"{name}_hours") for name in ("obtained", *NEEDS)],
        (needed / MILLIS_PER_HOUR).alias("needed_hours"),
        ((F.col("obtained") - needed) / MILLIS_PER_HOUR).alias("balance_hours"),
    )


def recovery_target_profile(tables: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per user and recovery band: nights, median sleep and median strain of the day before."""

    def number(column: str):
        return F.when(~F.isnan(column), F.col(column))

    recoveries = (
        tables.current("recoveries", ["user_id", "sleep_id", "created_at", "score.recovery_score"])
        .select("user_id", "sleep_id", "created_at", number("score.recovery_score").alias("recovery"))
        .filter("recovery IS NOT NULL")
        .withColumn("day_before", F.date_sub(local_date(F.col("created_at"), tz), 1))
    )
    sleeps = (
        tables.current("sleeps", ["user_id", "nap", *[f"score.stage_summary.{name}" for name in STAGES]])
        .filter("nap = false")
        .select("user_id", F.col("id").alias("sleep_id"), _asleep().alias("slept"))
    )
    strain = (
        tables.current("cycles", ["user_id", "created_at", "score.strain"])
        .groupBy("user_id", local_date(F.col("created_at"), tz).alias("day_before"))
        .agg(F.min_by(number("score.strain"), "id").alias("strain"))
    )
    return (
        recoveries.join(sleeps, ["user_id", "sleep_id"], "left")
        .join(strain, ["user_id", "day_before"], "left")
        .groupBy("user_id", recovery_band(F.col("recovery")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("nights"),
            (F.median("slept") / MILLIS_PER_HOUR).alias("median_sleep_hours"),
            F.median("strain").alias("median_prior_strain"),
        )
    )


def run_sleep_need_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sleep_need_report(Tables(spark, tables_dir))


def run_recovery_target_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery_target_profile(Tables(spark, tables_dir))
