"""Workout summaries.

``workout_summary`` keeps one row per user and creation instant, with maxima
over the workouts created at that instant. ``daily_workout_max`` takes the
maxima over a whole UTC day instead. Both are combining aggregations, so a
shared device account with many workouts per day is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT_TZ
from pulseframe.functions.time import fractional_hour, utc_date
from pulseframe.operators.ranking import first_per_group
from pulseframe.sources.tables import Tables

# Score leaf -> analysis name of the ten workout maxima (the third zone keeps
# its historical spelling, zone_thee).
WORKOUT_MAXIMA = (
    ("strain", "workout_strain"),
    ("average_heart_rate", "workout_average_heart_rate"),
    ("max_heart_rate", "workout_max_heart_rate"),
    ("kilojoule", "workout_kilojoule"),
    ("percent_recorded", "percent_recorded"),
    ("zone_duration.zone_one_milli", "zone_one"),
    ("zone_duration.zone_two_milli", "zone_two"),
    ("zone_duration.zone_three_milli", "zone_thee"),
    ("zone_duration.zone_four_milli", "zone_four"),
    ("zone_duration.zone_five_milli", "zone_five"),
)

WORKOUT_VALUE_COLUMNS = tuple(name for _, name in WORKOUT_MAXIMA)

# Fields the summaries read from a workout record.
WORKOUT_LEAVES = ("user_id", "created_at", *(f"score.{leaf}" for leaf, _ in WORKOUT_MAXIMA))


def _maxima():
    return [F.max(F.col(f"score.{leaf}")).alias(name) for leaf, name in WORKOUT_MAXIMA]


def workout_summary(current_workouts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per user and ``created_at`` over current workout versions."""
    return (
        current_workouts.groupBy("user_id", "created_at")
        .agg(*_maxima())
        .select(
            "user_id",
            "created_at",
            utc_date(F.col("created_at")).alias("workout_date"),
            F.date_add(utc_date(F.col("created_at")), 1).alias("tomorrow"),
            *WORKOUT_VALUE_COLUMNS,
            fractional_hour(F.col("created_at"), tz).alias("workout_start_time"),
        )
    )


def daily_workout_max(current_workouts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per user and UTC day: the day's maxima over all its workouts."""
    return (
        current_workouts.withColumn("workout_date", utc_date(F.col("created_at")))
        .groupBy("user_id", "workout_date")
        .agg(
            F.count(F.lit(1)).alias("workouts"),
            *_maxima(),
            F.max(fractional_hour(F.col("created_at"), tz)).alias("workout_start_time"),
        )
    )


def first_workout_per_day(summary: DataFrame) -> DataFrame:
    """The earliest-created summary row of each user's UTC day."""
    return first_per_group(summary, ["user_id", "workout_date"], ["created_at"])


def run_workout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workout_summary(Tables(spark, tables_dir).current("workouts", WORKOUT_LEAVES))


def run_daily_workout_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_workout_max(Tables(spark, tables_dir).current("workouts", WORKOUT_LEAVES))
