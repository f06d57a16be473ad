"""Training and serving tables, model inputs and the train/test split.

``training_table`` flags and fills the daily feature table the way models are
trained: the 19 workout and ratio columns take the user's minimum, other
numeric yesterday (``y_``) and weekly (``w_``) columns the median of the
user's same weekday. ``serving_table`` fills the same columns with the
weekday minimum and weekday median, the way rows are scored. Filled columns
become doubles. Missing flags are set before filling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pulseframe.config import stored_copy
from pulseframe.functions.columns import recovery_band
from pulseframe.operators.impute import fill_with_group_stat, missing_flags
from pulseframe.operators.split import train_test_label
from pulseframe.plans.daily import current_inputs, daily_features
from pulseframe.sources.tables import Tables, path_exists, tables_state

# Columns filled with a minimum rather than a median.
MIN_FILL_COLUMNS = (
    "acute_chronic_strain",
    "workout_strain",
    "workout_average_heart_rate",
    "workout_max_heart_rate",
    "workout_kilojoule",
    "zone_one",
    "zone_two",
    "zone_thee",
    "zone_four",
    "zone_five",
    "y_workout_strain",
    "y_workout_average_heart_rate",
    "y_workout_max_heart_rate",
    "y_workout_kilojoule",
    "y_zone_one",
    "y_zone_two",
    "y_zone_thee",
    "y_zone_four",
    "y_zone_five",
)

# Model input groups.
SAME_DAY_SLEEP = (
    "sleep_start_time",
    "light_sleep_time",
    "slow_wave_sleep_time",
    "rem_sleep_time",
    "sleep_cycle_count",
    "disturbance_count",
    "respiratory_rate",
)
YESTERDAY_SLEEP = (
    "y_total_sleep_time",
    "y_light_sleep_time",
    "y_slow_wave_sleep_time",
    "y_rem_sleep_time",
    "y_sleep_cycle_count",
    "y_disturbance_count",
    "y_respiratory_rate",
    "y_sleep_performance_perc",
    "y_sleep_consistency_perc",
    "y_sleep_efficiency_perc",
)
YESTERDAY_STRAIN = ("y_kilojoule", "y_strain", "y_avg_heart_rate", "y_max_heart_rate")
YESTERDAY_WORKOUT = (
    "y_workout_start_time",
    "y_workout_max_heart_rate",
    "y_workout_kilojoule",
    "y_zone_one",
    "y_zone_two",
    "y_zone_thee",
    "y_zone_four",
    "y_zone_five",
)
WEEKLY = (
    "acute_chronic_strain",
    "w_strain",
    "w_sleep_start_time_sd",
    "w_slow_wave_sleep_time",
    "w_light_sleep_time",
    "w_rem_sleep_time",
    "w_recovery_score",
    "w_hrv_milli",
    "w_resting_heart_rate",
)
ALL_GROUPS = (*SAME_DAY_SLEEP, *YESTERDAY_SLEEP, *YESTERDAY_STRAIN, *YESTERDAY_WORKOUT, *WEEKLY)

# Label -> its features, in ascending name order (the order of the feature vector).
MODEL_FEATURES: dict[str, tuple[str, ...]] = {
    "recovery_score": tuple(sorted({*ALL_GROUPS, "week_of_year", "day_of_week", "na_acr", "na_workout"})),
    "workout_strain": tuple(sorted({*ALL_GROUPS, "recovery_score", "hrv_milli", "day_of_week"})),
    "hrv_milli": tuple(
        sorted(
            {
                *(c for c in ALL_GROUPS if c not in SAME_DAY_SLEEP),
                "sleep_start_time",
                "week_of_year",
                "day_of_week",
                "na_acr",
                "na_workout",
            }
        )
    ),
}

LABELS = tuple(MODEL_FEATURES)
SPLIT_SEED = 2
SPLIT_KEYS = ("user_id", "recovery_date")


def median_fill_columns(df: DataFrame) -> list[str]:
    """Numeric ``y_`` and ``w_`` columns not filled with a minimum."""
    return [
        f.name
        for f in df.schema.fields
        if f.name.startswith(("y_", "w_"))
        and isinstance(f.dataType, NumericType)
        and f.name not in MIN_FILL_COLUMNS
    ]


def _flags(features: DataFrame) -> DataFrame:
    return missing_flags(features, {"na_acr": "acute_chronic_strain", "na_workout": "y_workout_strain"})


def training_table(features: DataFrame) -> DataFrame:
    """Flags, fills (user minimum, user weekday median) and the recovery band."""
    flagged = _flags(features)
    filled = fill_with_group_stat(
        flagged,
        MIN_FILL_COLUMNS,
        median_fill_columns(flagged),
        min_partition=["user_id"],
        median_partition=["user_id", "day_of_week"],
    )
    return filled.withColumn("recovery_score_bin", recovery_band(F.col("recovery_score")))


def serving_table(features: DataFrame) -> DataFrame:
    """Flags and fills with the user's weekday minimum and weekday median."""
    flagged = _flags(features)
    return fill_with_group_stat(
        flagged,
        MIN_FILL_COLUMNS,
        median_fill_columns(flagged),
        min_partition=["user_id", "day_of_week"],
        median_partition=["user_id", "day_of_week"],
    )


def _complete(label: str):
    cond = F.col(label).isNotNull()
    for c in MODEL_FEATURES[label]:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label and every feature of ``label``'s model are non-null."""
    return df.where(_complete(label))


def model_matrix(training: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Per label, one row per complete training row: label value and ordered feature array.

    One pass over the training table: each row becomes one struct per label,
    kept where the label and all its features are present.
    """
    per_label = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.col(label).cast("double").alias("y"),
                F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES[label]]).alias("features"),
                _complete(label).alias("_complete"),
            )
            for label in labels
        ]
    )
    return (
        training.select("user_id", "recovery_date", F.inline(per_label))
        .where(F.col("_complete"))
        .drop("_complete")
    )


def train_test_assignment(training: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return training.select(*SPLIT_KEYS, train_test_label(SPLIT_KEYS, seed).alias("split"))


def workout_days(training: DataFrame) -> DataFrame:
    """Training rows where yesterday had a recorded workout (before filling)."""
    return training.where(F.col("na_workout") == 0).select(
        "user_id", "recovery_date", "day_of_week", "workout_strain", "y_workout_strain"
    )


def approx_weekday_medians(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-user weekday median of every numeric ``y_``/``w_`` feature.

    The wide table is unpivoted to (column, value) pairs and aggregated with
    ``percentile_approx``, whose sketches merge across map tasks, so neither a
    user nor a weekday is gathered whole into one task.
    """
    columns = [
        f.name
        for f in features.schema.fields
        if f.name.startswith(("y_", "w_")) and isinstance(f.dataType, NumericType) and f.name != "y_tomorrow"
    ]
    long = features.select(
        "user_id",
        "day_of_week",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ),
    )
    return long.groupBy("user_id", "day_of_week", "column_name").agg(
        F.count("value").alias("non_null"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_value"),
    )


def load_features(tables: Tables) -> DataFrame:
    c = current_inputs(tables)
    return daily_features(c["recoveries"], c["sleeps"], c["cycles"], c["workouts"])


_STORED: dict[tuple, DataFrame] = {}


def stored_once(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()``, stored once per application for the jobs that read it.

    A new application computes it afresh, and so does a change of the folder's files or the loss of the stored copy.
    """
    key = (spark.sparkContext.applicationId, tables_dir, tables_state(spark, tables_dir), name)
    if key not in _STORED or not all(path_exists(spark, file) for file in _STORED[key].inputFiles()):
        _STORED[key] = stored_copy(build(), name)
    return _STORED[key]


def shared_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's daily feature table, as training, serving, scoring and report jobs of one application share it."""
    return stored_once(spark, tables_dir, "daily-features", lambda: load_features(Tables(spark, tables_dir)))


def run_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_table(shared_features(spark, tables_dir))


def run_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_table(shared_features(spark, tables_dir))


def run_model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_matrix(run_training_table(spark, tables_dir))


def run_train_test_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_test_assignment(run_training_table(spark, tables_dir))


def run_workout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workout_days(run_training_table(spark, tables_dir))


def run_approx_weekday_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_weekday_medians(shared_features(spark, tables_dir))
