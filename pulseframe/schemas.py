"""Declared schemas of the wearable record types, landed pages and user tables.

Every record type is read with an explicit ``StructType`` so that no job
depends on type inference, and so that a page or file missing a leaf still
yields the full set of columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _longs(*names: str) -> StructType:
    return _struct(*[(n, LongType()) for n in names])


CYCLE_SCORE = _struct(
    ("strain", DoubleType()),
    ("kilojoule", DoubleType()),
    ("average_heart_rate", LongType()),
    ("max_heart_rate", LongType()),
)

RECOVERY_SCORE = _struct(
    ("user_calibrating", BooleanType()),
    ("recovery_score", DoubleType()),
    ("resting_heart_rate", DoubleType()),
    ("hrv_rmssd_milli", DoubleType()),
    ("spo2_percentage", DoubleType()),
    ("skin_temp_celsius", DoubleType()),
)

SLEEP_STAGE_SUMMARY = _longs(
    "total_in_bed_time_milli",
    "total_awake_time_milli",
    "total_no_data_time_milli",
    "total_light_sleep_time_milli",
    "total_slow_wave_sleep_time_milli",
    "total_rem_sleep_time_milli",
    "sleep_cycle_count",
    "disturbance_count",
)

SLEEP_NEEDED = _longs(
    "baseline_milli",
    "need_from_sleep_debt_milli",
    "need_from_recent_strain_milli",
    "need_from_recent_nap_milli",
)

SLEEP_SCORE = _struct(
    ("stage_summary", SLEEP_STAGE_SUMMARY),
    ("sleep_needed", SLEEP_NEEDED),
    ("respiratory_rate", DoubleType()),
    ("sleep_performance_percentage", DoubleType()),
    ("sleep_consistency_percentage", DoubleType()),
    ("sleep_efficiency_percentage", DoubleType()),
)

ZONE_DURATION = _longs(
    "zone_zero_milli",
    "zone_one_milli",
    "zone_two_milli",
    "zone_three_milli",
    "zone_four_milli",
    "zone_five_milli",
)

WORKOUT_SCORE = _struct(
    ("strain", DoubleType()),
    ("average_heart_rate", LongType()),
    ("max_heart_rate", LongType()),
    ("kilojoule", DoubleType()),
    ("percent_recorded", DoubleType()),
    ("distance_meter", DoubleType()),
    ("altitude_gain_meter", DoubleType()),
    ("altitude_change_meter", DoubleType()),
    ("zone_duration", ZONE_DURATION),
)

_INTERVAL_HEAD = (
    ("id", LongType()),
    ("user_id", LongType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("start", TimestampType()),
    ("end", TimestampType()),
    ("timezone_offset", StringType()),
)

CYCLE = _struct(*_INTERVAL_HEAD, ("score_state", StringType()), ("score", CYCLE_SCORE))

RECOVERY = _struct(
    ("cycle_id", LongType()),
    ("sleep_id", LongType()),
    ("user_id", LongType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("score_state", StringType()),
    ("score", RECOVERY_SCORE),
)

SLEEP = _struct(
    *_INTERVAL_HEAD,
    ("nap", BooleanType()),
    ("score_state", StringType()),
    ("score", SLEEP_SCORE),
)

WORKOUT = _struct(
    *_INTERVAL_HEAD,
    ("sport_id", LongType()),
    ("score_state", StringType()),
    ("score", WORKOUT_SCORE),
)

PROFILE = _struct(
    ("user_id", LongType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
)

BODY_MEASUREMENT = _struct(
    ("user_id", LongType()),
    ("height_meter", DoubleType()),
    ("weight_kilogram", DoubleType()),
    ("max_heart_rate", LongType()),
)

API_PAGE = _struct(
    ("page_id", LongType()),
    ("user_id", LongType()),
    ("endpoint", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

# Record datasets: stored table name -> (record schema, key column, API endpoint).
DATASETS: dict[str, tuple[StructType, str, str]] = {
    "cycles": (CYCLE, "id", "cycle"),
    "recoveries": (RECOVERY, "cycle_id", "recovery"),
    "sleeps": (SLEEP, "id", "activity/sleep"),
    "workouts": (WORKOUT, "id", "activity/workout"),
}

DATASET_NAMES = tuple(DATASETS)

ENDPOINT_TO_DATASET = {endpoint: name for name, (_, _, endpoint) in DATASETS.items()}


def record_schema(dataset: str) -> StructType:
    return DATASETS[dataset][0]


def record_key(dataset: str) -> str:
    return DATASETS[dataset][1]


def page_schema(dataset: str) -> StructType:
    """Shape of a landed API response body for one record type."""
    return StructType(
        [
            StructField("records", ArrayType(record_schema(dataset), True), True),
            StructField("next_token", StringType(), True),
        ]
    )
