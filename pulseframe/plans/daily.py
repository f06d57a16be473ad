"""Daily facts and the daily feature table.

``daily_facts`` lines up each recovery with its own sleep and cycle and with
every main sleep and cycle created on the previous local day. ``daily_features``
adds sleep totals and trailing statistics, keeps the first row of each
recovery date, and attaches that day's and the previous day's first workout.

Every join key and window partition starts with ``user_id``, so the work for
different users never meets. "Yesterday" is the previous calendar day, a
computed equi-join key, not the previous row.

Row order within a user is pinned: recovery ``created_at``, ``cycle_id``,
previous-day sleep id, previous-day cycle id, nulls last. Trailing statistics
run before the first-row-per-date step, so rows multiplied by two previous-day
main sleeps take window slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT_TZ, stored_copy
from pulseframe.functions.time import bedtime_hour, day_of_week, local_date, utc_date, week_of_year
from pulseframe.operators.ranking import newest_rows
from pulseframe.operators.rolling import (
    CHUNK_ROWS,
    acute_chronic_ratio,
    chunked_rows,
    lagged_mean,
    lagged_stddev,
    trailing_mean,
)
from pulseframe.functions.columns import prefix_columns
from pulseframe.plans.workouts import (
    WORKOUT_LEAVES,
    WORKOUT_VALUE_COLUMNS,
    daily_workout_max,
    first_workout_per_day,
    workout_summary,
)
from pulseframe.sources.tables import Tables

# Recovery score leaf -> analysis name.
RECOVERY_FIELDS = (
    ("recovery_score", "recovery_score"),
    ("resting_heart_rate", "resting_heart_rate"),
    ("hrv_rmssd_milli", "hrv_milli"),
    ("spo2_percentage", "spo2_perc"),
    ("skin_temp_celsius", "skin_temp_celsius"),
)

# Sleep score leaf -> analysis name.
SLEEP_FIELDS = (
    ("stage_summary.total_in_bed_time_milli", "in_bed_time"),
    ("stage_summary.total_no_data_time_milli", "no_data_time"),
    ("stage_summary.total_light_sleep_time_milli", "light_sleep_time"),
    ("stage_summary.total_slow_wave_sleep_time_milli", "slow_wave_sleep_time"),
    ("stage_summary.total_rem_sleep_time_milli", "rem_sleep_time"),
    ("stage_summary.sleep_cycle_count", "sleep_cycle_count"),
    ("stage_summary.disturbance_count", "disturbance_count"),
    ("sleep_needed.baseline_milli", "sleep_need"),
    ("sleep_needed.need_from_sleep_debt_milli", "sleep_need_from_debt"),
    ("sleep_needed.need_from_recent_strain_milli", "sleep_need_from_strain"),
    ("respiratory_rate", "respiratory_rate"),
    ("sleep_performance_percentage", "sleep_performance_perc"),
    ("sleep_consistency_percentage", "sleep_consistency_perc"),
    ("sleep_efficiency_percentage", "sleep_efficiency_perc"),
)

# Cycle score leaf -> analysis name.
CYCLE_FIELDS = (
    ("average_heart_rate", "avg_heart_rate"),
    ("max_heart_rate", "max_heart_rate"),
    ("kilojoule", "kilojoule"),
    ("strain", "strain"),
)

SLEEP_NAMES = tuple(name for _, name in SLEEP_FIELDS)
CYCLE_NAMES = tuple(name for _, name in CYCLE_FIELDS)

DAILY_FACT_COLUMNS = (
    "user_id",
    "cycle_id",
    "sleep_id",
    "recovery_date",
    "week_of_year",
    "day_of_week",
    "score_state",
    *(name for _, name in RECOVERY_FIELDS),
    "sleep_score_state",
    "sleep_start",
    "sleep_end",
    "sleep_start_time",
    *SLEEP_NAMES,
    "sleep_score",
    *CYCLE_NAMES,
    "y_score_state",
    *(f"y_{n}" for n in SLEEP_NAMES),
    "y_sleep_score",
    *(f"y_{n}" for n in CYCLE_NAMES),
)

ROLLING_COLUMNS = (
    "acute_chronic_strain",
    "w_strain",
    "w_rtotal_sleep_time",
    "w_sleep_start_time_sd",
    "w_slow_wave_sleep_time",
    "w_light_sleep_time",
    "w_rem_sleep_time",
    "w_recovery_score",
    "w_hrv_milli",
    "w_resting_heart_rate",
)

WORKOUT_COLUMNS = (*WORKOUT_VALUE_COLUMNS, "workout_start_time", "workout_date")
Y_WORKOUT_COLUMNS = (*(f"y_{c}" for c in WORKOUT_VALUE_COLUMNS), "y_workout_start_time", "y_tomorrow")

DAILY_FEATURE_COLUMNS = (
    *DAILY_FACT_COLUMNS,
    "total_sleep_time",
    "y_total_sleep_time",
    *ROLLING_COLUMNS,
    *WORKOUT_COLUMNS,
    *Y_WORKOUT_COLUMNS,
)

# Fields each record table contributes to the daily tables.
RECOVERY_LEAVES = ("user_id", "sleep_id", "created_at", "score_state", *(f"score.{leaf}" for leaf, _ in RECOVERY_FIELDS))
SLEEP_LEAVES = (
    "user_id",
    "created_at",
    "start",
    "end",
    "nap",
    "score_state",
    *(f"score.{leaf}" for leaf, _ in SLEEP_FIELDS),
)
CYCLE_LEAVES = ("user_id", "created_at", *(f"score.{leaf}" for leaf, _ in CYCLE_FIELDS))

# Helper columns that pin the row order until the first-row-per-date step.
_ORDER = ("_r_created_at", "cycle_id", "_y_sleep_id", "_y_cycle_id")
_DAY = "_day"


def _score(leaf: str):
    return F.col(f"score.{leaf}")


def _recovery_side(current_recoveries: DataFrame, tz: str) -> DataFrame:
    created = F.col("created_at")
    local_day = local_date(created, tz)
    return current_recoveries.select(
        "user_id",
        "cycle_id",
        "sleep_id",
        created.alias("_r_created_at"),
        local_day.alias(_DAY),
        utc_date(created).alias("recovery_date"),
        week_of_year(local_day).alias("week_of_year"),
        day_of_week(local_day).alias("day_of_week"),
        "score_state",
        *[_score(leaf).alias(name) for leaf, name in RECOVERY_FIELDS],
    )


def _main_sleeps(current_sleeps: DataFrame) -> DataFrame:
    # A null nap flag is not a main sleep.
    return current_sleeps.where(F.col("nap") == F.lit(False))


def _sleep_side(current_sleeps: DataFrame, tz: str) -> DataFrame:
    return _main_sleeps(current_sleeps).select(
        F.col("user_id").alias("_user_id"),
        F.col("id").alias("_id"),
        F.col("score_state").alias("sleep_score_state"),
        F.col("start").alias("sleep_start"),
        F.col("end").alias("sleep_end"),
        bedtime_hour(F.col("start"), tz).alias("sleep_start_time"),
        *[_score(leaf).alias(name) for leaf, name in SLEEP_FIELDS],
    )


def _cycle_side(current_cycles: DataFrame) -> DataFrame:
    return current_cycles.select(
        F.col("user_id").alias("_user_id"),
        F.col("id").alias("_id"),
        *[_score(leaf).alias(name) for leaf, name in CYCLE_FIELDS],
    )


def _previous_day_key(tz: str):
    # The record's local day plus one is the local day of the recovery it serves.
    return F.date_add(local_date(F.col("created_at"), tz), 1).alias(_DAY)


def _previous_sleep_side(current_sleeps: DataFrame, tz: str) -> DataFrame:
    return _main_sleeps(current_sleeps).select(
        "user_id",
        _previous_day_key(tz),
        F.col("id").alias("_y_sleep_id"),
        F.col("score_state").alias("y_score_state"),
        *[_score(leaf).alias(f"y_{name}") for leaf, name in SLEEP_FIELDS],
    )


def _previous_cycle_side(current_cycles: DataFrame, tz: str) -> DataFrame:
    return current_cycles.select(
        "user_id",
        _previous_day_key(tz),
        F.col("id").alias("_y_cycle_id"),
        *[_score(leaf).alias(f"y_{name}") for leaf, name in CYCLE_FIELDS],
    )


def _facts_with_order(
    current_recoveries: DataFrame,
    current_sleeps: DataFrame,
    current_cycles: DataFrame,
    tz: str,
) -> DataFrame:
    # Current versions already lie by record id, and an id has one of them. Comparing users beside
    # the id, not as a second key, joins them where they lie. The two previous-day joins share the
    # key (user_id, day) and therefore one exchange of the left side.
    def same_record(record_id: str) -> Column:
        return (F.col(record_id) == F.col("_id")) & (F.col("user_id").bitwiseXOR(F.col("_user_id")) == 0)

    joined = (
        _recovery_side(current_recoveries, tz)
        .join(_cycle_side(current_cycles), same_record("cycle_id"), "left")
        .drop("_id", "_user_id")
        .join(_sleep_side(current_sleeps, tz), same_record("sleep_id"), "inner")
        .drop("_id", "_user_id")
        .join(_previous_sleep_side(current_sleeps, tz), ["user_id", _DAY], "inner")
        .join(_previous_cycle_side(current_cycles, tz), ["user_id", _DAY], "left")
    )
    return joined.withColumns(
        {"sleep_score": F.lit(None).cast("string"), "y_sleep_score": F.lit(None).cast("string")}
    )


def daily_facts(
    current_recoveries: DataFrame,
    current_sleeps: DataFrame,
    current_cycles: DataFrame,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """The 54 daily fact columns (plus ``user_id``) from current record versions."""
    facts = _facts_with_order(current_recoveries, current_sleeps, current_cycles, tz)
    return facts.select(*DAILY_FACT_COLUMNS)


def _chunk_order_window():
    return Window.partitionBy("user_id", "_chunk").orderBy(*[F.col(c).asc_nulls_last() for c in _ORDER])


# Rows back the trailing frames reach: the 30-row frame is the row and 29 before it.
_LOOKBACK = 29


def day_workouts(current_workouts: DataFrame, tz: str = DEFAULT_TZ, grain: str = "instant") -> DataFrame:
    """One workout row per user and UTC day, with ``tomorrow``.

    ``grain="instant"`` keeps the earliest-created workout summary of the day
    (one workout, as the feature table has always used); ``grain="day"`` takes
    the day's maxima over all its workouts instead.
    """
    if grain == "instant":
        return first_workout_per_day(workout_summary(current_workouts, tz))
    if grain == "day":
        return daily_workout_max(current_workouts, tz).withColumn("tomorrow", F.date_add("workout_date", 1))
    raise ValueError(f"unknown workout grain {grain!r}; use 'instant' or 'day'")


def _repeat_date(w) -> Column:
    # Rows are in created_at order, so a recovery date's first row is the one
    # whose predecessor has another date.
    return F.lag("recovery_date").over(w).eqNullSafe(F.col("recovery_date"))


def _first_row_per_date(df: DataFrame, chunk_rows: int) -> DataFrame:
    rows = chunked_rows(df, "user_id", list(_ORDER), "_r_created_at", 1, chunk_rows)
    flagged = rows.withColumn("_repeat_date", _repeat_date(_chunk_order_window()))
    return flagged.where(F.col("_own") & ~F.col("_repeat_date")).drop("_repeat_date", "_own", "_chunk")


def daily_features(
    current_recoveries: DataFrame,
    current_sleeps: DataFrame,
    current_cycles: DataFrame,
    current_workouts: DataFrame,
    tz: str = DEFAULT_TZ,
    dedupe_first: bool = False,
    workout_grain: str = "instant",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """The 90-column daily feature table (plus ``user_id``), one row per user and recovery date.

    By default trailing statistics run over all daily-fact rows and the first
    row of each recovery date is kept afterwards; ``dedupe_first=True`` keeps
    the first row per date before the statistics, so each date takes one
    window slot. ``workout_grain`` is passed to ``day_workouts``.

    Each user's timeline is cut into chunks of about ``chunk_rows`` rows that
    carry the 29 rows before them (``operators.rolling.chunked_rows``), so an
    account with a very long or dense timeline spreads over many tasks while
    every frame stays exact; an ordinary user's history is one chunk. The
    joined facts are stored first, as counting and chunking read them again.
    """
    facts = stored_copy(_facts_with_order(current_recoveries, current_sleeps, current_cycles, tz), "daily-facts")
    if dedupe_first:
        facts = _first_row_per_date(facts, chunk_rows)
    rows = chunked_rows(facts, "user_id", list(_ORDER), "_r_created_at", _LOOKBACK, chunk_rows)
    w = _chunk_order_window()
    total = F.col("slow_wave_sleep_time") + F.col("light_sleep_time") + F.col("rem_sleep_time")
    y_total = F.col("y_slow_wave_sleep_time") + F.col("y_light_sleep_time") + F.col("y_rem_sleep_time")
    rolled = rows.select(
        *rows.columns,
        total.alias("total_sleep_time"),
        y_total.alias("y_total_sleep_time"),
        acute_chronic_ratio("y_strain", w).alias("acute_chronic_strain"),
        trailing_mean("y_strain", w, 7, 5).alias("w_strain"),
        # Labelled total sleep, but the trailing mean of yesterday's REM sleep.
        trailing_mean("y_rem_sleep_time", w, 7, 5).alias("w_rtotal_sleep_time"),
        lagged_stddev("sleep_start_time", w, 7, 5).alias("w_sleep_start_time_sd"),
        trailing_mean("y_slow_wave_sleep_time", w, 7, 5).alias("w_slow_wave_sleep_time"),
        trailing_mean("y_light_sleep_time", w, 7, 5).alias("w_light_sleep_time"),
        trailing_mean("y_rem_sleep_time", w, 7, 5).alias("w_rem_sleep_time"),
        lagged_mean("recovery_score", w, 7, 5).alias("w_recovery_score"),
        lagged_mean("hrv_milli", w, 7, 5).alias("w_hrv_milli"),
        lagged_mean("resting_heart_rate", w, 7, 5).alias("w_resting_heart_rate"),
        _repeat_date(w).alias("_repeat_date"),
    )
    keep = F.col("_own") if dedupe_first else F.col("_own") & ~F.col("_repeat_date")
    firsts = rolled.where(keep)

    # Both joins leave out days without a date; doing so here lets them share one summary.
    days = day_workouts(current_workouts, tz, workout_grain).where(
        F.col("user_id").isNotNull() & F.col("workout_date").isNotNull()
    )
    same_day = days.select(
        "user_id",
        F.col("workout_date").alias("recovery_date"),
        *WORKOUT_VALUE_COLUMNS,
        "workout_start_time",
        "workout_date",
    )
    previous_day = prefix_columns(
        days.select("user_id", F.col("tomorrow").alias("recovery_date"), *WORKOUT_VALUE_COLUMNS, "workout_start_time", "tomorrow"),
        "y_",
        keep=("user_id", "recovery_date"),
    )
    return (
        firsts.join(same_day, ["user_id", "recovery_date"], "left")
        .join(previous_day, ["user_id", "recovery_date"], "left")
        .select(*DAILY_FEATURE_COLUMNS)
    )


def write_feature_table(features: DataFrame, path: str, replace: bool = True) -> None:
    """Store the feature table: replace an earlier copy, or refuse when one exists."""
    features.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def latest_acute_chronic_ratio(
    current_recoveries: DataFrame,
    current_cycles: DataFrame,
    days: int = 30,
    tz: str = DEFAULT_TZ,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Each user's acute-to-chronic strain ratio on their latest ``days`` recovery dates.

    Each recovery pairs with every cycle created on its previous local day
    (none keeps the row with a null strain); the ratio is the trailing 7-row
    over 30-row mean of that strain, taken before keeping the first row of each
    recovery date.
    """
    r = current_recoveries.select(
        "user_id",
        "cycle_id",
        F.col("created_at").alias("_r_created_at"),
        local_date(F.col("created_at"), tz).alias(_DAY),
        utc_date(F.col("created_at")).alias("recovery_date"),
    )
    cy = current_cycles.select(
        "user_id",
        _previous_day_key(tz),
        F.col("id").alias("_y_cycle_id"),
        F.col("score.strain").alias("y_strain"),
    )
    order = ["_r_created_at", "cycle_id", "_y_cycle_id"]
    paired = chunked_rows(r.join(cy, ["user_id", _DAY], "left"), "user_id", order, "_r_created_at", _LOOKBACK, chunk_rows)
    w = Window.partitionBy("user_id", "_chunk").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    rows = paired.select(
        "user_id",
        "recovery_date",
        "_own",
        acute_chronic_ratio("y_strain", w).alias("acute_chronic_strain"),
        _repeat_date(w).alias("_repeat_date"),
    )
    firsts = rows.where(F.col("_own") & ~F.col("_repeat_date")).select("user_id", "recovery_date", "acute_chronic_strain")
    return newest_rows(firsts, ["user_id"], "recovery_date", days)


def current_inputs(tables: Tables) -> dict[str, DataFrame]:
    """Current versions of the four record tables, pruned to the fields the daily tables use."""
    return {
        "recoveries": tables.current("recoveries", RECOVERY_LEAVES),
        "sleeps": tables.current("sleeps", SLEEP_LEAVES),
        "cycles": tables.current("cycles", CYCLE_LEAVES),
        "workouts": tables.current("workouts", WORKOUT_LEAVES),
    }


def run_daily_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = current_inputs(Tables(spark, tables_dir))
    return daily_facts(c["recoveries"], c["sleeps"], c["cycles"])


def run_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = current_inputs(Tables(spark, tables_dir))
    return daily_features(c["recoveries"], c["sleeps"], c["cycles"], c["workouts"])


def run_latest_acute_chronic_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latest_acute_chronic_ratio(
        t.current("recoveries", ("user_id", "created_at")),
        t.current("cycles", ("user_id", "created_at", "score.strain")),
    )
