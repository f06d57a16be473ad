"""How habits go with recovery, sleep and strain: correlations per user, and sleep against what was to be expected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.moments import Moments, moments, ridge
from pulseframe.plans.training import ALL_GROUPS, shared_features

OUTCOMES = ("recovery_score", "sleep_performance_perc", "workout_strain")
#: Values this close, relative to the largest, count as equal.
EQUAL_WITHIN = 1e-9
SLEEP_LABEL = "sleep_performance_perc"
SLEEP_FEATURES = ("sleep_start_time", "w_sleep_start_time_sd", "y_strain", "y_recovery_score")


def _number(column: str) -> Column:
    """A column as double, with NaN as null."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def _constant(value: Column) -> Column:
    low, high = F.min(value), F.max(value)
    return high - low <= EQUAL_WITHIN * F.greatest(F.abs(low), F.abs(high))


def behavior_correlations(
    features: DataFrame, outcomes: Sequence[str] = OUTCOMES, habits: Sequence[str] = ALL_GROUPS
) -> DataFrame:
    """Pearson's correlation of every outcome with every habit, per user, over the days that have both.

    One row for each user, outcome and habit. The correlation is null for fewer than two days or where
    either side does not vary. Tasks add up their own rows first, so only sums are shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), _number(name).alias("habit")) for name in habits])
    rows = features.select("user_id", *[_number(o).alias(f"of_{o}") for o in outcomes], F.inline(pairs))
    found = []
    for outcome in outcomes:
        both = F.col(f"of_{outcome}").isNotNull() & F.col("habit").isNotNull()
        habit, result = F.when(both, F.col("habit")), F.when(both, F.col(f"of_{outcome}"))
        varied = (F.count(habit) > 1) & ~_constant(habit) & ~_constant(result)
        bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(habit, result)))
        found.append(
            F.struct(
                F.lit(outcome).alias("outcome"),
                F.count(habit).alias("days"),
                F.when(varied, F.round(bounded, 6)).alias("correlation"),
            )
        )
    per_feature = rows.groupBy("user_id", "feature").agg(F.array(*found).alias("found"))
    return per_feature.select("user_id", "feature", F.inline("found")).select(
        "user_id", "outcome", "feature", "days", "correlation"
    )


def _prediction(fit: Moments, alpha: float) -> Column:
    """The ridge model of the last column on the others, as an expression over columns of these names."""
    weights = ridge(sum(fit.sums.values()), fit.scale, alpha)
    predicted = F.lit(float(weights[0]))
    for name, weight, shift, scale in zip(fit.columns, weights[1:], fit.shift, fit.scale):
        predicted = predicted + float(weight) * (F.col(name) - float(shift)) / float(scale)
    return float(fit.shift[-1]) + float(fit.scale[-1]) * predicted


def sleep_over_expected(features: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Sleep performance of every day, what one ridge model for all users expects, and the difference.

    The model knows bedtime, how much bedtimes varied, and strain and recovery of the day before. It is
    fitted on all complete rows; days that lack a feature get no prediction.
    """
    days = features.select(
        "user_id",
        "recovery_date",
        _number("recovery_score").alias("recovery"),
        *[_number(name).alias(name) for name in (*SLEEP_FEATURES[:-1], SLEEP_LABEL)],
    )
    day_before = days.select(
        "user_id", F.date_add("recovery_date", 1).alias("recovery_date"), F.col("recovery").alias(SLEEP_FEATURES[-1])
    )
    rows = days.drop("recovery").join(day_before, ["user_id", "recovery_date"], "left")
    fit = moments(rows.dropna(subset=[*SLEEP_FEATURES, SLEEP_LABEL]), F.lit(0), [*SLEEP_FEATURES, SLEEP_LABEL])
    predicted = _prediction(fit, alpha) if fit.sums else F.lit(None).cast("double")
    return rows.select("user_id", "recovery_date", SLEEP_LABEL, predicted.alias(f"pred_{SLEEP_LABEL}")).withColumn(
        "sleep_over_expected", F.col(SLEEP_LABEL) - F.col(f"pred_{SLEEP_LABEL}")
    )


def run_behavior_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_correlations(shared_features(spark, tables_dir))


def run_sleep_over_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sleep_over_expected(shared_features(spark, tables_dir))
