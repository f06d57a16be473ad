"""Stretches of time without a stored cycle, so that only these need to be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.sources.tables import Tables

DAY_SECONDS = 86_400
#: Days of one user's cycles that are put in order together; longer histories are joined up part by part.
PART_DAYS = 64


def _day(instant) -> F.Column:
    return F.floor(F.unix_seconds(instant) / DAY_SECONDS)


def _covered_until(cycles: DataFrame) -> DataFrame:
    """Per user and start, the latest ``end`` of the cycles from there; null if they cover nothing.

    ``first_start`` and ``last_start`` are the user's bounds, ``part`` orders the parts of a history.
    """
    starts = (
        cycles.groupBy("user_id", "start")
        .agg(F.max("end").alias("end"), F.bool_or(F.col("end").isNull()).alias("open"))
        .withColumn("part", F.floor(_day(F.col("start")) / PART_DAYS))
    )
    user = Window.partitionBy("user_id")
    parts = (
        starts.groupBy("user_id", "part")
        .agg(F.min("start").alias("from"), F.max("start").alias("to"))
        .select(
            "user_id",
            "part",
            F.lead("from").over(user.orderBy("part")).alias("next_part"),
            F.min("from").over(user).alias("first_start"),
            F.max("to").over(user).alias("last_start"),
        )
    )
    within = Window.partitionBy("user_id", "part").orderBy("start")
    following = F.coalesce(F.lead("start").over(within), "next_part")
    end = F.greatest("end", F.when(F.col("open"), following))
    return starts.join(parts, ["user_id", "part"]).select(
        "user_id", "part", "start", F.when(end > F.col("start"), end).alias("end"), "first_start", "last_start"
    )


def uncovered_stretches(cycles: DataFrame) -> DataFrame:
    """``(user_id, gap_start, gap_end)`` between each user's first and last start that no cycle covers.

    A cycle covers the time from its start up to its end, or up to the next later start if it has no
    end. How far earlier cycles reach is worked out within parts of a history and then over the parts,
    so that a long history needs no single task.
    """
    covered = _covered_until(cycles)
    before = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reach = (
        covered.groupBy("user_id", "part")
        .agg(F.max("end").alias("end"))
        .select("user_id", "part", F.max("end").over(before).alias("reached"))
    )
    earlier = (
        Window.partitionBy("user_id", "part").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        covered.join(reach, ["user_id", "part"])
        .withColumn("gap_start", F.greatest(F.max("end").over(earlier), "reached", "first_start"))
        .filter((F.col("start") > F.col("gap_start")) & (F.col("end").isNotNull() | (F.col("start") == F.col("last_start"))))
        .select("user_id", "gap_start", F.col("start").alias("gap_end"))
    )


def _counted(gaps: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """``(user_id, gap_start, <name>)``: events ``(user_id, at)`` from the start of a gap up to its end."""
    days = F.explode(F.sequence(_day(F.col("gap_start")), _day(F.col("gap_end"))))
    per_instant = events.groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("events"))
    return (
        gaps.withColumn("day", days)
        .join(per_instant.withColumn("day", _day(F.col("at"))), ["user_id", "day"])
        .filter("at >= gap_start AND at < gap_end")
        .groupBy("user_id", "gap_start")
        .agg(F.sum("events").alias(name))
    )


def refetch_plan(tables: Tables) -> DataFrame:
    """Every stretch that no cycle covers, with the recoveries created and workouts started in it.

    A count above zero shows that the device was worn, so records are missing and not only unworn days.
    """
    gaps = uncovered_stretches(tables.current("cycles", ["user_id", "start", "end"]))
    recoveries = tables.current("recoveries", ["user_id", "created_at"]).select("user_id", F.col("created_at").alias("at"))
    workouts = tables.current("workouts", ["user_id", "start"]).select("user_id", F.col("start").alias("at"))
    return (
        gaps.join(_counted(gaps, recoveries, "recoveries"), ["user_id", "gap_start"], "left")
        .join(_counted(gaps, workouts, "workouts"), ["user_id", "gap_start"], "left")
        .select("user_id", "gap_start", "gap_end", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("recoveries", "workouts")])
    )


def run_plan_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refetch_plan(Tables(spark, tables_dir))
