"""Workout summary maintained from a stream of workout rows.

Rows arrive in any order, corrected versions late. Per workout id, a stateful
aggregation keeps the current version and the summary groups (user and creation
instant) that any version named in checkpointed state. ``foreachBatch`` gets the
workouts a batch touched and adds to two append-only tables:

* ``members``: the current version of each workout, by its group;
* ``summary``: one row per group, computed anew for the groups a batch touched
  (a group left empty is removed).

The state holds one version per workout id and is spread by id; each batch
reads only the members of the groups it touched. A batch that stopped between the
two tables finds its members stored and goes on with the summary. The live summary rows equal
``workout_summary`` over the current versions of all rows seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.config import DEFAULT_TZ
from pulseframe.functions.time import fractional_hour, utc_date
from pulseframe.plans.workouts import WORKOUT_MAXIMA, WORKOUT_VALUE_COLUMNS
from pulseframe.schemas import WORKOUT
from pulseframe.sources.changes import ChangeLog, batch_name

GROUP = ("user_id", "created_us")


def _versions(workouts: DataFrame) -> DataFrame:
    return workouts.select(
        "id",
        "user_id",
        F.unix_micros("created_at").alias("created_us"),
        F.unix_micros("updated_at").alias("updated_us"),
        *[F.col(f"score.{leaf}").alias(name) for leaf, name in WORKOUT_MAXIMA],
    )


def version_changes(workouts: DataFrame) -> DataFrame:
    """Current version of each workout id, and in ``left`` the groups that only its other versions name."""
    versions = _versions(workouts)
    fields = [c for c in versions.columns if c not in ("id", "updated_us")]
    current = versions.groupBy("id").agg(
        F.max(F.struct("updated_us", *fields)).alias("v"), F.collect_set(F.struct(*GROUP)).alias("groups")
    )
    own = F.array(F.struct(*[F.col(f"v.{c}").alias(c) for c in GROUP]))
    return current.select("id", "v.*", F.array_except("groups", own).alias("left"))


def _logs(spark: SparkSession, table_dir: str, buckets: int) -> tuple[ChangeLog, ChangeLog]:
    members = ChangeLog(spark, f"{table_dir}/members", [*GROUP, "id"], near=GROUP, buckets=buckets)
    return members, ChangeLog(spark, f"{table_dir}/summary", GROUP, buckets=buckets)


def _apply_changes(batch: DataFrame, batch_id: int, table_dir: str, buckets: int) -> None:
    members, summaries = _logs(batch.sparkSession, table_dir, buckets)
    # State is spread over many small partitions; what follows reads the batch several times.
    batch = batch.coalesce(batch.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        changed = batch.select(*GROUP, "id", "updated_us", *WORKOUT_VALUE_COLUMNS)
        left = batch.select("id", F.inline("left"))
        members.append(batch_name(batch_id), changed, removals=left)
        groups = changed.select(*GROUP).unionByName(left.select(*GROUP)).distinct()
        current = members.current(among=groups)
        summary = current.groupBy(*GROUP).agg(*[F.max(c).alias(c) for c in WORKOUT_VALUE_COLUMNS])
        summaries.append(batch_name(batch_id), summary, removals=groups)
    finally:
        batch.unpersist()


def start_workout_summary_stream(
    spark: SparkSession,
    workouts_dir: str,
    table_dir: str,
    checkpoint: str,
    buckets: int = 64,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(WORKOUT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    changes = version_changes(reader.parquet(workouts_dir))
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: _apply_changes(batch, batch_id, table_dir, buckets))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_workout_summary(spark: SparkSession, table_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The live summary rows in the layout of the batch workout summary."""
    rows = ChangeLog(spark, f"{table_dir}/summary", GROUP).current().withColumn("created_at", F.timestamp_micros("created_us"))
    return rows.select(
        "user_id",
        "created_at",
        utc_date(F.col("created_at")).alias("workout_date"),
        F.date_add(utc_date(F.col("created_at")), 1).alias("tomorrow"),
        *WORKOUT_VALUE_COLUMNS,
        fractional_hour(F.col("created_at"), tz).alias("workout_start_time"),
    )
