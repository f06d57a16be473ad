"""Landed pages as a stream: the newest version of every record per dataset.

Pages arrive as Parquet files in a folder, read with the declared page schema.
Bad pages are set aside in their own table. A stateful aggregation keeps, per
dataset and record key, the version with the greatest ``updated_at`` (on a
tie the smallest ``page_id``); in update mode each micro-batch emits only the
keys that changed, and ``foreachBatch`` appends them to an append-only table
(``pulseframe.sources.changes``). The state and the source offsets live in the
query's checkpoint, so a restart resumes where it stopped; a batch that was
stored before the stop is not stored again. A table belongs to one checkpoint.
A page landed twice yields the same maxima, so repeated pages need no
separate state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.schemas import API_PAGE
from pulseframe.sources.changes import ChangeLog, batch_name
from pulseframe.sources.pages import dataset_of, landed_keys, with_page_reason

KEYS = ("dataset", "record_id")


def current_versions_stream(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newest version per dataset and key, bad pages) of a stream of landed pages."""
    checked = with_page_reason(pages)
    good = checked.where(F.col("reason").isNull())
    bad = checked.where(F.col("reason").isNotNull()).select("page_id", "user_id", "endpoint", "fetched_at", "reason")
    records = landed_keys(good).withColumn("dataset", dataset_of(F.col("endpoint")))
    newest = records.groupBy(*KEYS).agg(
        F.max(F.struct("updated_at", (-F.col("page_id")).alias("neg_page_id"), "user_id", "score_state")).alias("v")
    )
    current = newest.select(
        *KEYS,
        F.col("v.user_id").alias("user_id"),
        F.col("v.updated_at").alias("updated_at"),
        F.col("v.score_state").alias("score_state"),
        (-F.col("v.neg_page_id")).alias("page_id"),
    )
    return current, bad


def start_landed_pages_stream(
    spark: SparkSession,
    pages_dir: str,
    table_dir: str,
    checkpoint: str,
    buckets: int = 64,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the merge and the bad-page queries; returns both handles."""
    reader = spark.readStream.schema(API_PAGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(pages_dir)
    current, bad = current_versions_stream(pages)

    log = ChangeLog(spark, f"{table_dir}/current", KEYS, buckets=buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_name(batch_id), batch)

    merge_writer = current.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", f"{checkpoint}/current"
    )
    bad_writer = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{table_dir}/bad_pages")
        .option("checkpointLocation", f"{checkpoint}/bad_pages")
    )
    if available_now:
        merge_writer = merge_writer.trigger(availableNow=True)
        bad_writer = bad_writer.trigger(availableNow=True)
    return [merge_writer.start(), bad_writer.start()]


def landed_current_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return ChangeLog(spark, f"{table_dir}/current", KEYS).current().select(
        "dataset", "record_id", "user_id", "updated_at", "score_state", "page_id"
    )
