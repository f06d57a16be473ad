"""Streaming jobs over arrival files the tests lay out, stopped and restarted from a checkpoint."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from helpers import data_dir, spark_rows
from pulseframe.plans.workouts import run_workout_summary
from pulseframe.sources.tables import Tables
from pulseframe.streaming.workouts import start_workout_summary_stream, streamed_workout_summary

STREAMING = Path(__file__).resolve().parent.parent / "pulseframe" / "streaming"


def _halves(df, order):
    """Two arrival slices: rows before and after the median of ``order``."""
    cut = df.select(F.percentile_approx(F.unix_micros(order), 0.5)).first()[0]
    early = df.where(F.unix_micros(order) <= cut)
    late = df.where(F.unix_micros(order) > cut)
    return early, late


def _same(a, b):
    assert sorted(map(str, spark_rows(a))) == sorted(map(str, spark_rows(b)))


def test_workout_summary_stream_survives_restart(spark, scratch_dir):
    tables = data_dir("sf0.001")
    early, late = _halves(Tables(spark, tables).workouts, "updated_at")
    arrivals, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    early.write.mode("append").parquet(arrivals)
    start_workout_summary_stream(spark, arrivals, out, ckpt, buckets=8, files_per_batch=2).awaitTermination()
    late.write.mode("append").parquet(arrivals)
    start_workout_summary_stream(spark, arrivals, out, ckpt, buckets=8, files_per_batch=2).awaitTermination()
    _same(streamed_workout_summary(spark, out), run_workout_summary(spark, tables))


def _stop_last_batch_halfway(table, checkpoint):
    """Leave the last batch as a crash would: its rows not marked complete, and the stream about to repeat it."""
    batch = max(Path(table, "batches").iterdir(), key=lambda folder: folder.name)
    next(batch.glob("*/_SUCCESS")).unlink()
    for commit in Path(checkpoint, "commits").iterdir():
        if commit.name.strip(".").removesuffix(".crc") == str(int(batch.name)):
            commit.unlink()


def test_moved_workouts_leave_their_group_without_python_workers(spark):
    from pulseframe.plans.workouts import WORKOUT_MAXIMA
    from pulseframe.streaming.workouts import version_changes

    fields = [leaf for leaf, _ in WORKOUT_MAXIMA]
    score = "named_struct('zone_duration', named_struct({}), {})".format(
        ", ".join(f"'{f.split('.')[1]}', 1L" for f in fields if "." in f),
        ", ".join(f"'{f}', 1.0D" for f in fields if "." not in f),
    )
    # Workout 1 was corrected to another instant; its older version arrives last.
    rows = spark.sql(
        "SELECT *, timestamp_micros(c) created_at, timestamp_micros(u) updated_at, "
        + score.replace("zone_duration", next(f.split(".")[0] for f in fields if "." in f))
        + " score FROM VALUES (1L, 5L, 20L, 9L), (1L, 5L, 10L, 8L), (2L, 5L, 10L, 8L) AS t(id, user_id, c, u)"
    )
    changes = version_changes(rows)
    got = {r["id"]: (r["created_us"], [tuple(g) for g in r["left"]]) for r in changes.collect()}
    assert got == {1: (20, [(5, 10)]), 2: (10, [])}
    assert "Pandas" not in changes._jdf.queryExecution().optimizedPlan().toString()
