"""Nightly refresh: land pages, merge records, rebuild features, fit or reuse models, score, publish.

Every step writes its result under ``<root>/<run_id>/<step>`` and, once that
succeeded, a marker table under ``<root>/<run_id>/_done/<step>`` (Spark marks
a completed write with ``_SUCCESS``). Running again with the same ``run_id``
skips the steps that already completed and resumes at the first one that did
not, so a failed night is finished by simply rerunning it.

Each night merges its pages into the tables that the night before left, so records
stay after their pages are gone.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import output_dir
from pulseframe.plans.ingest import quarantine_bad_pages, upsert_landed_records
from pulseframe.plans.models import fit_label, save_ridge_models
from pulseframe.plans.reports import (
    SCORED_LABELS,
    recovery_report,
    recovery_series,
    score_with_models,
    workout_report,
)
from pulseframe.plans.training import load_features, serving_table, training_table
from pulseframe.sources.tables import Tables, path_exists, table_path, tables_state

STEPS = (
    "quarantine",
    "merge",
    "features",
    "models",
    "scores",
    "recovery_report",
    "workout_report",
    "recovery_series",
)


def nightly_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_id: str,
    root: str | None = None,
    reuse_models: str | None = None,
    merged_before: str | None = None,
) -> DataFrame:
    """Run or resume one night's refresh; returns each step's status and output folder.

    ``reuse_models`` names a folder of stored ridge models to score with
    instead of refitting. ``merged_before`` is the folder of tables that an earlier night left: the
    landed pages and the tables now in ``tables_dir`` are merged into it.
    """
    base = f"{root or output_dir(spark, 'refresh')}/{run_id}"
    pages = Tables(spark, tables_dir).api_pages
    stored_tables = Tables(spark, merged_before or tables_dir)
    status: list[tuple[str, str, str]] = []

    def marker(step: str) -> str:
        return f"{base}/_done/{step}"

    def run(step: str, build) -> None:
        path = f"{base}/{step}"
        if path_exists(spark, f"{marker(step)}/_SUCCESS"):
            status.append((step, "skipped", path))
            return
        build(path)
        spark.createDataFrame([(run_id, step)], "run_id string, step string").write.mode("overwrite").parquet(
            marker(step)
        )
        status.append((step, "done", path))

    run("quarantine", lambda p: quarantine_bad_pages(pages, p))

    # Rows that were stored or corrected since the merge that this one builds on count as well.
    reloaded = Tables(spark, tables_dir) if merged_before else None
    run("merge", lambda p: upsert_landed_records(stored_tables, pages, p, reloaded))
    run(
        "features",
        lambda p: load_features(Tables(spark, f"{base}/merge")).write.mode("overwrite").parquet(p),
    )
    features = spark.read.parquet(f"{base}/features")

    def models(p: str) -> None:
        if reuse_models:
            for label in SCORED_LABELS:
                PipelineModel.load(f"{reuse_models}/ridge_{label}").write().overwrite().save(f"{p}/ridge_{label}")
        else:
            training = training_table(features)
            fits = {label: fit_label(training, label, models=("ridge",)) for label in SCORED_LABELS}
            save_ridge_models(spark, fits, p)

    run("models", models)
    stored = {label: PipelineModel.load(f"{base}/models/ridge_{label}") for label in SCORED_LABELS}
    run("scores", lambda p: score_with_models(serving_table(features), stored).write.mode("overwrite").parquet(p))
    scored = spark.read.parquet(f"{base}/scores")
    run("recovery_report", lambda p: recovery_report(scored).write.mode("overwrite").parquet(p))
    run("workout_report", lambda p: workout_report(scored).write.mode("overwrite").parquet(p))
    run("recovery_series", lambda p: recovery_series(scored).write.mode("overwrite").parquet(p))
    return spark.createDataFrame(status, "step string, status string, path string").withColumn(
        "run_id", F.lit(run_id)
    )


def finished_merges(spark: SparkSession, root: str) -> list[str]:
    """Runs under ``root`` whose merge is complete, in the order in which they finished it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_done/merge/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [
        file.getPath().getParent().getParent().getParent().getName()
        for file in sorted(found, key=lambda file: file.getModificationTime())
    ]


def run_nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh from the pages now in the folder, on top of its latest finished merge.

    The run is named for the date and the state of the input, so a rerun resumes a stopped night and
    new pages start a new one.
    """
    root = output_dir(spark, "refresh", f"{crc32(tables_dir.encode()):08x}")
    pages = spark.read.parquet(table_path(tables_dir, "api_pages"))
    landed = pages.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(page_id, endpoint, fetched_at, body))")).first()
    state = crc32(repr((tables_state(spark, tables_dir), *landed)).encode())
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d}-{state:08x}"
    earlier = [name for name in finished_merges(spark, root) if name != run_id]
    merged_before = f"{root}/{earlier[-1]}/merge" if earlier else None
    return nightly_refresh(spark, tables_dir, run_id, root, merged_before=merged_before)
