"""Runs that follow each other: own folders, nights that build on each other, and changed tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from helpers import assert_same_rows, data_dir, duckdb_frame
from pyspark.sql import functions as F

import pulseframe.plans
from pulseframe.plans.models import export_ridge_models, fit_label
from pulseframe.plans.records import latest_record_versions
from pulseframe.plans.refresh import nightly_refresh
from pulseframe.plans.sleep import recovery_target_profile, sleep_need_report
from pulseframe.plans.training import MODEL_FEATURES, load_features, shared_features, training_table
from pulseframe.schemas import DATASET_NAMES, record_key
from pulseframe.sources.tables import Tables, table_path

SQL = Path(pulseframe.plans.__path__[0])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("report", [sleep_need_report, recovery_target_profile])
def test_sleep_reports_match_sql(spark, report, scale):
    folder = data_dir(scale)
    expected = duckdb_frame((SQL / f"{report.__name__}.sql").read_text(), folder)
    assert_same_rows(report(Tables(spark, folder)), expected)


def test_results_of_two_folders_stay_readable(spark):
    first = latest_record_versions(Tables(spark, data_dir("sf0.001")))
    count = first.count()
    second = latest_record_versions(Tables(spark, data_dir("sf0.01")))
    assert second.count() > count == first.count()


def test_second_night_keeps_records_whose_pages_are_gone(spark, scratch_dir):
    source = Tables(spark, data_dir("sf0.001"))
    # All pages land on the first night and none on the second.
    for night, chosen in (("one", F.lit(True)), ("two", F.lit(False))):
        for name in DATASET_NAMES:
            source.read(name).write.parquet(table_path(f"{scratch_dir}/{night}", name))
        source.api_pages.filter(chosen).write.parquet(table_path(f"{scratch_dir}/{night}", "api_pages"))
    nightly_refresh(spark, f"{scratch_dir}/one", "one", f"{scratch_dir}/runs")
    nightly_refresh(
        spark, f"{scratch_dir}/two", "two", f"{scratch_dir}/runs",
        reuse_models=f"{scratch_dir}/runs/one/models", merged_before=f"{scratch_dir}/runs/one/merge",
    )

    def keys(tables):
        ids = [tables.read(name).select(F.lit(name).alias("dataset"), F.col(record_key(name)).alias("key")) for name in DATASET_NAMES]
        return {tuple(row) for frame in ids for row in frame.distinct().collect()}

    one, two = (keys(Tables(spark, f"{scratch_dir}/runs/{night}/merge")) for night in ("one", "two"))
    assert keys(source) < one == two


def _files(folder):
    return {path: path.read_bytes() for path in sorted(Path(folder).rglob("*")) if path.is_file()}


def test_export_scores_rows_without_a_label(spark, scratch_dir):
    training = training_table(load_features(Tables(spark, data_dir("sf0.001")))).cache()
    label = "recovery_score"
    fit = fit_label(training, label, models=("ridge",))
    unlabelled = training.withColumn(label, F.when(F.col("day_of_week") > 2, F.col(label)))
    row = export_ridge_models(spark, {label: fit}, unlabelled, scratch_dir).first()
    assert row["rows_scored"] == training.dropna(subset=list(MODEL_FEATURES[label])).count()
    assert row["max_abs_diff"] == 0


def test_changed_tables_give_new_features(spark, scratch_dir):
    source = Tables(spark, data_dir("sf0.001"))
    for name in DATASET_NAMES:
        source.read(name).write.parquet(table_path(scratch_dir, name))
    before = shared_features(spark, scratch_dir).count()
    one_user = source.read("recoveries").first()["user_id"]
    source.read("recoveries").filter(F.col("user_id") != one_user).write.mode("overwrite").parquet(
        table_path(scratch_dir, "recoveries")
    )
    assert 0 < shared_features(spark, scratch_dir).count() < before


def test_shared_features_outlast_the_cache(spark):
    tables = data_dir("sf0.001")
    count = shared_features(spark, tables).count()
    spark.catalog.clearCache()
    again = shared_features(spark, tables)
    assert again.count() == count
    assert "Join" not in again._jdf.queryExecution().optimizedPlan().toString()
