"""Run one batch job over a folder of tables and store its result as Parquet.

    python -m pulseframe JOB TABLES_DIR OUTPUT_DIR [--master local[8]] [--output-root DIR]

``--output-root`` sets where jobs that write their own tables (current
versions, quarantines, models, refresh steps) put them. ``python -m pulseframe
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pulseframe.config import OUTPUT_DIR_SETTING, build_session
from pulseframe.plans import (
    backtest,
    coverage,
    daily,
    habits,
    history,
    ingest,
    models,
    records,
    refresh,
    reports,
    sleep,
    training,
    users,
    workouts,
)

JOBS = {
    "daily_facts": daily.run_daily_facts,
    "daily_features": daily.run_daily_features,
    "latest_acute_chronic_ratio": daily.run_latest_acute_chronic_ratio,
    "workout_summary": workouts.run_workout_summary,
    "daily_workout_max": workouts.run_daily_workout_max,
    "latest_record_versions": records.run_latest_record_versions,
    "validate_raw_records": records.run_validate_raw_records,
    "flatten_nested_records": records.run_flatten_nested_records,
    "scan_cycles_range": records.run_scan_cycles_range,
    "scan_sleep_range": records.run_scan_sleep_range,
    "scan_workouts_range": records.run_scan_workouts_range,
    "scan_recovery_range": records.run_scan_recovery_range,
    "user_dimension": users.run_user_dimension,
    "training_table": training.run_training_table,
    "serving_table": training.run_serving_table,
    "model_matrix": training.run_model_matrix,
    "train_test_assignment": training.run_train_test_assignment,
    "workout_days": training.run_workout_days,
    "approx_weekday_medians": training.run_approx_weekday_medians,
    "scan_paged_json": ingest.run_scan_paged_json,
    "quarantine_bad_pages": ingest.run_quarantine_bad_pages,
    "ingest_raw_history": ingest.run_ingest_raw_history,
    "upsert_landed_records": ingest.run_upsert_landed_records,
    "refresh_flat_tables": ingest.run_refresh_flat_tables,
    "land_csv_extracts": ingest.run_land_csv_extracts,
    "load_csv_tables": ingest.run_load_csv_tables,
    "recovery_models": models.run_recovery_models,
    "workout_models": models.run_workout_models,
    "hrv_models": models.run_hrv_models,
    "tree_split_features": models.run_tree_split_features,
    "feature_importance": models.run_feature_importance,
    "walk_forward_recovery": backtest.run_walk_forward_recovery,
    "merge_night_by_night": history.run_merge_night_by_night,
    "log_record_versions": history.run_log_record_versions,
    "boosted_stopping_rounds": models.run_boosted_stopping_rounds,
    "prediction_summary": models.run_prediction_summary,
    "export_ridge_models": models.run_export_ridge_models,
    "score_serving_table": reports.run_score_serving_table,
    "recovery_report": reports.run_recovery_report,
    "workout_report": reports.run_workout_report,
    "recovery_series": reports.run_recovery_series,
    "sleep_need_report": sleep.run_sleep_need_report,
    "recovery_target_profile": sleep.run_recovery_target_profile,
    "behavior_correlations": habits.run_behavior_correlations,
    "sleep_over_expected": habits.run_sleep_over_expected,
    "plan_refetch": coverage.run_plan_refetch,
    "nightly_refresh": refresh.run_nightly_refresh,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulseframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--output-root", default=None, help="folder for tables the jobs write themselves")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    conf = {OUTPUT_DIR_SETTING: args.output_root} if args.output_root else {}
    spark = build_session(args.master, **conf)
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
