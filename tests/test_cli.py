"""The command-line entry point runs a job over a folder of tables and stores the result."""

from __future__ import annotations

from helpers import data_dir
from pulseframe.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(JOBS) and "daily_features" in printed


def test_runs_a_job_and_stores_parquet(spark, scratch_dir):
    out = f"{scratch_dir}/ratio"
    assert main(["latest_acute_chronic_ratio", data_dir("sf0.001"), out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["user_id", "recovery_date", "acute_chronic_strain"]
    assert stored.count() == JOBS["latest_acute_chronic_ratio"](spark, data_dir("sf0.001")).count()
