"""Gaps in stored cycles, correlations of habits and expected sleep against brute-force versions."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from helpers import assert_same_rows, data_dir, duckdb_frame
from pyspark.sql import functions as F

from pulseframe.plans import coverage, habits
from pulseframe.plans.training import ALL_GROUPS, load_features
from pulseframe.sources.tables import Tables

PLAN_REFETCH_SQL = (Path(coverage.__file__).parent / "plan_refetch.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("part_days", [2, 64])
def test_refetch_plan_matches_sql(spark, monkeypatch, scale, part_days):
    monkeypatch.setattr(coverage, "PART_DAYS", part_days)
    want = duckdb_frame(PLAN_REFETCH_SQL, data_dir(scale))
    assert len(want)
    assert_same_rows(coverage.refetch_plan(Tables(spark, data_dir(scale))), want)


def test_stretches_of_made_up_cycles(spark):
    def hour(n):
        return None if n is None else dt.datetime(2022, 1, 1) + dt.timedelta(hours=n)

    cycles = {
        1: [(0, 10), (10, 20), (15, 40), (16, 17), (50, None), (70, 60), (80, 90)],
        # The first and the last cycle cover nothing, nor does the one in the gap.
        2: [(0, 0), (5, 8), (300, 299), (2000, 2010), (3000, 3000)],
        3: [(7, None)],
        4: [(0, 900), (100, 200), (800, 950), (960, None), (960, 961), (2000, None)],
    }
    rows = [(user, hour(a), hour(b)) for user, spans in cycles.items() for a, b in spans]
    got = coverage.uncovered_stretches(spark.createDataFrame(rows, "user_id long, start timestamp, end timestamp"))
    want = {(1, 40, 50), (1, 70, 80), (2, 0, 5), (2, 8, 2000), (2, 2010, 3000), (4, 950, 960)}
    assert {tuple(r) for r in got.collect()} == {(user, hour(a), hour(b)) for user, a, b in want}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def features(spark, request):
    return load_features(Tables(spark, data_dir(request.param))).cache()


def test_correlations_match_numpy(features):
    names = [*dict.fromkeys((*ALL_GROUPS, *habits.OUTCOMES))]
    rows = features.select("user_id", *[F.col(c).cast("double").alias(c) for c in names]).toPandas()
    got = {(r["user_id"], r["outcome"], r["feature"]): (r["days"], r["correlation"]) for r in habits.behavior_correlations(features).collect()}
    assert len(got) == rows["user_id"].nunique() * 3 * 38
    for user, own in rows.groupby("user_id"):
        for outcome in habits.OUTCOMES:
            for feature in ALL_GROUPS:
                pair = np.column_stack([own[feature], own[outcome]])
                pair = pair[~np.isnan(pair).any(axis=1)]
                days, correlation = got[user, outcome, feature]
                assert days == len(pair)
                if len(pair) < 2 or (np.ptp(pair, axis=0) <= 1e-9 * np.abs(pair).max(axis=0)).any():
                    assert correlation is None
                else:
                    assert correlation == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=2e-6)


def test_expected_sleep_matches_a_direct_fit(features):
    names = [*habits.SLEEP_FEATURES[:-1], "recovery_score", habits.SLEEP_LABEL]
    rows = features.select("user_id", "recovery_date", *[F.col(c).cast("double").alias(c) for c in names]).toPandas()
    rows["recovery_date"] = pd.to_datetime(rows["recovery_date"])
    before = rows[["user_id", "recovery_date", "recovery_score"]].rename(columns={"recovery_score": "y_recovery_score"})
    before["recovery_date"] += pd.Timedelta(days=1)
    rows = rows.merge(before, how="left", on=["user_id", "recovery_date"])
    inputs, label = rows[list(habits.SLEEP_FEATURES)].to_numpy(), rows[habits.SLEEP_LABEL].to_numpy()
    used = ~np.isnan(inputs).any(axis=1) & ~np.isnan(label)
    centre, mean = inputs[used].mean(axis=0), label[used].mean()
    x = inputs[used] - centre
    weights = np.linalg.solve(x.T @ x + np.eye(4), x.T @ (label[used] - mean))
    rows["pred_sleep_performance_perc"] = mean + (inputs - centre) @ weights
    rows["sleep_over_expected"] = label - rows["pred_sleep_performance_perc"]
    assert used.sum() > 4
    assert_same_rows(habits.sleep_over_expected(features), rows, rel=1e-7)


def test_no_days_give_no_rows(features):
    nothing = features.limit(0)
    assert habits.behavior_correlations(nothing).count() == 0
    assert habits.sleep_over_expected(nothing).count() == 0
