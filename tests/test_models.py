"""Model fits: ridge against the closed form, split bookkeeping, stored-model scoring."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from pulseframe.plans.models import (
    MODEL_NAMES,
    SETTINGS,
    ModelSettings,
    _fit_ridge,
    export_ridge_models,
    feature_importance,
    fit_label,
    model_metrics,
    prediction_summary,
    ridge_expression,
)
from pulseframe.plans.training import MODEL_FEATURES, complete_rows, load_features, training_table
from pulseframe.sources.tables import Tables

FAST = {
    label: ModelSettings(
        tree_depth=s.tree_depth, boost_cap=8, boost_depth=2, boost_min_leaf=s.boost_min_leaf, patience=2
    )
    for label, s in SETTINGS.items()
}


@pytest.fixture(scope="module")
def training(spark):
    return training_table(load_features(Tables(spark, data_dir("sf0.001")))).cache()


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * np.array([1.0, 50.0, 2000.0])
    y = x @ np.array([2.0, 0.1, 0.001]) + rng.normal(size=300) + 4.0
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, label double")
    model = _fit_ridge(df, ("a", "b", "c"), SETTINGS["recovery_score"])
    xc, yc = x - x.mean(0), y - y.mean()
    coef = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    intercept = y.mean() - x.mean(0) @ coef
    expected = x @ coef + intercept
    got = np.array([r["prediction"] for r in model.transform(df).collect()])
    assert np.allclose(got, expected, rtol=1e-8, atol=1e-8)


def test_fit_bookkeeping(spark, training):
    fit = fit_label(training, "workout_strain", FAST["workout_strain"])
    metrics = {(r["model"], r["split"]): r for r in model_metrics(fit).collect()}
    eligible = complete_rows(training, "workout_strain").count()
    for name in MODEL_NAMES:
        assert metrics[(name, "train")]["rows"] + metrics[(name, "test")]["rows"] == eligible
    assert 1 <= fit.rounds <= fit.cap and fit.holdout_mse >= 0
    summary = prediction_summary(fit).collect()
    assert all(r["min_pred"] <= r["mean_pred"] <= r["max_pred"] for r in summary)
    ranks = feature_importance(spark, fit).orderBy("rank").collect()
    assert ranks and ranks[0]["importance"] == 100
    assert all(r["feature"] in MODEL_FEATURES["workout_strain"] for r in ranks)


def test_reloaded_ridge_predicts_the_same_and_expression_agrees(spark, training, scratch_dir):
    fits = {label: fit_label(training, label, FAST[label], models=("ridge",)) for label in MODEL_FEATURES}
    out = {r["label"]: r for r in export_ridge_models(spark, fits, training, scratch_dir).collect()}
    assert {k: v["features"] for k, v in out.items()} == {"recovery_score": 42, "workout_strain": 41, "hrv_milli": 36}
    assert all(v["max_abs_diff"] == 0.0 for v in out.values())
    model = fits["recovery_score"].models["ridge"]
    expr, names = ridge_expression(model)
    rows = complete_rows(training, "recovery_score")
    both = model.transform(rows.select(*names)).select(
        "prediction", expr.alias("by_expression")
    )
    worst = both.select(F.max(F.abs(F.col("prediction") - F.col("by_expression")) / F.abs(F.col("prediction")))).first()[0]
    assert worst < 1e-9


def test_models_meet_their_acceptance_rules(spark):
    from pulseframe.plans.models import fitted

    tables = data_dir("sf0.01")
    for label in MODEL_FEATURES:
        fit = fitted(spark, tables, label)
        train = fit.rows.where("split = 'train'")
        test = fit.rows.where("split = 'test'")
        n, n_test = fit.rows.count(), test.count()
        if n > 1000:
            assert abs(n_test / n - 0.2) <= 0.02
        mean = train.agg(F.avg("label")).first()[0]
        baseline = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
        for r in model_metrics(fit).where("split = 'test'").collect():
            assert r["rmse"] < baseline, (label, r["model"], r["rmse"], baseline)
        assert 1 <= fit.rounds <= fit.cap and (fit.rounds == fit.cap or fit.rounds > SETTINGS[label].patience)
        depth_limit = 15 if label == "recovery_score" else 3
        tree_features = [f for f, imp in zip(fit.features, fit.models["decision_tree"].stages[-1].featureImportances.toArray()) if imp > 0]
        assert 1 <= len(tree_features) <= depth_limit
