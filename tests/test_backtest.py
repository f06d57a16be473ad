"""Fits from sums of products against direct fits on the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from pulseframe.operators.moments import moments, ridge, rmse
from pulseframe.plans.backtest import walk_forward
from pulseframe.plans.training import MODEL_FEATURES, complete_rows, load_features, training_table
from pulseframe.sources.tables import Tables


def direct_fit(features, label, alpha=1.0):
    """Intercept and coefficients by least squares on rows extended by one per coefficient."""
    means = features.mean(axis=0)
    padded = np.vstack([features - means, np.sqrt(alpha) * np.eye(features.shape[1])])
    scale = np.linalg.norm(padded, axis=0)
    target = np.append(label - label.mean(), np.zeros(features.shape[1]))
    weights = np.linalg.lstsq(padded / scale, target, rcond=None)[0] / scale
    return label.mean() - means @ weights, weights


def test_sums_give_the_direct_fit_and_its_error(spark):
    rng = np.random.default_rng(1)
    # A small, a huge and a constant column: each needs its own scale.
    features = np.column_stack([rng.standard_normal(500), 3e7 + 1e6 * rng.standard_normal(500), np.full(500, 7.1)])
    label = features @ [2.0, 3e-6, 1.0] + rng.standard_normal(500)
    rows = [(int(n % 3), *map(float, x), float(y)) for n, (x, y) in enumerate(zip(features, label))]
    frame = spark.createDataFrame(rows, "part long, a double, b double, c double, y double").repartition(4)
    found = moments(frame, F.col("part"), ["a", "b", "c", "y"])
    together = found.sums[0] + found.sums[1]
    train = np.arange(500) % 3 < 2
    base, weights = direct_fit(features[train], label[train])
    left = label[~train] - base - features[~train] @ weights
    assert rmse(found.sums[2], found.scale, ridge(together, found.scale)) == pytest.approx(np.sqrt((left**2).mean()), rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_walk_forward_matches_a_fit_per_month(spark, scale):
    training = training_table(load_features(Tables(spark, data_dir(scale)))).cache()
    names = MODEL_FEATURES["recovery_score"]
    rows = complete_rows(training, "recovery_score").select(
        F.trunc("recovery_date", "month").alias("month"), *[F.col(c).cast("double") for c in (*names, "recovery_score")]
    ).toPandas()
    got = {r["month"]: r for r in walk_forward(training).collect()}
    expected = 0
    for month in sorted(set(rows["month"])):
        train, test = rows[rows["month"] < month], rows[rows["month"] == month]
        if len(train) < 420:
            assert month not in got
            continue
        expected += 1
        base, weights = direct_fit(train[list(names)].to_numpy(), train["recovery_score"].to_numpy())
        left = test["recovery_score"] - base - test[list(names)].to_numpy() @ weights
        row = got[month]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["rmse"] == pytest.approx(np.sqrt((left**2).mean()), rel=1e-6)
        assert row["mean_rmse"] == pytest.approx(np.sqrt(((test["recovery_score"] - train["recovery_score"].mean()) ** 2).mean()))
    assert len(got) == expected > 0
    assert walk_forward(training.limit(0)).count() == 0
