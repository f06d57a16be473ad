"""Walk-forward test of the recovery model: each month is predicted from all months before it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.moments import moments, ridge, rmse
from pulseframe.plans.models import training_rows
from pulseframe.plans.training import MODEL_FEATURES, complete_rows

ROWS_PER_FEATURE = 10


def walk_forward(training: DataFrame, label: str = "recovery_score", alpha: float = 1.0) -> DataFrame:
    """Error of the ridge model on each calendar month, fitted on all earlier rows of all users.

    One row per month with rows to test and at least ten training rows per feature. ``mean_rmse`` is the
    error of predicting the training rows' mean label. The table is read once: months keep sums of
    products, sums of the months before give the fit, and those of the month itself its error.
    """
    features = MODEL_FEATURES[label]
    months = moments(complete_rows(training, label), F.trunc("recovery_date", "month"), [*features, label])
    before = np.zeros((len(features) + 2, len(features) + 2))
    found = []
    for month, sums in sorted(months.sums.items()):
        if before[0, 0] >= ROWS_PER_FEATURE * len(features):
            mean = np.zeros(len(features) + 1)
            mean[0] = before[0, -1] / before[0, 0]
            errors = [rmse(sums, months.scale, weights) for weights in (ridge(before, months.scale, alpha), mean)]
            found.append((month, int(before[0, 0]), int(sums[0, 0]), *errors))
        before = before + sums
    return training.sparkSession.createDataFrame(
        found, "month date, train_rows bigint, test_rows bigint, rmse double, mean_rmse double"
    )


def run_walk_forward_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return walk_forward(training_rows(spark, tables_dir))
