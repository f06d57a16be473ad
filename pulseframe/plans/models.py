"""Model fits for recovery score, workout strain and heart-rate variability.

For each label the complete rows of the training table are split 80/20 by a
key hash (``pulseframe.operators.split``) and three regressors are fitted on
the train side with Spark ML:

* ``decision_tree``: a depth-limited regression tree;
* ``boosted_trees``: squared-loss boosting from the mean label with learning
  rate 0.1 and early stopping on a 10% hold-out of train
  (``pulseframe.operators.boosting``). Rounds are added one at a time until
  ``patience`` consecutive rounds fail to beat the best earlier hold-out loss
  by 1e-4, or the cap is reached;
* ``ridge``: squared loss plus ``alpha`` times the sum of squared
  coefficients, intercept unpenalised, features unscaled. Spark scales the L2
  term by the label's standard deviation, so ``regParam = alpha * sd(y) / n``.

Models are pooled over all users in the input. Features enter in ascending
name order through a ``VectorAssembler`` that is saved with the model, so a
stored model carries its own feature list. Only fit statistics and model
parameters reach the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import run_dir
from pulseframe.operators.boosting import BoostedTrees, boost, stopping_round
from pulseframe.operators.split import hash_fraction_below, train_test_label
from pulseframe.plans.training import (
    LABELS,
    MODEL_FEATURES,
    SPLIT_KEYS,
    SPLIT_SEED,
    complete_rows,
    shared_features,
    stored_once,
    training_table,
)
from pulseframe.sources.tables import tables_state


@dataclass(frozen=True)
class ModelSettings:
    tree_depth: int
    boost_cap: int
    boost_depth: int
    boost_min_leaf: int
    patience: int
    learning_rate: float = 0.1
    tolerance: float = 1e-4
    holdout_share: float = 0.1
    ridge_alpha: float = 1.0


SETTINGS: dict[str, ModelSettings] = {
    "recovery_score": ModelSettings(tree_depth=4, boost_cap=100, boost_depth=10, boost_min_leaf=5, patience=10),
    "workout_strain": ModelSettings(tree_depth=2, boost_cap=500, boost_depth=2, boost_min_leaf=3, patience=3),
    "hrv_milli": ModelSettings(tree_depth=2, boost_cap=500, boost_depth=2, boost_min_leaf=3, patience=10),
}

MODEL_NAMES = ("decision_tree", "boosted_trees", "ridge")


@dataclass
class LabelFit:
    label: str
    features: tuple[str, ...]
    rows: DataFrame  # complete rows with a "split" column
    models: dict[str, PipelineModel | AssembledBoost]
    rounds: int
    cap: int
    holdout_mse: float
    predictions: dict[str, DataFrame] = field(default_factory=dict)


def labelled_rows(
    training: DataFrame, label: str, seed: int = SPLIT_SEED, workout_days_only: bool = False
) -> DataFrame:
    """Complete rows of ``label`` with its features and split side.

    ``workout_days_only`` keeps only rows whose previous day had a recorded
    workout (the optional filter for the workout strain model); by default
    rest days stay in with their filled label.
    """
    features = MODEL_FEATURES[label]
    if workout_days_only:
        training = training.where(F.col("na_workout") == 0)
    return complete_rows(training, label).select(
        *SPLIT_KEYS,
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in features],
        train_test_label(SPLIT_KEYS, seed).alias("split"),
    )


def _assembler(features: tuple[str, ...]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def _ridge_reg_param(train: DataFrame, alpha: float) -> float:
    stats = train.agg(F.stddev_pop("label").alias("sd"), F.count(F.lit(1)).alias("n")).first()
    if not stats or not stats["n"]:
        raise ValueError("no training rows")
    return alpha * float(stats["sd"] or 0.0) / float(stats["n"])


@dataclass
class AssembledBoost:
    """Boosted trees behind the feature assembler, used like a fitted pipeline."""

    assembler: VectorAssembler
    boosted: BoostedTrees

    def transform(self, df: DataFrame) -> DataFrame:
        return self.boosted.transform(self.assembler.transform(df)).drop("features")


def _fit_boosted(
    fit_rows: DataFrame, holdout: DataFrame, features: tuple[str, ...], s: ModelSettings
) -> tuple[AssembledBoost, int, float]:
    assembler = _assembler(features)
    result = boost(
        assembler.transform(fit_rows),
        assembler.transform(holdout),
        max_rounds=s.boost_cap,
        max_depth=s.boost_depth,
        min_rows_per_leaf=s.boost_min_leaf,
        patience=s.patience,
        learning_rate=s.learning_rate,
        tolerance=s.tolerance,
    )
    return AssembledBoost(assembler, result.model), result.rounds, result.holdout_mse


def _fit_ridge(train: DataFrame, features: tuple[str, ...], s: ModelSettings) -> PipelineModel:
    return Pipeline(
        stages=[
            _assembler(features),
            LinearRegression(
                featuresCol="features",
                labelCol="label",
                regParam=_ridge_reg_param(train, s.ridge_alpha),
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                solver="normal",
            ),
        ]
    ).fit(train)


def fit_label(
    training: DataFrame,
    label: str,
    settings: ModelSettings | None = None,
    models: tuple[str, ...] = MODEL_NAMES,
    workout_days_only: bool = False,
) -> LabelFit:
    """Split, fit the chosen regressors and predict every row of the label's data."""
    s = settings or SETTINGS[label]
    features = MODEL_FEATURES[label]
    rows = labelled_rows(training, label, workout_days_only=workout_days_only).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    fitted_models: dict[str, PipelineModel | AssembledBoost] = {}
    rounds, holdout_mse = 0, float("nan")
    if "decision_tree" in models:
        fitted_models["decision_tree"] = Pipeline(
            stages=[
                _assembler(features),
                DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=s.tree_depth),
            ]
        ).fit(train)
    if "boosted_trees" in models:
        in_holdout = hash_fraction_below(SPLIT_KEYS, SPLIT_SEED, s.holdout_share, salt="holdout")
        fitted_models["boosted_trees"], rounds, holdout_mse = _fit_boosted(
            train.where(~in_holdout), train.where(in_holdout), features, s
        )
    if "ridge" in models:
        fitted_models["ridge"] = _fit_ridge(train, features, s)
    fit = LabelFit(label, features, rows, fitted_models, rounds, s.boost_cap, holdout_mse)
    for name, model in fitted_models.items():
        fit.predictions[name] = model.transform(rows).select(*SPLIT_KEYS, "split", "label", "prediction")
    return fit


_FITS: dict[tuple, LabelFit] = {}


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's training table, stored once per application for the label fits."""
    return stored_once(
        spark, tables_dir, "training-table", lambda: training_table(shared_features(spark, tables_dir))
    )


def fitted(
    spark: SparkSession, tables_dir: str, label: str, models: tuple[str, ...] = MODEL_NAMES
) -> LabelFit:
    """Fit once per session, input folder and label; later calls reuse the fit.

    A request for some of the models is served by an earlier fit of all three.
    """
    base = (spark.sparkContext.applicationId, tables_dir, tables_state(spark, tables_dir), label)
    for key in ((*base, MODEL_NAMES), (*base, tuple(models))):
        if key in _FITS and all(m in _FITS[key].models for m in models):
            return _FITS[key]
    fit = fit_label(training_rows(spark, tables_dir), label, models=tuple(models))
    _FITS[(*base, tuple(models))] = fit
    return fit


def model_metrics(fit: LabelFit) -> DataFrame:
    frames = []
    for name in MODEL_NAMES:
        p = fit.predictions[name]
        frames.append(
            p.groupBy("split").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
            ).select(F.lit(fit.label).alias("label"), F.lit(name).alias("model"), "split", "rows", "rmse")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def prediction_summary(fit: LabelFit) -> DataFrame:
    frames = []
    for name in MODEL_NAMES:
        test = fit.predictions[name].where(F.col("split") == "test")
        frames.append(
            test.agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("prediction").alias("min_pred"),
                F.max("prediction").alias("max_pred"),
                F.avg("prediction").alias("mean_pred"),
            ).select(F.lit(fit.label).alias("label"), F.lit(name).alias("model"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _importances(model: PipelineModel) -> list[float]:
    return list(model.stages[-1].featureImportances.toArray())


def tree_split_features(spark: SparkSession, fit: LabelFit) -> DataFrame:
    """Features with a split in the label's decision tree (non-zero importance)."""
    importances = _importances(fit.models["decision_tree"])
    used = [(fit.label, name) for name, imp in zip(fit.features, importances) if imp > 0]
    return spark.createDataFrame(used, "label string, feature string")


def feature_importance(spark: SparkSession, fit: LabelFit) -> DataFrame:
    """Boosted-model importances above 0.01, scaled to the largest, ranked."""
    raw = fit.models["boosted_trees"].boosted.feature_importances
    top = max(raw) if raw else 0.0
    kept = [(name, imp) for name, imp in zip(fit.features, raw) if imp > 0.01 and top > 0]
    scaled = sorted(((name, int(math.floor(imp / top * 100))) for name, imp in kept), key=lambda t: (-t[1], t[0]))
    rows = [(fit.label, name, imp, rank) for rank, (name, imp) in enumerate(scaled, start=1)]
    return spark.createDataFrame(rows, "label string, feature string, importance int, rank int")


def stopping_summary(spark: SparkSession, fit: LabelFit) -> DataFrame:
    return spark.createDataFrame(
        [(fit.label, fit.rounds, fit.cap, fit.holdout_mse)], "label string, rounds int, cap int, holdout_mse double"
    )


def ridge_model_dir(root: str, label: str) -> str:
    return f"{root}/ridge_{label}"


def save_ridge_models(spark: SparkSession, fits: dict[str, LabelFit], root: str | None = None) -> dict[str, str]:
    paths, root = {}, root or run_dir(spark, "models")
    for label, fit in fits.items():
        path = ridge_model_dir(root, label)
        fit.models["ridge"].write().overwrite().save(path)
        paths[label] = path
    return paths


def ridge_expression(model: PipelineModel) -> tuple[Column, tuple[str, ...]]:
    """``intercept + sum(coefficient * feature)`` as a column; null when any feature is null."""
    assembler: VectorAssembler = model.stages[0]
    lr: LinearRegressionModel = model.stages[-1]
    names = tuple(assembler.getInputCols())
    expr = F.lit(float(lr.intercept))
    for name, coef in zip(names, lr.coefficients.toArray()):
        expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
    return expr, names


def export_ridge_models(spark: SparkSession, fits: dict[str, LabelFit], training: DataFrame, root: str | None = None):
    """Store each ridge model, reload it and compare its predictions with the fitted model.

    All rows whose features are complete are scored, also those without the label.
    """
    paths = save_ridge_models(spark, fits, root)
    frames = []
    for label, fit in fits.items():
        reloaded = PipelineModel.load(paths[label])
        rows = training.select(*[F.col(c).cast("double") for c in fit.features]).dropna()
        fresh = fit.models["ridge"].transform(rows).withColumnRenamed("prediction", "p_mem").drop("features")
        both = reloaded.transform(fresh).withColumnRenamed("prediction", "p_disk")
        frames.append(
            both.agg(
                F.count(F.lit(1)).alias("rows_scored"),
                F.coalesce(F.max(F.abs(F.col("p_mem") - F.col("p_disk"))), F.lit(0.0)).alias("max_abs_diff"),
            ).select(
                F.lit(label).alias("label"),
                F.lit(len(reloaded.stages[0].getInputCols())).alias("features"),
                "rows_scored",
                "max_abs_diff",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _models_for(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return model_metrics(fitted(spark, tables_dir, label))


def run_recovery_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models_for(spark, tables_dir, "recovery_score")


def run_workout_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models_for(spark, tables_dir, "workout_strain")


def run_hrv_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models_for(spark, tables_dir, "hrv_milli")


def _per_label(spark: SparkSession, tables_dir: str, build, models: tuple[str, ...] = MODEL_NAMES) -> DataFrame:
    frames = [build(fitted(spark, tables_dir, label, models=models)) for label in LABELS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_tree_split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_label(spark, tables_dir, lambda fit: tree_split_features(spark, fit), ("decision_tree",))


def run_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_label(spark, tables_dir, lambda fit: feature_importance(spark, fit), ("boosted_trees",))


def run_boosted_stopping_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_label(spark, tables_dir, lambda fit: stopping_summary(spark, fit), ("boosted_trees",))


def run_prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_label(spark, tables_dir, prediction_summary)


def run_export_ridge_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    fits = {label: fitted(spark, tables_dir, label, models=("ridge",)) for label in LABELS}
    return export_ridge_models(spark, fits, training_rows(spark, tables_dir))
