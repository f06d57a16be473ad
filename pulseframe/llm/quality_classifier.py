"""Ordinal quality classifier: one hashed-text score cut by ordered thresholds.

Rated documents carry a grade from 0 (worst) upwards. A cumulative-link model gives
``P(grade >= k) = sigmoid(score - threshold[k])`` with one set of word weights for all
grades, so it needs few ratings per grade. The expected grade ranks documents, and the
probability of the top grades selects them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.tables import table_path

BUCKETS = 1 << 18
#: Most rated documents that a fit reads; rows are chosen by a hash of their id.
MAX_RATED = 10_000
#: A document is accepted when it reaches the top grade at least this probably.
MIN_PROBABILITY = 0.5
GRADES = 3
_LETTERS, _NOT_LETTERS = re.compile(r"\w+"), re.compile(r"\W+")


@lru_cache(maxsize=1 << 18)
def _features(word: str) -> tuple[int, ...]:
    """Buckets of a word: its letters, and the symbols around them if it has any."""
    if word.isalpha():
        return (crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS,)
    letters = _NOT_LETTERS.sub("", word)
    shape = "\0" + _LETTERS.sub("w", word)[:8]
    return tuple(crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in (letters, shape))


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text and their weights, whose squares add up to one."""
    totals: dict[int, int] = {}
    for word, count in Counter((text or "").lower().split()).items():
        for bucket in _features(word):
            totals[bucket] = totals.get(bucket, 0) + count
    weights = 1 + np.log(np.fromiter(totals.values(), np.float64, len(totals)))
    return np.fromiter(totals, np.int64, len(totals)), weights / np.sqrt(max((weights**2).sum(), 1.0))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability of reaching each grade from 1 up."""
        buckets, values = text_features(text)
        return _sigmoid(self.weights[buckets] @ values - self.thresholds)


def fit_ordinal(
    texts: list[str | None], grades: np.ndarray, n_grades: int = GRADES, epochs: int = 200, l2: float = 1e-5
) -> OrdinalModel:
    """Fit by full-batch adaptive gradient steps on the likelihood of the observed grades."""
    rows = [text_features(text) for text in texts]
    row = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    bucket = np.concatenate([b for b, _ in rows]) if rows else np.empty(0, np.int64)
    value = np.concatenate([v for _, v in rows]) if rows else np.empty(0)
    grades = np.asarray(grades, np.int64)
    reached = grades[:, None] >= np.arange(1, n_grades)
    share = np.clip(reached.mean(axis=0) if len(grades) else np.full(n_grades - 1, 0.5), 1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(-np.log(share / (1 - share)))
    weights = np.zeros(BUCKETS)
    # Each grade counts alike, so rare bad documents shape the weights as much as the many good ones.
    sizes = np.bincount(grades, minlength=n_grades)
    balance = (len(grades) / np.maximum(sizes, 1) / max(1, (sizes > 0).sum()))[grades] ** 0.5
    seen, seen_t = np.full(BUCKETS, 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(epochs if len(grades) else 0):
        score = np.bincount(row, weights[bucket] * value, minlength=len(rows))
        p = np.column_stack([np.ones(len(rows)), _sigmoid(score[:, None] - thresholds), np.zeros(len(rows))])
        slope = p * (1 - p)
        at = np.arange(len(rows))
        mass = np.maximum(p[at, grades] - p[at, grades + 1], 1e-9)
        pull = balance * (slope[at, grades] - slope[at, grades + 1]) / mass
        step = np.bincount(bucket, pull[row] * value, minlength=BUCKETS) / len(rows) - l2 * weights
        seen += step**2
        weights += 2.0 * step / np.sqrt(seen)
        grad_t = np.zeros(n_grades - 1)
        for k in range(1, n_grades):
            grad_t[k - 1] = (
                balance * slope[:, k] * ((grades == k - 1).astype(float) - (grades == k)) / mass
            ).sum() / len(rows)
        seen_t += grad_t**2
        thresholds = np.maximum.accumulate(thresholds + 0.2 * grad_t / np.sqrt(seen_t))
    return OrdinalModel(weights, thresholds)


def rated_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_RATED) -> DataFrame:
    """``(text, grade)`` of at most ``limit`` rated documents: 0 toxic, 1 poor, 2 good.

    A document rated several times has its worst grade; ratings with a null in them are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(grade).alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("text", "grade")


def score(docs: DataFrame, model: OrdinalModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_acceptable`` (any grade above 0) and ``p_good`` (the top grade).

    ``accepted`` tells whether ``p_good`` reaches ``min_probability``. Texts without words are
    scored by the thresholds alone. Columns of ``docs`` with one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("expected_grade", "p_acceptable", "p_good", "accepted")
    kept = docs.drop(*added)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            p = np.array([shared.value.at_least(t.as_py()) for t in texts]).reshape(len(texts), -1)
            columns = [p.sum(axis=1), p[:, 0], p[:, -1], p[:, -1] >= min_probability]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(
        compute, f"{schema}, expected_grade double, p_acceptable double, p_good double, accepted boolean"
    )


def keep_accepted(docs: DataFrame, model: OrdinalModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Rows of ``docs`` whose text the model accepts, with their columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.at_least(text)[-1] >= min_probability for text in texts])

    return docs.filter(accepted("text"))


def fit_on_ratings(docs: DataFrame, labels: DataFrame, limit: int = MAX_RATED) -> OrdinalModel:
    rows = rated_documents(docs, labels, limit).toPandas()
    return fit_ordinal(rows["text"].tolist(), rows["grade"].to_numpy())


def run_document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and selection of every document by a model fitted to the stored ratings."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score(documents, fit_on_ratings(documents, labels))
    return scored.select("doc_id", "expected_grade", "p_acceptable", "p_good", F.col("accepted").alias("kept"))
