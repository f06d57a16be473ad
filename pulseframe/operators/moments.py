"""Sums of products per group, from which linear fits and their errors follow without reading rows again.

Rows are read once. Each task adds up its own rows, so only sums are shuffled, and sums of several
groups can be added up to fit on all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Per group, the sums of products of (1, columns...), each column shifted and scaled for precision."""

    columns: tuple[str, ...]
    shift: np.ndarray
    scale: np.ndarray
    sums: dict[object, np.ndarray]


def moments(rows: DataFrame, group: Column, columns: Sequence[str]) -> Moments:
    """Sums over complete numeric ``columns`` of ``rows`` for each value of ``group``, of which there are few."""
    values = [F.col(c).cast("double") for c in columns]
    stats = rows.agg(*[f(v) for v in values for f in (F.avg, F.stddev_pop)]).first()
    shift, scale = np.array([s or 0.0 for s in stats]).reshape(-1, 2).T
    # A constant column counts as one without spread, whatever rounding leaves of it.
    scale = np.where(scale > 1e-12 * np.abs(shift), scale, 1.0)
    width = len(columns) + 1
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[object, np.ndarray] = {}
        for batch in batches:
            entries = batch.column("entries").flatten().to_numpy(zero_copy_only=False).reshape(-1, width - 1)
            padded = np.column_stack([np.ones(len(entries)), (entries - shift) / scale])
            coded = batch.column("of").dictionary_encode()
            codes = coded.indices.to_numpy()
            for code, of in enumerate(coded.dictionary.to_pylist()):
                part = padded[codes == code]
                totals[of] = totals.get(of, 0) + (part.T @ part)[upper]
        for of, total in totals.items():
            fields = [pa.array([of] * len(total), batch.schema.field("of").type), pa.array(np.arange(len(total))), pa.array(total)]
            yield pa.RecordBatch.from_arrays(fields, ["of", "place", "value"])

    parts = rows.select(group.alias("of"), F.array(*values).alias("entries"))
    kind = parts.schema["of"].dataType.simpleString()
    added = parts.mapInArrow(add_up, f"of {kind}, place long, value double").groupBy("of", "place").agg(F.sum("value"))
    sums: dict[object, np.ndarray] = {}
    for of, place, value in added.collect():
        matrix = sums.setdefault(of, np.zeros((width, width)))
        matrix[upper[0][place], upper[1][place]] = matrix[upper[1][place], upper[0][place]] = value
    return Moments(tuple(columns), shift, scale, sums)


def ridge(sums: np.ndarray, scale: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Weights of (1, features...) for the last column: least squared error plus ``alpha`` times squared coefficients.

    The intercept is free, and coefficients count in the columns' own units. Weights are for the shifted and scaled columns.
    """
    count, means = sums[0, 0], sums[0, 1:] / sums[0, 0]
    centred = sums[1:, 1:] - count * np.outer(means, means)
    # In its own unit a feature's coefficient is this one times the label's scale over the feature's.
    penalty = alpha / scale[:-1] ** 2
    weights = np.linalg.solve(centred[:-1, :-1] + np.diag(penalty), centred[:-1, -1])
    return np.append(means[-1] - means[:-1] @ weights, weights)


def rmse(sums: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> float:
    """Root mean squared error of ``weights`` over the rows behind ``sums``, in the label's own unit."""
    error = np.append(-weights, 1.0)
    return float(scale[-1] * np.sqrt(max(error @ sums @ error, 0.0) / sums[0, 0]))
