"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The axes of largest spread are the right singular vectors of the centred rows X. Starting from any
direction v, the products Xv and X'u alternate; in the bases they build, X is a bidiagonal matrix
of a few numbers, whose singular values and vectors are worked out on the driver. Each step is one
pass over the rows, and only sums as long as one row leave the tasks. A left vector u has one entry
per row, so it is kept as the combination p of columns with u = Xp and never stored.

Entries are whole steps of a fixed grid. Their sums are exact, so they don't depend on the way
rows are spread over tasks, and rows are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pulseframe.llm.storage import Scratch
from pulseframe.sources.tables import table_path

GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 32
#: Relative size at which a length counts as zero, and at which an axis counts as found.
NOTHING = 1e-12
EXACT = 1e-14

Product = Callable[[np.ndarray], tuple[np.ndarray, float]]


def on_grid(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ORIGIN)


def finite(vector: Column) -> Column:
    """Whether a vector exists and holds neither nulls nor infinite or undefined entries."""
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def _without(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` less its parts along the rows of ``basis``; the second time removes rounding errors."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _bidiagonalise(product: Product, known: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right vectors of X among directions orthogonal to ``known``, largest first.

    Ends once the first ``wanted`` are found, or with all that the starting direction leads to.
    """
    size = known.shape[1]
    right = _without(np.random.default_rng(len(known)).standard_normal(size), known)
    right /= np.linalg.norm(right)
    rights, lefts, images = np.empty((0, size)), np.empty((0, size)), np.empty((0, size))
    diagonal: list[float] = []
    above: list[float] = []
    while True:
        left = right
        for _ in range(2):
            # images[i] is X'u_i, so its product with p is that of u_i with Xp.
            left = left - (images @ left) @ lefts
        image, square = product(left)
        diagonal.append(np.sqrt(square))
        rights = np.vstack([rights, right])
        lefts, images = np.vstack([lefts, left / diagonal[-1]]), np.vstack([images, image / diagonal[-1]])
        following = _without(images[-1], np.vstack([rights, known]))
        rest = np.linalg.norm(following)
        turned, values, axes = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        if len(rights) + len(known) == size or rest <= NOTHING * values[0]:
            return values, axes @ rights
        if len(values) > wanted and (rest * np.abs(turned[-1, :wanted]) <= EXACT * values[0]).all():
            return values[:wanted], axes[:wanted] @ rights
        above.append(rest)
        right = following / rest


def leading_axes(product: Product, total: float, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest squared singular values of X and their right vectors.

    ``total`` is the sum of X's squared entries. Their mean is added to every square, as ``size`` more
    rows with one entry each would do: that changes no right vector, and keeps left vectors apart even
    where X has too few rows or constant columns. Directions with equal values are found one at a time,
    so new starts follow, orthogonal to all that is known, until one finds nothing larger than the last
    value wanted.
    """
    mean = total / size

    def padded(direction: np.ndarray) -> tuple[np.ndarray, float]:
        image, square = product(direction)
        return image + mean * direction, square + mean * (direction @ direction)

    values, axes = np.empty(0), np.empty((0, size))
    while len(axes) < size:
        more, directions = _bidiagonalise(padded, axes, 1 if len(axes) else wanted)
        last = np.sort(values)[-wanted] if len(values) >= wanted else -1.0
        values, axes = np.append(values, more), np.vstack([axes, directions])
        if more[0] <= last:
            break
    order = np.argsort(-values, kind="stable")[:wanted]
    return np.maximum(values[order] ** 2 - mean, 0), axes[order]


def _blocks(batches: Iterator[pa.RecordBatch], column: str, count: int, sums: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        entries = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
        yield batch, (count * entries - sums) / count


def _summed(rows: DataFrame, count: int, sums: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of centred rows."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(centred) for _, centred in _blocks(batches, "entries", count, sums))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.select("entries").mapInArrow(within, "place long, value double")
    return np.array([row[1] for row in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])


@dataclass(frozen=True)
class Whitening:
    """Axes of largest spread of a table of vectors, with what it takes to map vectors on them."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    #: Standard deviation along each axis, and its square's share of the total variance.
    deviations: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: DataFrame) -> DataFrame:
        """``rows(vec_id, entries)`` with ``whitened``: each entry has mean 0, variance 1 and no correlation."""
        count, sums, onto = self.count, self.sums, (self.axes / self.deviations[:, None]).T

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, centred in _blocks(batches, "entries", count, sums):
                starts = np.arange(len(centred) + 1, dtype=np.int32) * onto.shape[1]
                values = pa.ListArray.from_arrays(pa.array(starts), pa.array((centred @ onto).ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "whitened"])

        rows = rows.select("vec_id", "entries")
        return rows.mapInArrow(project, StructType([*rows.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))

    def identity_error(self, rows: DataFrame) -> float:
        """Largest difference between the covariance of the whitened rows and the identity matrix."""
        onto = (self.axes / self.deviations[:, None]).T
        size = onto.shape[1]
        if not size:
            return 0.0
        total = _summed(rows, self.count, self.sums, lambda centred: ((centred @ onto).T @ (centred @ onto)).ravel())
        return float(np.abs(total.reshape(size, size) / self.count - np.eye(size)).max())


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all ``rows(entries)``, whose entries are whole numbers and arrays of one length.

    Axes along which nothing varies are left out, as no scaling gives them variance 1, so there may be
    fewer than ``components``.
    """
    sizes = rows.agg(F.count(F.lit(1)), F.min(F.size("entries")), F.max(F.size("entries"))).first()
    count, least, size = sizes[0], sizes[1] or 0, sizes[2] or 0
    if least != size:
        raise ValueError(f"vectors have {least} to {size} entries; whitening needs one length")
    if not size:
        return Whitening(count, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0))
    by_place = rows.select(F.posexplode("entries").alias("place", "entry")).groupBy("place").agg(F.sum("entry"))
    sums = np.array([row[1] for row in sorted(by_place.collect())], dtype=np.int64)

    def product(direction: np.ndarray) -> tuple[np.ndarray, float]:
        def part(centred: np.ndarray) -> np.ndarray:
            left = centred @ direction
            return np.append(left @ centred, left @ left)

        total = _summed(rows, count, sums, part)
        return total[:-1], total[-1]

    variance = _summed(rows, count, sums, lambda centred: np.array([(centred**2).sum()]))[0]
    if not variance:
        return Whitening(count, sums, np.empty((0, size)), np.empty(0), np.empty(0))
    squares, axes = leading_axes(product, variance, size, min(components, size))
    varying = squares > NOTHING * squares[0]
    squares, axes = squares[varying], axes[varying]
    return Whitening(count, sums, axes, np.sqrt(squares / count), squares / variance)


def whitened_embeddings(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vectors(vec_id, embedding)`` and component, numbered from 1.

    ``deviation`` is the squared distance of the vector from the mean on the grid, times the square of
    the number of rows ``n``, as a whole number. Vectors that are null or hold a null, infinite or
    undefined entry are left out. Rows may repeat and ids may be null; other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    usable = vectors.filter(finite(F.col("embedding")))
    rows = scratch.keep(usable.select("vec_id", on_grid(F.col("embedding")).alias("entries")), "vectors")
    fit = fit_whitening(rows, components)
    count = F.lit(fit.count).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in fit.sums])
    squares = F.zip_with("entries", sums, lambda x, s: (count * x - s) * (count * x - s))
    explained = F.array(*[F.lit(float(share)) for share in fit.explained])
    return (
        fit.whiten(rows)
        .withColumn("deviation", F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(fit.identity_error(rows)).alias("identity_error"),
        )
    )


def run_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 axes of largest spread, at equal variance."""
    return whitened_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
