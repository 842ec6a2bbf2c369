"""Whitens embeddings: projects them on the leading components of their covariance, each with variance 1.

Entries are laid on a grid of whole numbers first, so that equal vectors are equal and sums are
exact in any order. The components are fitted to every distinct vector once, so repeated texts
don't shape them. The covariance is summed up where the rows lie, from vectors that are centred
before they are multiplied; only that matrix, as large as a vector is wide on each side, reaches
the driver, which finds the components. The projection is sent to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.eigen import leading_eigenpairs
from decklens.sources.sinks import materialize

#: Grid steps in 1, and the grid number of 0, which keeps stored numbers positive.
STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Entries from here on have no exact place on the grid.
_TOO_LARGE = 2.0**46
#: Components with less than this part of the largest variance are rounding errors.
_NO_VARIANCE = 1e-13


def _as_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(vector: Column) -> Column:
    """The grid numbers of a vector; null if it is null, empty, or has an entry that is null, not finite or too large."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < _TOO_LARGE)) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN))


def _added(rows: DataFrame, summands: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``summands`` makes of each batch of ``rows(x)``: by task, then by row of the matrix."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summands(_as_rows(b["x"])) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "part"])

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch["row"].to_pylist(), _as_rows(batch["part"])):
                totals[row] = totals[row] + part if row in totals else part
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array(list(totals.values()))], ["row", "part"])

    schema = f"row int, part array<{kind}>"
    summed = rows.select("x").mapInArrow(of_task, schema).repartition("row").mapInArrow(of_all, schema)
    return np.array([r["part"] for r in sorted(summed.collect())])  # one row for each of the matrix


def _squares(z: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row; in Python's numbers where 64 bits may not hold it."""
    if float(np.abs(z).max(initial=0)) ** 2 * z.shape[1] < 2**62:
        return pa.array((z * z).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(v * v for v in row) for row in z.tolist()], pa.decimal128(38, 0))


def whiten_embeddings(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per row and component of ``embeddings(vec_id, embedding)``, components numbered from 1 by falling variance.

    ``n`` is the number of distinct vectors, ``whitened`` the vector's place along the component, ``explained`` the
    component's share of all variance and ``identity_error`` how far the covariance of all ``whitened`` of distinct
    vectors is from the identity at most. ``deviation`` is the exact squared distance from the mean, in grid steps,
    times ``n`` squared.

    Rows whose vector has no place on the grid are left out (see ``on_grid``), and so are vectors of another length
    than most have. Repeated rows and null ids are returned as they come; other columns are ignored. Components
    without variance are left out, so an empty table and equal vectors give no rows.
    """
    placed = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid(F.col("embedding")).alias("x")).where("x is not null")
    widths = placed.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head()
    width = widths["width"] if widths else 0
    placed = placed.where(F.size("x") == width)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    distinct = materialize(spark, placed.select("x").distinct(), "distinct-vectors")
    counted = _added(distinct, lambda x: np.append(len(x), x.sum(axis=0))[None, :], "long")
    if not len(counted):
        return spark.createDataFrame([], schema)
    n, sums = int(counted[0, 0]), counted[0, 1:]

    covariance = _added(distinct, lambda x: (y := (n * x - sums) / n).T @ y, "double") / n
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    real = values > _NO_VARIANCE * max(np.trace(covariance), np.finfo(float).tiny)
    values, vectors = values[real], vectors[:, real]
    if not len(values):
        return spark.createDataFrame([], schema)
    projection, explained = vectors / np.sqrt(values), values / np.trace(covariance)
    spread = _added(distinct, lambda x: (w := (n * x - sums) / n @ projection).T @ w, "double") / n
    error = float(np.abs(spread - np.eye(len(values))).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            z = n * _as_rows(batch["x"]) - sums if batch.num_rows else np.zeros((0, width), np.int64)
            each = pa.array(np.repeat(np.arange(len(z)), k))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(z))), pa.array(np.full(len(each), n)),
                _squares(z).take(each), pa.array((z / n @ projection).ravel()), pa.array(np.tile(explained, len(z))),
                pa.array(np.full(len(each), error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.mapInArrow(whiten, schema)
