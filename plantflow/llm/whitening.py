"""Whitening of embedding vectors, fitted on distinct vectors weighted by how often each occurs.

Equal vectors are grouped first. The covariance is then one centred and weighted matrix product
over the distinct vectors, each of which is whitened once and joined back to its rows. A vector
that a third of all rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.vectors import lists, matrix
from plantflow.plans.storage import job_dir, write_table


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with the exact ``sums`` of their dimensions; unit eigenvectors
    (``axes``, one a column) of their covariance, by falling ``eigenvalues``."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def explained(self) -> list[float | None]:
        """Share of all variance that lies along each axis; null if there is none at all."""
        return [float(e) / self.trace if self.trace > 0 else None for e in self.eigenvalues]

    def varies(self) -> np.ndarray:
        """Which axes have variance beyond rounding errors."""
        return self.eigenvalues > len(self.sums) * np.finfo("f8").eps * max(self.trace, 0)


def distinct_vectors(vectors: DataFrame, vector_col: str, weighted: bool = True) -> DataFrame:
    """Each ``vector`` once, with its fit ``weight``: the number of its rows, or one."""
    weight = F.count("*") if weighted else F.lit(1).cast("bigint")
    return vectors.groupBy(F.col(vector_col).alias("vector")).agg(weight.alias("weight"))


def _cells(table: DataFrame, partial: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """Sum of the arrays that ``partial(vectors, weights)`` gives for each batch.

    Every task adds up its own batches; the tasks' arrays are summed cell by cell on the
    executors, and only the one sum comes to the driver.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = partial(matrix(batch.column("vector")), batch.column("weight").to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    found = table.select("vector", "weight").mapInArrow(summed, f"cell bigint, total {kind}")
    rows = sorted(found.groupBy("cell").agg(F.sum("total")).collect())
    return np.array([total for _, total in rows]) if rows else None


def totals(table: DataFrame) -> tuple[int, np.ndarray] | None:
    """Weight of all vectors and their weighted sum: exact if they are whole numbers."""
    kind = table.schema["vector"].dataType.elementType.simpleString()
    found = _cells(table, lambda vectors, weights: np.append(weights.sum(), weights @ vectors), kind)
    return None if found is None else (int(found[0]), found[1:])


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``vectors - sums / n``, rounded only once: whole numbers are subtracted exactly."""
    return (vectors * n - sums) / n


def covariance(table: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the weighted vectors, which are centred before they are multiplied."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = _centred(vectors, n, sums)
        return (centred * weights[:, None]).T @ centred

    return _cells(table, products, "double").reshape(len(sums), len(sums)) / n


def fit(table: DataFrame, components: int) -> Whitening | None:
    """Fit on ``distinct_vectors`` of one length; null if there are none."""
    found = totals(table)
    if found is None:
        return None
    n, sums = found
    spread = covariance(table, n, sums)
    eigenvalues, axes = np.linalg.eigh((spread + spread.T) / 2)
    eigenvalues, axes = eigenvalues[::-1][:components], axes[:, ::-1][:, :components]
    return Whitening(n, tuple(sums.tolist()), axes, eigenvalues, float(np.trace(spread)))


def identity_error(table: DataFrame, model: Whitening) -> float | None:
    """How far the whitened vectors' covariance is from the identity, at its furthest entry.
    Axes without variance don't count; null if there is no other."""
    varies = F.lit([int(i) for i in np.flatnonzero(model.varies())]).cast("array<int>")
    if not model.varies().any():
        return None
    seen = table.select(F.transform(varies, lambda i: F.get("whitened", i)).alias("vector"), "weight")
    spread = covariance(seen, *totals(seen))
    return float(np.abs(spread - np.eye(len(spread))).max())


def whiten(
    vectors: DataFrame, id_col: str, vector_col: str, components: int = 32, weighted: bool = True
) -> tuple[DataFrame, Whitening | None, float | None]:
    """Each row's ``id_col``, ``vector_col`` and ``whitened``; the fitted model; the identity error
    measured on the result.

    ``vector_col`` holds arrays of whole numbers (bigint) without nulls. ``whitened`` has one entry
    for each of the first ``components`` axes, in units of its standard deviation; an axis without
    variance has null. With ``weighted`` every row counts in the fit, else every distinct vector
    once. Repeated rows and equal vectors get equal results. The most common length (of equally
    common ones the largest) is that of the fit; ``whitened`` is null for vectors of others. An
    empty table gives no rows and no model.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(id_col, vector_col)
    distinct = write_table(distinct_vectors(vectors, vector_col, weighted), job_dir(spark, "distinct-vectors"))
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("weight").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    distinct = distinct.where(F.size("vector") == (common["length"] if common else 0))
    model = fit(distinct, components)
    if model is None:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>")), None, None
    n, sums, varies = model.n, np.array(model.sums), model.varies()
    scaled = model.axes / np.sqrt(np.where(varies, model.eigenvalues, np.nan))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = lists(_centred(matrix(batch.column("vector")), n, sums) @ scaled)
                yield pa.RecordBatch.from_arrays([*batch.columns, found], ["vector", "weight", "whitened"])

    found = distinct.mapInArrow(project, "vector array<bigint>, weight bigint, whitened array<double>")
    found = found.withColumn("whitened", F.transform("whitened", lambda x: F.when(~F.isnan(x), x)))
    # A table of its own, so that Spark can split the join of a vector that very many rows share.
    found = write_table(found, job_dir(spark, "whitened"))
    error = identity_error(found, model)
    return vectors.join(found.select(F.col("vector").alias(vector_col), "whitened"), vector_col, "left"), model, error
