"""Exact centroid clustering that rules out centroids by Ptolemy's inequality.

For a vector v, a centroid c and two pivots p and q, ``d(v,c) * d(p,q)`` is at least
``|d(v,p) * d(c,q) - d(v,q) * d(c,p)|``. The pivots stay the same in all rounds, so each vector's
distances to them are computed once and stored with it. A round then only measures the distance
to centroids whose lower bound does not rule them out. Vectors are whole numbers: distances,
means and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.vectors import lists, matrix
from plantflow.plans.storage import job_dir, write_table

PIVOTS = 6
#: A bound is lowered by this share of its terms, far more than rounding can add to it.
_ROUNDING = 1e-12
#: Vectors that are compared at a time.
_BLOCK = 4096


def squared_distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every one in ``to``."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in to], axis=1)


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors: the first, then always the one furthest from those taken."""
    between = squared_distances(vectors, vectors)
    taken = [0]
    while len(taken) < count and (nearest := between[taken].min(axis=0)).max() > 0:
        taken.append(int(nearest.argmax()))
    return vectors[taken]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bound of every vector's squared distance to every centroid, from the squared
    distances to the pivots."""
    ours, theirs = np.sqrt(to_pivots), np.sqrt(squared_distances(centroids, pivots))
    between = np.sqrt(squared_distances(pivots, pivots))
    bound = np.zeros((len(ours), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, other = np.outer(ours[:, p], theirs[:, q]), np.outer(ours[:, q], theirs[:, p])
        gap = np.abs(one - other) - _ROUNDING * (one + other)
        np.maximum(bound, gap / between[p, q], out=bound)
    return bound**2 * (1 - _ROUNDING)


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid (of equally near ones the smallest), the squared distance
    to it, and how many distances were measured."""
    bound = lower_bounds(to_pivots, centroids, pivots)
    every = np.arange(len(vectors))
    nearest = bound.argmin(axis=1)
    distance = ((vectors - centroids[nearest]) ** 2).sum(axis=1)
    bound[every, nearest] = np.inf
    measured = len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(bound[:, number] <= distance)
        found = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        better = (found < distance[rows]) | (found == distance[rows]) & (number < nearest[rows])
        nearest[rows[better]], distance[rows[better]] = number, found[better]
        measured += len(rows)
    return nearest, distance, measured


Blocks = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Blocks:
    """Blocks of rows with the number of each one's centroid and the squared distance to it."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK):
            block = batch.slice(start, _BLOCK)
            vectors, to_pivots = matrix(block.column("vector")), matrix(block.column("to_pivots"))
            yield block, *nearest_centroids(vectors, to_pivots, centroids, pivots)[:2]


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays.

    Each task adds up its own vectors; the driver gets one sum for each centroid and dimension.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), "i8")
        for block, nearest, _ in _assigned(batches, centroids, pivots):
            vectors = np.column_stack([matrix(block.column("vector")), np.ones(len(block), "i8")])
            for number in np.unique(nearest):
                total[number] += vectors[nearest == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    found = table.mapInArrow(sums, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(found)]).reshape(len(centroids), -1)
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster(
    vectors: DataFrame, id_col: str, vector_col: str, start_order: Column, clusters: int = 16, rounds: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, and the final centroids.

    ``vector_col`` holds arrays of whole numbers (bigint), equally long and without nulls. The
    first ``clusters`` vectors by ``start_order`` are the first centroids; fewer vectors make
    fewer clusters. Every round assigns all vectors and moves the centroids; then all are
    assigned once more. One row per row of ``vectors``: ``id_col``, ``cluster`` (from 0)
    and the squared ``distance``. Repeated rows each have their own; an empty
    table gives none.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), start_order.alias("place"))
    first = vectors.orderBy("place", "vector").limit(clusters).collect()
    if not first:
        none = vectors.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return none, np.empty((0, 0), "i8")
    centroids = np.array([row["vector"] for row in first], "i8")
    pivots = far_apart(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = lists(squared_distances(matrix(batch.column("vector")), pivots))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], ["id", "vector", "to_pivots"])

    id_type = vectors.schema["id"].dataType.simpleString()
    measured = vectors.drop("place").mapInArrow(measure, f"id {id_type}, vector array<bigint>, to_pivots array<bigint>")
    table = write_table(measured, job_dir(spark, "pivot-distances"))
    for _ in range(rounds):
        centroids = moved(table.select("vector", "to_pivots"), centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, nearest, distance in _assigned(batches, centroids, pivots):
            columns = [block.column("id"), pa.array(nearest.astype("i4")), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    found = table.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint")
    return found.withColumnRenamed("id", id_col), centroids
