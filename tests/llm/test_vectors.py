"""Whitening and clustering of embedding vectors against plain computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantflow.llm import clustering, queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string, place int, id int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in a few clouds: repeated vectors and rows, unusable ones, clashing columns."""
    pick = np.random.default_rng(3)
    middles = pick.normal(size=(5, 64))
    found = [(i, (middles[i % 5] + pick.normal(size=64) * 0.4).tolist(), "w", i, i) for i in range(300)]
    found += [(1000 + i, found[7][1], "w", i, i) for i in range(150)] + [found[9], found[9]]
    bad = found[3][1]
    return found + [
        (2000, None, "w", 0, 0),
        (2001, [None, *bad[1:]], "w", 0, 0),
        (2002, [float("nan"), *bad[1:]], "w", 0, 0),
        (2003, [float("-inf"), *bad[1:]], "w", 0, 0),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-vectors"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def usable(rows, scale=64):
    """Ids and whole-number vectors of the rows that can be used."""
    good = [(r[0], np.float32(r[1])) for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    return [i for i, _ in good], np.floor(np.array([v for _, v in good]).astype("f8") * scale).astype("i8")


def test_whitened_vectors(spark, rows, data_dir):
    ids, x = usable(rows)
    x = x + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (x * n - sums) / n
    spread = centred.T @ centred / n
    eigenvalues, axes = np.linalg.eigh(spread)
    eigenvalues, axes = eigenvalues[::-1], axes[:, ::-1]
    want = centred @ axes / np.sqrt(eigenvalues)
    deviation = ((x * n - sums) ** 2).sum(axis=1)

    got = queries.whitened_embeddings(spark, data_dir).collect()
    assert len(got) == 32 * n
    assert {r["n"] for r in got} == {n}
    assert {r["identity_error"] for r in got} == {got[0]["identity_error"]} and got[0]["identity_error"] < 1e-9
    place = {vec_id: i for i, vec_id in enumerate(ids)}
    table = np.full((n, 32), np.nan)
    for r in got:
        i, k = place[r["vec_id"]], r["component"] - 1
        assert r["deviation"] == deviation[i]
        assert r["explained"] == pytest.approx(eigenvalues[k] / np.trace(spread), rel=1e-9)
        table[i, k] = r["whitened"]
    seen = sorted(set(place.values()))
    for k in range(32):
        sign = np.sign(table[seen[0], k] * want[seen[0], k])
        assert np.allclose(table[seen, k], sign * want[seen, k], atol=1e-7)


def test_vectors_that_do_not_vary(spark):
    """An axis without variance has nulls; a vector of another length is not whitened at all."""
    x = [(1, [5, 1, 7]), (2, [5, 3, 7]), (3, [5, 3, 7]), (4, [1, 1])]
    found, model, error = whitening.whiten(spark.createDataFrame(x, "k int, x array<bigint>"), "k", "x")
    got = {r["k"]: r["whitened"] for r in found.collect()}
    assert model.n == 3 and error < 1e-12
    assert got[4] is None and got[1][1:] == [None, None]
    assert abs(got[1][0]) == pytest.approx(2**0.5) and got[2] == got[3]


def test_every_distinct_vector_once(spark):
    """Without weights, how often a vector occurs doesn't move the fit."""
    x = [(1, [0, 0])] * 9 + [(2, [4, 0]), (3, [0, 2])]
    _, model, _ = whitening.whiten(spark.createDataFrame(x, "k int, x array<bigint>"), "k", "x", weighted=False)
    assert (model.n, model.sums) == (3, (4, 2))


def plain_clusters(ids, x, clusters, rounds):
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:clusters]]
    for left in range(rounds, -1, -1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)  # the first of equally near ones
        if left:
            centroids = np.array(
                [x[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)]
            )
    return nearest, distance.min(axis=1), centroids


def test_clusters_match_plain_rounds(spark, rows, data_dir):
    ids, x = usable(rows)
    nearest, distance, centroids = plain_clusters(ids, x, 16, 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [
        (i, k, d, distance[nearest == k].sum(), distance.sum(), digests[k])
        for i, k, d in zip(ids, nearest.tolist(), distance.tolist())
    ]
    got = queries.embedding_clusters(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_equally_near_centroids(spark):
    """The smaller number wins; a cluster that nothing is nearest to keeps its centroid."""
    x = [(0, [0, 0]), (1, [10, 0]), (2, [5, 0]), (3, [0, 0])]
    table = spark.createDataFrame(x, "k int, x array<bigint>")
    found, centroids = clustering.cluster(table, "k", "x", F.array_position(F.array(*map(F.lit, [0, 3, 1, 2])), F.col("k")), 3, 0)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (1, 2, 0), (2, 0, 25), (3, 0, 0)]
    _, centroids = clustering.cluster(table, "k", "x", F.array_position(F.array(*map(F.lit, [0, 3, 1, 2])), F.col("k")), 3, 1)
    assert centroids.tolist() == [[1, 0], [0, 0], [10, 0]]


@pytest.mark.parametrize("spread", [0, 1, 40, 100_000])
def test_bounds_never_rule_out_the_nearest(spread):
    pick = np.random.default_rng(spread)
    middles = pick.integers(-300, 300, (16, 64))
    x = middles[pick.integers(0, 16, 2000)] + pick.integers(-spread, spread + 1, (2000, 64))
    pivots = clustering.far_apart(middles, clustering.PIVOTS)
    distance = clustering.squared_distances(x, middles)
    bound = clustering.lower_bounds(clustering.squared_distances(x, pivots), middles, pivots)
    assert (bound <= distance).all()
    nearest, found, measured = clustering.nearest_centroids(x, clustering.squared_distances(x, pivots), middles, pivots)
    assert (nearest == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()
    assert measured <= distance.size and (spread > 40 or measured < distance.size / 2)


@pytest.mark.parametrize("query", [queries.whitened_embeddings, queries.embedding_clusters])
def test_no_vectors_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
