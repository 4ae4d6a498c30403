"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.plans.storage import job_dir, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node that is not
    the smallest of its component. ``edges`` has integer columns ``a`` and ``b``.

    Every round links all larger neighbours of a node to its smallest neighbour, then all
    smaller ones, until only stars are left; their number of rounds grows with the logarithm
    of the component's size. Each round's edges are written to the shared folder, so a lost
    executor costs no earlier round. Nothing is broadcast: tables of ids are far larger in memory
    than their files.
    """
    folder = job_dir(edges.sparkSession, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, number = write_table(edges, f"{folder}/0"), None, 0
    while (now := _digest(edges)) != before and now[0]:
        before, number = now, number + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # As a table of its own, so that Spark can split the join of a node with very many neighbours.
        least = write_table(least, f"{folder}/{number}-least")
        larger = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = write_table(_link_smaller(larger.distinct()), f"{folder}/{number}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least.hint("merge"), "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()
