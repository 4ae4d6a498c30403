"""Changelog of a running count per key, as a row-at-a-time engine prints it.

Replaying a bounded table in arrival order, every row revises its key's count: the key's first
row inserts ``+I`` with count 1, and each later row retracts the previous count (``-U``) and
inserts the new one (``+U``), both numbered by the key's version. Folding the changelog (the
last ``+I``/``+U`` per key) gives the grouped count.

The count of each row is a running count in arrival order in which a key holding a large share
of the rows is split into arrival-time slices (see
:func:`plantflow.operators.ordered.running_count`), so it is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.ordered import DEFAULT_HOT_ROWS, running_count


def changelog_of_counts(
    df: DataFrame,
    key: str,
    arrival_order: Sequence[str],
    count_name: str,
    slice_width: str = "1 minute",
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``op, version, key, count_name`` rows of the running count of ``key`` in
    ``arrival_order`` (its first column a timestamp), one revision per input row."""
    counted = running_count(
        df.select(key, *arrival_order),
        key,
        arrival_order[0],
        "_n",
        slice_width,
        order=list(arrival_order),
        hot_rows=hot_rows,
    )
    ops = F.when(
        F.col("_n") == 1,
        F.array(F.struct(F.lit("+I").alias("op"), F.col("_n").alias("v"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("_n") - 1).alias("v")),
            F.struct(F.lit("+U").alias("op"), F.col("_n").alias("v")),
        )
    )
    return counted.select(key, "_n", F.explode(ops).alias("_c")).select(
        F.col("_c.op").alias("op"),
        F.col("_n").cast("bigint").alias("version"),
        key,
        F.col("_c.v").cast("bigint").alias(count_name),
    )
