"""Grouped counts over all time, and the key filter applied to grouped counts.

Counting uses Spark's two-phase aggregation: every task counts its own rows per key before the
shuffle, so a key that holds a third of all rows still sends one row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_per_key(df: DataFrame, key: str, out_col: str, count_col: str | None = None) -> DataFrame:
    """One row per distinct ``key`` value (null is one group) with the number of its rows, or
    of its non-null ``count_col`` values. Output: ``key``, ``out_col``."""
    counted = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return df.groupBy(key).agg(counted.cast("bigint").alias(out_col))


def count_per_key_where(df: DataFrame, key: str, out_col: str, key_test: Column) -> DataFrame:
    """``GROUP BY key HAVING key_test``: counts of the groups whose key passes ``key_test``.

    The test is on the grouping key, so it is applied before the aggregation, where Spark
    pushes it into the scan; rows with a null key fail the test and form no group.
    """
    return count_per_key(df.where(key_test), key, out_col)
