"""As-of join: for every row, the latest state that another table has for its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.time import duration_micros, to_micros

DEFAULT_SLICE = "1 hour"


def with_latest_state(
    rows: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    state_cols: list[str],
    out_col: str = "state",
    before_only: bool = False,
    slice_width: str = DEFAULT_SLICE,
) -> DataFrame:
    """Add ``out_col``: the greatest struct of ``state_cols`` among the rows of ``states`` with
    the same ``key`` and a ``time_col`` at or before the row's (``before_only``: before it).

    ``state_cols`` starts with ``time_col``, so the latest state wins and the other columns
    settle ties, null being lowest. Rows without a key or an earlier state get null, and no row
    is lost or repeated. Both tables are cut into time slices per key, and a slice begins with
    the latest state of all slices before it: a key with very many rows is spread over tasks.
    """
    cols, width = rows.columns, duration_micros(slice_width)
    state = F.struct(*state_cols)
    place = [F.col(key).alias("_k"), to_micros(time_col).alias("_t"), F.floor(to_micros(time_col) / F.lit(width)).alias("_slice")]
    known = states.where(F.col(key).isNotNull()).select(*place, state.alias("_state"))
    none = F.lit(None).cast(known.schema["_state"].dataType)
    asked = rows.select(F.struct(*cols).alias("_row"), *place)

    slices = known.groupBy("_k", "_slice").agg(F.max("_state").alias("_state"))
    slices = slices.unionByName(asked.select("_k", "_slice").distinct().withColumn("_state", none))
    slices = slices.groupBy("_k", "_slice").agg(F.max("_state").alias("_state"))
    earlier = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        "_k", "_slice", (F.col("_slice") * width - 1).alias("_t"), F.max("_state").over(earlier).alias("_state")
    ).where("_state IS NOT NULL")

    no_row = F.lit(None).cast(asked.schema["_row"].dataType)
    everything = (
        asked.withColumn("_state", none)
        .unionByName(known.withColumn("_row", no_row))
        .unionByName(carried.withColumn("_row", no_row))
    )
    until = Window.partitionBy("_k", "_slice").orderBy("_t")
    until = until.rangeBetween(Window.unboundedPreceding, -1 if before_only else Window.currentRow)
    found = everything.withColumn(out_col, F.max("_state").over(until)).where("_row IS NOT NULL")
    return found.select(*[F.col("_row")[c].alias(c) for c in cols], out_col)
