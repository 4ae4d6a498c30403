"""Per-row event-time watermark in arrival order, and what it makes late.

With a zero-delay watermark, the watermark a row meets, ``W(r)``, is the largest event time
among all rows that arrived before it (none for the first row). A row whose event time is
before ``W(r)`` is late: ordered operators drop it, and a window drops it once the window's end
is at or before ``W(r)``.

``W(r)`` is a running maximum over the whole table in arrival order. Computed as one window
without a partition it would run in a single task, so arrival order is cut into slices:

1. the maximum event time of every slice (one row per slice, after partial aggregation);
2. the running maximum over slices, on that small table, itself in two levels so that no task
   orders all slices;
3. the running maximum within a slice, on a window partitioned by slice, in which the maximum
   of all earlier slices enters as one marker row ahead of the slice's rows; the rows are
   shuffled once and no join is needed.

A slice in which very many rows arrive, such as a bulk load with one arrival time, is cut further
by the whole arrival order.

An ``initial`` watermark, the maximum carried from earlier data (earlier micro-batches of a
stream), lets the same operator continue across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.time import duration_micros, to_micros

DEFAULT_ARRIVAL_SLICE = "1 second"
DEFAULT_OFFSET_SLICE = 1_000_000
DEFAULT_SLICE_ROWS = 1_000_000


def arrival_slice_by_time(col: str, width: str = DEFAULT_ARRIVAL_SLICE) -> Column:
    """Slice index from an arrival timestamp."""
    return F.floor(to_micros(col) / F.lit(duration_micros(width))).cast("bigint")


def arrival_slice_by_offset(col: str, width: int = DEFAULT_OFFSET_SLICE) -> Column:
    """Slice index from a log offset."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


#: Parts that a crowded slice can have.
_PARTS = 1024


def with_slices(
    df: DataFrame, arrival_order: Sequence[str], arrival_slice: Column, slice_rows: int = DEFAULT_SLICE_ROWS
) -> DataFrame:
    """Add ``_aslice``, which never decreases along ``arrival_order``: ``arrival_slice`` or, where
    that puts more than ``slice_rows`` rows together, parts of it of about so many rows.

    A crowded slice is cut at every row whose hash is one in ``slice_rows``, so the cuts follow
    the data whatever the order's columns hold. Only rows equal in all of them stay together.
    """
    rows = df.withColumn("_aslice", arrival_slice)
    sizes = rows.groupBy("_aslice").count()
    largest = sizes.agg(F.max("count")).first()[0]
    if largest is None or largest <= slice_rows:
        return rows
    place = F.struct(*arrival_order)
    crowded = rows.join(sizes.where(F.col("count") > slice_rows), "_aslice", "left_semi")
    at = crowded.where(F.pmod(F.xxhash64(*arrival_order), F.lit(slice_rows)) == 0)
    cuts = at.groupBy(F.col("_aslice").alias("_cut_slice")).agg(F.collect_set(place).alias("_cuts"))
    # About one cut for every slice_rows rows, so small enough for every task.
    rows = rows.join(F.broadcast(cuts), F.col("_aslice") == F.col("_cut_slice"), "left")
    part = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= place)), F.lit(0))
    part = F.when(F.col("_cuts").isNull(), 0).otherwise(F.least(part, F.lit(_PARTS - 1)))
    return rows.withColumn("_aslice", F.col("_aslice") * _PARTS + part).drop("_cut_slice", "_cuts")


def with_arrival_watermark(
    df: DataFrame,
    time_col: str,
    arrival_order: Sequence[str],
    arrival_slice: Column,
    initial: Column | None = None,
    out_col: str = "watermark",
    slice_rows: int = DEFAULT_SLICE_ROWS,
) -> DataFrame:
    """Add ``out_col``: the largest ``time_col`` among rows before this one in arrival order.

    ``arrival_order`` must be a total order of arrival; ``arrival_slice`` must not decrease
    along it (a truncation of its first column). Rows equal in ``arrival_order`` are ordered by
    ``time_col``. ``initial`` (a literal or null) is the watermark before the first row.

    The maximum of all earlier slices enters each slice as one marker row that sorts ahead of
    the slice's rows, so a running maximum within the slice needs no join.
    """
    cols = df.columns
    rows = with_slices(df, arrival_order, arrival_slice, slice_rows).select(*cols, "_aslice", F.lit(True).alias("_row"))
    per_slice = rows.groupBy("_aslice").agg(F.max(time_col).alias("_smax"))
    markers = (
        _prefix_max(per_slice)
        .where(F.col("_prior").isNotNull())
        .select(
            *[
                (F.col("_prior") if c == time_col else F.lit(None).cast(df.schema[c].dataType)).alias(c)
                for c in cols
            ],
            "_aslice",
            F.lit(False).alias("_row"),
        )
    )
    within = (
        Window.partitionBy("_aslice")
        .orderBy("_row", *arrival_order, time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = F.max(time_col).over(within)
    mark = seen if initial is None else F.greatest(seen, initial)
    marked = rows.unionByName(markers).withColumn(out_col, mark)
    return marked.where(F.col("_row")).select(*cols, out_col)


SLICE_GROUP = 4096


def _prefix_max(per_slice: DataFrame) -> DataFrame:
    """``_prior``: the largest ``_smax`` of all earlier slices, for every ``_aslice``.

    Slices are grouped in runs of ``SLICE_GROUP``: the prefix runs over group maxima (one row
    per group) and within each group (a window per group), so no single task orders every
    slice of a long time span.
    """
    grouped = per_slice.withColumn("_g", F.floor(F.col("_aslice") / F.lit(SLICE_GROUP)))
    groups = grouped.groupBy("_g").agg(F.max("_smax").alias("_gmax"))
    before_group = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    group_prior = groups.select(F.col("_g").alias("_pg"), F.max("_gmax").over(before_group).alias("_gprior"))
    before_slice = Window.partitionBy("_g").orderBy("_aslice").rowsBetween(Window.unboundedPreceding, -1)
    within = grouped.select("_g", "_aslice", F.max("_smax").over(before_slice).alias("_wprior"))
    return within.join(group_prior, F.col("_g") == F.col("_pg"), "left").select(
        "_aslice", F.greatest("_wprior", "_gprior").alias("_prior")
    )


def is_late(time_col: str = "rowtime", watermark_col: str = "watermark") -> Column:
    """True when the row's event time is before its watermark."""
    return F.coalesce(F.col(time_col) < F.col(watermark_col), F.lit(False))


def late_rows(
    df: DataFrame,
    time_col: str,
    arrival_order: Sequence[str],
    arrival_slice: Column,
    initial: Column | None = None,
) -> DataFrame:
    """Rows made late by the watermark, with ``watermark`` and ``lateness_ms`` added."""
    marked = with_arrival_watermark(df, time_col, arrival_order, arrival_slice, initial)
    lateness = F.floor((to_micros("watermark") - to_micros(time_col)) / F.lit(1000)).cast("bigint")
    return marked.where(is_late(time_col)).withColumn("lateness_ms", lateness)


def kept_rows(
    df: DataFrame,
    time_col: str,
    arrival_order: Sequence[str],
    arrival_slice: Column,
    initial: Column | None = None,
) -> DataFrame:
    """Rows that are not late, with ``watermark`` added."""
    marked = with_arrival_watermark(df, time_col, arrival_order, arrival_slice, initial)
    return marked.where(~is_late(time_col))
