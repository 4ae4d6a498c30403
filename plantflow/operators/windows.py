"""Tumbling, hopping and cumulating event-time windows, counted by panes.

A window table function puts every row in one window (tumbling), in ``size / slide``
overlapping windows (hopping), or in every step of a growing window that shares its period's
start (cumulating). Windows are half-open ``[start, end)`` and aligned to the epoch, which is
00:00 UTC (or wall-clock midnight for zone-less timestamps); a window with no rows is not
emitted.

Counting is done by panes: rows are first counted per pane (the step or slide that every
window is made of) with Spark's partial aggregation, which collapses the table to one small row
per pane and key before any shuffle. Only those pane rows are then fanned out to the windows
that contain them and summed. A row is therefore hashed once, not once per window it belongs to,
and the fan-out runs on a table whose size depends on the time span, not on the row count.

The same pane plan also applies a per-row watermark: a row is counted in a window only while
its watermark is before the window's end (see :mod:`plantflow.operators.lateness`). Because a
pane's windows end at evenly spaced times, the windows a row misses are always a prefix of its
pane's windows, so rows are pre-counted by (pane, number of missed windows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.time import duration_micros, from_micros, to_micros


@dataclass(frozen=True)
class WindowKind:
    """Shape of a window table function, in microseconds.

    ``pane`` is the unit all windows are made of; every window ends on a pane boundary, and the
    windows containing a pane end at ``pane_start + pane * (i + 1)`` for consecutive ``i``.
    """

    kind: str
    size: int
    pane: int

    @staticmethod
    def tumbling(size: str) -> WindowKind:
        s = duration_micros(size)
        return WindowKind("tumbling", s, s)

    @staticmethod
    def hopping(size: str, slide: str) -> WindowKind:
        s, d = duration_micros(size), duration_micros(slide)
        if s % d:
            raise ValueError("hopping window size must be a multiple of its slide")
        return WindowKind("hopping", s, d)

    @staticmethod
    def cumulating(size: str, step: str) -> WindowKind:
        s, d = duration_micros(size), duration_micros(step)
        if s % d:
            raise ValueError("cumulating window size must be a multiple of its step")
        return WindowKind("cumulating", s, d)

    def windows_per_pane(self, pane_start: Column) -> Column:
        """Number of windows that contain the pane starting at ``pane_start``."""
        n = self.size // self.pane
        if self.kind == "cumulating":
            done = (F.pmod(pane_start, F.lit(self.size)) / F.lit(self.pane)).cast("bigint")
            return F.lit(n).cast("bigint") - done
        return F.lit(n).cast("bigint")

    def window_bounds(self, pane_start: Column, i: Column) -> tuple[Column, Column]:
        """Start and end (micros) of the ``i``-th window, by end, containing a pane."""
        end = pane_start + (i + 1) * F.lit(self.pane)
        if self.kind == "cumulating":
            start = pane_start - F.pmod(pane_start, F.lit(self.size))
        else:
            start = end - F.lit(self.size)
        return start, end


def tag_tumbling(df: DataFrame, time_col: str, size: str, zoneless: bool = False) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding each row."""
    s = duration_micros(size)
    t = to_micros(time_col, zoneless)
    start = t - F.pmod(t, F.lit(s))
    return df.withColumn("window_start", from_micros(start, zoneless)).withColumn(
        "window_end", from_micros(start + F.lit(s), zoneless)
    )


def window_counts(
    df: DataFrame,
    time_col: str,
    kind: WindowKind,
    count_col: str | None = None,
    keys: tuple[str, ...] = (),
    watermark_col: str | None = None,
    zoneless: bool = False,
    out_col: str = "number_of_results",
) -> DataFrame:
    """Count rows per key and window.

    ``count_col`` counts that column's non-null values instead of rows; a window holding only
    nulls is still emitted, with 0. ``watermark_col`` (same type as ``time_col``, may be null)
    excludes a row from every window whose end is at or before its watermark; a window none of
    whose rows count is not emitted. Output: ``keys``, ``window_start``, ``window_end``,
    ``out_col``.
    """
    t = to_micros(time_col, zoneless)
    pane_start = t - F.pmod(t, F.lit(kind.pane))
    n_windows = kind.windows_per_pane(pane_start)
    if watermark_col is None:
        missed = F.lit(0).cast("bigint")
    else:
        w = to_micros(watermark_col, zoneless)
        first_end = pane_start + F.lit(kind.pane)
        behind = F.floor((w - first_end) / F.lit(kind.pane)) + 1
        missed = F.when(w.isNull() | (w < first_end), F.lit(0)).otherwise(
            F.least(behind, n_windows)
        )
    counted = F.lit(1) if count_col is None else F.col(count_col)
    if kind.kind == "tumbling":
        # The pane is the window: a row either counts in its one window or is dropped.
        rows = df.select(*keys, pane_start.alias("_pane"), missed.alias("_missed"), counted.alias("_counted"))
        return (
            rows.where(F.col("_missed") == 0)
            .groupBy(*keys, "_pane")
            .agg(F.count("_counted").alias(out_col))
            .select(
                *keys,
                from_micros("_pane", zoneless).alias("window_start"),
                from_micros(F.col("_pane") + F.lit(kind.size), zoneless).alias("window_end"),
                F.col(out_col).cast("bigint").alias(out_col),
            )
        )
    panes = (
        df.select(
            *keys,
            pane_start.alias("_pane"),
            missed.cast("bigint").alias("_missed"),
            counted.alias("_counted"),
        )
        .groupBy(*keys, "_pane", "_missed")
        .agg(F.count("_counted").alias("_n"))
    )
    n = kind.windows_per_pane(F.col("_pane")).cast("bigint")
    fanned = panes.where(F.col("_missed") < n).select(
        *keys,
        "_pane",
        "_n",
        F.explode(F.sequence(F.col("_missed"), n - 1)).alias("_i"),
    )
    start, end = kind.window_bounds(F.col("_pane"), F.col("_i"))
    return (
        fanned.groupBy(*keys, start.alias("_start"), end.alias("_end"))
        .agg(F.sum("_n").alias(out_col))
        .select(
            *keys,
            from_micros("_start", zoneless).alias("window_start"),
            from_micros("_end", zoneless).alias("window_end"),
            F.col(out_col).cast("bigint").alias(out_col),
        )
    )


def tumbling_counts(df: DataFrame, time_col: str = "rowtime", size: str = "10 minutes", **kw) -> DataFrame:
    return window_counts(df, time_col, WindowKind.tumbling(size), **kw)


def hopping_counts(
    df: DataFrame, time_col: str = "rowtime", size: str = "10 minutes", slide: str = "5 minutes", **kw
) -> DataFrame:
    return window_counts(df, time_col, WindowKind.hopping(size, slide), **kw)


def cumulating_counts(
    df: DataFrame, time_col: str = "rowtime", size: str = "10 minutes", step: str = "2 minutes", **kw
) -> DataFrame:
    return window_counts(df, time_col, WindowKind.cumulating(size, step), **kw)
