"""Operators that depend on row order: running counts, Top-N and two-step pattern matching.

A running count per key or a row sequence per key is naturally one ordered pass over each key.
One key may hold a large share of all rows (a gateway account, a busy device), and a window
partitioned by that key alone would put all of it in one task. Both ordered operators below
therefore split every hot key (more rows than a threshold, found by a partially aggregated
count per key) into time slices: the ordered work runs per ``(key, slice)``, and only a small
per-slice summary is combined across a key's slices. Other keys stay whole, so they cost no
more than a plain window.

* Running count: rows are counted per slice, the counts of earlier slices are summed per key
  (one row per slice, not per event), and that offset enters each slice as a weighted marker
  row ahead of the slice's rows. Rows tied in time fall in the same slice, so they still share
  one count.
* Pattern: consecutive pairs inside a slice come from ``lead``; a pair that straddles two
  slices is found from each slice's first and last row, flagged in the same ordered pass, so
  the rows are shuffled once.

Top-N is Spark's ``TakeOrderedAndProject``: each task keeps its own N best rows and only those
are merged, so no shuffle of the table happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.time import duration_micros, to_micros

DEFAULT_SLICE = "1 minute"
# A key with more rows than this is split into time slices; one task orders any other key.
DEFAULT_HOT_ROWS = 1_000_000


def _slice_index(time_col: str, slice_width: str) -> Column:
    return F.floor(to_micros(time_col) / F.lit(duration_micros(slice_width))).cast("bigint")


def _sliced(rows: DataFrame, time_col: str, slice_width: str, hot_rows: int) -> DataFrame:
    """Add ``_slice``: the time slice for rows of keys (``_k``) with more than ``hot_rows``
    rows, and -1 for all other rows, whose key then stays whole.

    The per-key counts are partially aggregated before their shuffle. There are at most
    ``rows / hot_rows`` hot keys, so they are broadcast: a join that shuffles by key would bring all
    rows of a hot key together, and Spark would leave them so for the slices.
    """
    hot = (
        rows.groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(F.col("_k").alias("_hk"))
    )
    tagged = rows.join(F.broadcast(hot), F.col("_k") == F.col("_hk"), "left")
    slice_of = F.when(F.col("_hk").isNotNull(), _slice_index(time_col, slice_width))
    return tagged.withColumn("_slice", F.coalesce(slice_of, F.lit(-1).cast("bigint"))).drop("_hk")


def running_count(
    df: DataFrame,
    key: str,
    time_col: str,
    out_col: str,
    slice_width: str = DEFAULT_SLICE,
    order: Sequence[str] | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: rows with the same ``key`` and ``time_col`` at or before this row's.

    This is ``COUNT(*) OVER (PARTITION BY key ORDER BY time_col)`` with the default RANGE frame:
    tied rows share one count that includes all of them, and a null key is a group of its own.
    With ``order`` (a total order starting with ``time_col``) rows are counted one at a time
    instead (a ROWS frame), so every row gets its own position.

    Keys with more than ``hot_rows`` rows are split into time slices; each of their
    ``(key, slice)`` receives one extra marker row carrying the number of the key's rows in
    earlier slices. Markers have a null time, so they sort first in their partition, and a
    running sum of weights (1 per row, the offset per marker) is the running count. The rows
    are shuffled and sorted once.

    ``carried`` (``key`` and ``total``, at most one row per key) starts a key's count at a total
    from earlier data. It enters as markers too, so no join brings a key's rows together.
    """
    if order is not None and order[0] != time_col:
        raise ValueError("the row order must start with the time column")
    sort_cols = list(order) if order is not None else [time_col]
    cols = df.columns
    # The key is wrapped in a struct so that a null key is an ordinary partition value.
    rows = df.select(
        *cols,
        F.struct(F.col(key).alias("k")).alias("_k"),
        F.lit(1).cast("bigint").alias("_w"),
        F.lit(True).alias("_row"),
    )
    rows = _sliced(rows, time_col, slice_width, hot_rows)
    per_slice = rows.where(F.col("_slice") >= 0).groupBy("_k", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    if carried is not None:
        # Slice -1 holds the rows of a key that stays whole and comes before a split key's slices.
        first = F.lit(-1).cast("bigint").alias("_slice")
        carried = carried.select(F.struct(F.col(key).alias("k")).alias("_k"), first, F.col("total").alias("_n"))
        per_slice = per_slice.unionByName(carried)
    earlier = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("_k", "_slice", F.sum("_n").over(earlier).alias("_w")).where(F.col("_w").isNotNull())
    if carried is not None:
        offsets = offsets.unionByName(carried.withColumnRenamed("_n", "_w"))
    markers = offsets.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols],
        "_k",
        "_slice",
        F.col("_w").cast("bigint").alias("_w"),
        F.lit(False).alias("_row"),
    )
    ordered = Window.partitionBy("_k", "_slice").orderBy(
        *[F.col(c).asc_nulls_first() for c in sort_cols], F.col("_row").asc()
    )
    if order is None:
        frame = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.unionByName(markers).withColumn(out_col, F.sum("_w").over(frame).cast("bigint"))
    return counted.where(F.col("_row")).select(*cols, out_col)


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rownum") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in ``rank_col``.

    ``order`` should be a total order (add tie-breaking columns), so that the ranks are
    deterministic. Planned as a per-task top ``n`` followed by a merge of those candidates.
    """
    best = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return best.withColumn(rank_col, rank)


def consecutive_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    first: Column,
    second: Column,
    measures: dict[str, tuple[str, str]],
    time_col: str,
    slice_width: str = DEFAULT_SLICE,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """One row per pair of consecutive rows of a key where the first satisfies ``first`` and
    the next satisfies ``second`` (``PATTERN (A B)``, one row per match, no time limit).

    Rows of one ``key`` (null is a key of its own) are ordered by ``order`` ascending, which
    must start with ``time_col`` and should be a total order. Any row in between breaks a pair,
    so the predicates are evaluated on every row, never used to pre-filter. ``measures`` maps an
    output name to ``("A" | "B", column)``. Matches may overlap when both predicates can hold on
    one row.
    """
    if order[0] != time_col:
        raise ValueError("the sequence order must start with the time column")
    cols = sorted({c for _, c in measures.values()})
    rows = df.select(
        F.struct(F.col(key).alias("k")).alias("_k"),
        *[F.col(c) for c in order],
        *[F.col(c).alias(f"_m_{c}") for c in cols],
        F.coalesce(first, F.lit(False)).alias("_a"),
        F.coalesce(second, F.lit(False)).alias("_b"),
    )
    rows = _sliced(rows, time_col, slice_width, hot_rows)
    carried = [F.col(f"_m_{c}") for c in cols]

    def pick(side_a: dict[str, Column], side_b: dict[str, Column]) -> list[Column]:
        return [
            (side_a if step == "A" else side_b)[c].alias(name) for name, (step, c) in measures.items()
        ]

    # One ordered pass per (key, slice): the next row's flag and measures, and whether the row
    # is its slice's first or last. Both branches below read this one shuffle.
    seq = Window.partitionBy("_k", "_slice").orderBy(*order)
    marked = rows.select(
        "_k",
        "_slice",
        *[F.col(c) for c in order],
        "_a",
        "_b",
        *carried,
        F.lead("_b").over(seq).alias("_next_b"),
        *[F.lead(f"_m_{c}").over(seq).alias(f"_n_{c}") for c in cols],
        (F.row_number().over(seq) == 1).alias("_first"),
        F.lead(F.lit(1)).over(seq).isNull().alias("_last"),
    )

    # Pairs inside one slice.
    inner = marked.where(F.col("_a") & F.coalesce(F.col("_next_b"), F.lit(False))).select(
        *pick({c: F.col(f"_m_{c}") for c in cols}, {c: F.col(f"_n_{c}") for c in cols})
    )

    # Pairs across slices: ordered by slice, a slice's last row is followed by the first row of
    # the key's next non-empty slice. At most two rows per slice take part.
    edges = marked.where((F.col("_slice") >= 0) & (F.col("_first") | F.col("_last")))
    by_key = Window.partitionBy("_k").orderBy("_slice", *order)
    across = edges.select(
        "_last",
        "_a",
        *carried,
        F.lead("_b").over(by_key).alias("_next_b"),
        *[F.lead(f"_m_{c}").over(by_key).alias(f"_n_{c}") for c in cols],
    ).where(F.col("_last") & F.col("_a") & F.coalesce(F.col("_next_b"), F.lit(False)))
    across = across.select(
        *pick({c: F.col(f"_m_{c}") for c in cols}, {c: F.col(f"_n_{c}") for c in cols})
    )
    return inner.unionByName(across)
