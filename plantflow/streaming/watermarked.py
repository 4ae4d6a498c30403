"""Event-time operators on a stream with an exact per-row zero-delay watermark.

Spark's own watermark moves only between micro-batches, so which rows it drops depends on how
the input happened to be cut into batches. These operators instead give every row the
watermark it would meet if rows were processed one at a time in arrival order: the largest
event time among all earlier arrivals. Within a micro-batch that is computed with
:func:`plantflow.operators.lateness.with_arrival_watermark`; across batches the largest event
time seen so far is carried as state. The result is the same however the stream is cut into
batches, and a restarted query resumes from the state of its last committed batch.

Each operator is a ``foreachBatch`` handler that writes, per batch id, what the batch emits
and the state it hands on (see :class:`plantflow.streaming.state.BatchTables`):

* window counts: a window is emitted once the watermark reaches its end, after which no row
  can count in it any more; windows still open are carried;
* running count: rows that are not late are released once the watermark has passed their time
  (later rows can no longer tie with them) and counted on top of a per-key carried total;
* pattern: released rows continue each key's sequence from its carried last row.

At the end of a bounded input, :meth:`final` adds what is still open, as if the input's end
advanced the watermark past every row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.functions.time import to_micros
from plantflow.operators.lateness import is_late, with_arrival_watermark
from plantflow.operators.ordered import DEFAULT_HOT_ROWS, consecutive_pairs, running_count
from plantflow.operators.windows import WindowKind, window_counts
from plantflow.streaming.state import BatchTables, KeyedState

WATERMARK_SCHEMA = T.StructType([T.StructField("max_micros", T.LongType())])


@dataclass(frozen=True)
class ArrivalOrder:
    """How rows arrive: a total order of arrival and its slicing (see ``lateness``)."""

    columns: tuple[str, ...]
    slice: Callable[[], Column]


class WatermarkedHandler:
    """Carries the largest event time seen so far from batch to batch, in the table ``name``."""

    def __init__(self, tables: BatchTables, order: ArrivalOrder, time_col: str = "rowtime", name: str = "watermark"):
        self.tables = tables
        self.order = order
        self.time_col = time_col
        self.name = name

    def previous_max(self, batch_id: int) -> int | None:
        row = self.tables.read(self.name, batch_id - 1, WATERMARK_SCHEMA).collect()
        return row[0][0] if row else None

    def mark(self, batch: DataFrame, previous: int | None) -> DataFrame:
        initial = None if previous is None else F.timestamp_micros(F.lit(previous))
        return with_arrival_watermark(
            batch, self.time_col, list(self.order.columns), self.order.slice(), initial
        )

    def _last_batch(self) -> int:
        """Id of the last micro-batch the job ran (-1 before the first)."""
        last = self.tables.read_all(self.name, WATERMARK_SCHEMA).agg(F.max("batch")).collect()[0][0]
        return -1 if last is None else int(last)

    def advance(self, batch: DataFrame, previous: int | None, batch_id: int) -> int | None:
        seen = batch.agg(F.max(to_micros(self.time_col))).collect()[0][0]
        new = max([v for v in (previous, seen) if v is not None], default=None)
        self.tables.write(
            self.tables.spark.createDataFrame([(new,)], WATERMARK_SCHEMA), self.name, batch_id
        )
        return new


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("number_of_results", T.LongType()),
    ]
)


class WindowCounts(WatermarkedHandler):
    """Window counts where each row counts only in windows that end after its watermark."""

    def __init__(
        self,
        tables: BatchTables,
        order: ArrivalOrder,
        kind: WindowKind,
        time_col: str = "rowtime",
        count_col: str | None = None,
    ):
        super().__init__(tables, order, time_col)
        self.kind = kind
        self.count_col = count_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with self.tables.bound_to(batch.sparkSession):
                self._count(batch, batch_id)
        finally:
            batch.unpersist()

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.previous_max(batch_id)
        marked = self.mark(batch, previous)
        counts = window_counts(
            marked, self.time_col, self.kind, count_col=self.count_col, watermark_col="watermark"
        )
        new_max = self.advance(batch, previous, batch_id)
        carried = self.tables.read("open", batch_id - 1, COUNT_SCHEMA)
        merged = (
            carried.unionByName(counts)
            .groupBy("window_start", "window_end")
            .agg(F.sum("number_of_results").cast("bigint").alias("number_of_results"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            if new_max is None:
                closed = F.lit(False)
            else:
                closed = F.col("window_end") <= F.timestamp_micros(F.lit(new_max))
            self.tables.write(merged.where(closed), "emitted", batch_id)
            self.tables.write(merged.where(~closed), "open", batch_id)
        finally:
            merged.unpersist()

    def final(self) -> DataFrame:
        """Every emitted window, plus the windows the end of input closes."""
        emitted = self.tables.read_all("emitted", COUNT_SCHEMA).drop("batch")
        return emitted.unionByName(self.tables.latest("open", COUNT_SCHEMA))


ACTION_ROW_SCHEMA = T.StructType(
    [
        T.StructField("actionid", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("deviceid", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("rowtime", T.TimestampType()),
    ]
)
ACTION_ROW = [f.name for f in ACTION_ROW_SCHEMA.fields]


class _ReleasingHandler(WatermarkedHandler):
    """Keeps rows that are not late and releases them once the watermark passes their time."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with self.tables.bound_to(batch.sparkSession):
                self._step(batch, batch_id)
        finally:
            batch.unpersist()

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def _release(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        previous = self.previous_max(batch_id)
        kept = self.mark(batch, previous).where(~is_late(self.time_col)).select(*ACTION_ROW)
        new_max = self.advance(batch, previous, batch_id)
        pool = self.tables.read("pending", batch_id - 1, ACTION_ROW_SCHEMA).unionByName(kept)
        pool = pool.persist(StorageLevel.MEMORY_AND_DISK)
        if new_max is None:
            passed = F.lit(False)
        else:
            passed = F.col(self.time_col) < F.timestamp_micros(F.lit(new_max))
        self.tables.write(pool.where(~passed), "pending", batch_id)
        return pool.where(passed), pool


RUNNING_SCHEMA = T.StructType(
    [
        T.StructField("actionid", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("deviceid", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("number_of_results_per_device", T.LongType()),
    ]
)
OFFSET_SCHEMA = T.StructType(
    [T.StructField("deviceid", T.LongType()), T.StructField("total", T.LongType())]
)


def _count_on_top(released: DataFrame, totals: DataFrame, hot_rows: int) -> DataFrame:
    out_col = "number_of_results_per_device"
    counted = running_count(released, "deviceid", "rowtime", out_col, hot_rows=hot_rows, carried=totals)
    return counted.select(*RUNNING_SCHEMA.names)


class RunningCount(_ReleasingHandler):
    """Running count of rows per device in event-time order, late rows dropped.

    Each device's count of released rows is keyed state (:class:`KeyedState`): a batch reads
    the totals of the devices it releases rows for and writes only theirs back.
    """

    def __init__(
        self,
        tables: BatchTables,
        order: ArrivalOrder,
        time_col: str = "rowtime",
        snapshot_every: int = 20,
        hot_rows: int = DEFAULT_HOT_ROWS,
    ):
        super().__init__(tables, order, time_col)
        self.hot_rows = hot_rows
        self.totals = KeyedState(tables, "totals", "deviceid", OFFSET_SCHEMA, snapshot_every)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        released, pool = self._release(batch, batch_id)
        try:
            offsets = self.totals.lookup(batch_id, released.select("deviceid"))
            offsets = offsets.persist(StorageLevel.MEMORY_AND_DISK)
            self.tables.write(_count_on_top(released, offsets, self.hot_rows), "emitted", batch_id)
            before = offsets.withColumnRenamed("deviceid", "_odev")
            added = released.groupBy("deviceid").agg(F.count(F.lit(1)).alias("_added"))
            changed = added.join(before, added["deviceid"].eqNullSafe(before["_odev"]), "left").select(
                "deviceid",
                (F.col("_added") + F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("total"),
            )
            self.totals.update(batch_id, changed)
            offsets.unpersist()
        finally:
            pool.unpersist()

    def final(self) -> DataFrame:
        emitted = self.tables.read_all("emitted", RUNNING_SCHEMA).drop("batch")
        last = self._last_batch()
        pending = self.tables.read("pending", last, ACTION_ROW_SCHEMA)
        offsets = self.totals.lookup(last + 1, pending.select("deviceid"))
        return emitted.unionByName(_count_on_top(pending, offsets, self.hot_rows))


PAIR_SCHEMA = T.StructType([T.StructField("aid", T.LongType()), T.StructField("bid", T.LongType())])
PATTERN_ORDER = ["rowtime", "actionid", "deviceid"]
CARRY_SCHEMA = ACTION_ROW_SCHEMA


def _pairs(rows: DataFrame) -> DataFrame:
    return consecutive_pairs(
        rows,
        key="userid",
        order=PATTERN_ORDER,
        first=F.col("deviceid") == 1,
        second=F.col("deviceid") == 2,
        measures={"aid": ("A", "deviceid"), "bid": ("B", "deviceid")},
        time_col="rowtime",
    )


def _last_per_user(rows: DataFrame) -> DataFrame:
    last = F.max(F.struct(*[F.col(c).alias(c) for c in PATTERN_ORDER], "userid", "event_name"))
    key = F.struct(F.col("userid").alias("k"))
    return rows.groupBy(key.alias("_k")).agg(last.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in ACTION_ROW]
    )


class PatternPairs(_ReleasingHandler):
    """Device-1-then-device-2 pairs per user in event-time order, late rows dropped.

    Each user's last released row is keyed state (:class:`KeyedState`): a batch reads the rows
    of the users it releases rows for and writes only theirs back.
    """

    def __init__(self, tables: BatchTables, order: ArrivalOrder, time_col: str = "rowtime", snapshot_every: int = 20):
        super().__init__(tables, order, time_col)
        self.carry = KeyedState(tables, "carry", "userid", CARRY_SCHEMA, snapshot_every)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        released, pool = self._release(batch, batch_id)
        try:
            carried = self.carry.lookup(batch_id, released.select("userid"))
            sequence = carried.unionByName(released).persist(StorageLevel.MEMORY_AND_DISK)
            self.tables.write(_pairs(sequence), "emitted", batch_id)
            self.carry.update(batch_id, _last_per_user(sequence))
            sequence.unpersist()
        finally:
            pool.unpersist()

    def final(self) -> DataFrame:
        emitted = self.tables.read_all("emitted", PAIR_SCHEMA).drop("batch")
        last = self._last_batch()
        pending = self.tables.read("pending", last, ACTION_ROW_SCHEMA)
        carried = self.carry.lookup(last + 1, pending.select("userid"))
        return emitted.unionByName(_pairs(carried.unionByName(pending)))
