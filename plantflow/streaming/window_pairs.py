"""Window join of two streams with an exact per-row zero-delay watermark on each.

Rows of both streams wait by device and window. A row counts if its window had not yet been
passed by its own stream's watermark when it arrived, the same rule by which window counts
leave out late rows (see :mod:`plantflow.streaming.watermarked`). A new row is paired with all
rows of the other stream that wait or arrive with it, so each pair comes out once, in the
micro-batch of its later row. A row stops waiting when the other stream's watermark reaches
its window's end, since no row of that stream can count in the window any more.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.operators.ordered import DEFAULT_HOT_ROWS
from plantflow.operators.windows import tag_tumbling
from plantflow.streaming.state import BatchTables
from plantflow.streaming.watermarked import ArrivalOrder, WatermarkedHandler

ACTIONS, STATUS = "actions", "status"
WAITING_SCHEMA = T.StructType(
    [
        T.StructField("deviceid", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("rowtime", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("deviceid", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)
_KEY = ["deviceid", "window_start"]


def both_sides(actions: DataFrame, status: DataFrame, order: dict[str, tuple[str, str]]) -> DataFrame:
    """One stream of both sides' rows: ``side``, ``deviceid``, ``label`` (the action's or the
    device's name), ``rowtime`` and the arrival columns named in ``order``, each given as its
    column in ``actions`` and in ``status``."""
    rows = []
    for i, (side, df, label) in enumerate([(ACTIONS, actions, "event_name"), (STATUS, status, "name")]):
        arrival = [F.col(columns[i]).alias(name) for name, columns in order.items()]
        rows.append(df.select(F.lit(side).alias("side"), "deviceid", F.col(label).alias("label"), "rowtime", *arrival))
    return rows[0].unionByName(rows[1])


def pair_rows(actions: DataFrame, status: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pairs of rows of one device and window of which at least one is ``new``.

    A device with more than ``hot_rows`` actions in a window has them dealt over several tasks,
    and its status rows of that window copied to each.
    """
    busy = actions.groupBy(*_KEY).count().where(F.col("count") > hot_rows)
    # At most one row for every hot_rows actions.
    busy = F.broadcast(busy.select(*_KEY, F.expr(f"int(count div {hot_rows}) + 1").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    actions = actions.join(busy, _KEY, "left").withColumn("part", F.pmod(F.xxhash64("label", "rowtime"), parts).cast("int"))
    status = status.join(busy, _KEY, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    status = status.select(*_KEY, "part", F.col("label").alias("name"), F.col("new").alias("new_status"))
    pairs = actions.join(status, [*_KEY, "part"]).where("new OR new_status")
    return pairs.select(F.col("label").alias("event_name"), "name", "deviceid", "window_start", "window_end")


class WindowPairs:
    """Handler of a ``both_sides`` stream: writes each micro-batch's pairs and the rows that wait."""

    def __init__(self, tables: BatchTables, order: ArrivalOrder, size: str = "10 minutes", hot_rows: int = DEFAULT_HOT_ROWS):
        self.tables, self.size, self.hot_rows = tables, size, hot_rows
        self.watermarks = {side: WatermarkedHandler(tables, order, name=f"{side}_watermark") for side in (ACTIONS, STATUS)}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        rows, seen = {}, {}
        try:
            with self.tables.bound_to(batch.sparkSession):
                for side in (ACTIONS, STATUS):
                    own = batch.where(F.col("side") == side)
                    rows[side], seen[side] = self._counting(own, side, batch_id)
                self.tables.write(pair_rows(rows[ACTIONS], rows[STATUS], self.hot_rows), "pairs", batch_id)
                for side, other in ((ACTIONS, STATUS), (STATUS, ACTIONS)):
                    passed = F.lit(None) if seen[other] is None else F.timestamp_micros(F.lit(seen[other]))
                    waits = F.coalesce(F.col("window_end") > passed, F.lit(True))
                    self.tables.write(rows[side].where(waits).drop("new"), f"{side}_waiting", batch_id)
        finally:
            for df in (*rows.values(), batch):
                df.unpersist()

    def _counting(self, own: DataFrame, side: str, batch_id: int) -> tuple[DataFrame, int | None]:
        """Waiting and ``new`` rows of one side, and the largest event time it has seen."""
        watermark = self.watermarks[side]
        previous = watermark.previous_max(batch_id)
        new = tag_tumbling(watermark.mark(own, previous), "rowtime", self.size)
        in_time = F.coalesce(F.col("watermark") < F.col("window_end"), F.lit(True))
        # A null device matches nothing.
        new = new.where(in_time & F.col("deviceid").isNotNull()).select(*WAITING_SCHEMA.names, F.lit(True).alias("new"))
        waiting = self.tables.read(f"{side}_waiting", batch_id - 1, WAITING_SCHEMA).withColumn("new", F.lit(False))
        return waiting.unionByName(new).persist(StorageLevel.MEMORY_AND_DISK), watermark.advance(own, previous, batch_id)

    def pairs(self) -> DataFrame:
        """All pairs so far."""
        return self.tables.read_all("pairs", PAIR_SCHEMA).drop("batch")
