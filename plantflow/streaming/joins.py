"""Stream-stream joins of actions with the device-status history.

The regular and interval joins keep every row of both sides, because any old status row can still
match a future action, and they read both streams without a watermark so that no row is ever
dropped as late.

:class:`HistoryPairs` keeps the rows as tables and pairs each micro-batch with them in batch joins,
which hold no state in memory and split a busy device over several tasks. It suits large
micro-batches: each of them scans the rows before it.

``stream_regular_join`` and ``stream_interval_join`` give a stream for any sink and keep the rows in
Spark's state store, for a steady flow of small micro-batches. State can't be rebalanced as a batch
join's partitions can, so each device's actions are spread over ``salts`` state partitions and its
status rows are copied to each: one busy device never fills a single task. The window join is in
:mod:`plantflow.streaming.window_pairs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.operators.joins import JOIN_COLUMNS, interval_join, regular_join
from plantflow.streaming.state import BATCH_COL, BatchTables

#: Parts that a device's actions are spread over; its status rows are kept once in each. A
#: checkpoint holds for the number it was begun with.
SALTS = 8


def _salted_join(join: Callable[..., DataFrame], actions: DataFrame, status: DataFrame, salts: int) -> DataFrame:
    """``join`` on device and salt. Null devices match nothing, so they go before the join."""
    known = F.col("deviceid").isNotNull()
    part = F.pmod(F.xxhash64("rowtime", "event_name"), F.lit(salts)).cast("int")
    copies = F.explode(F.array(*[F.lit(i) for i in range(salts)]))
    device = F.struct("deviceid", "salt")
    actions = actions.where(known).withColumn("salt", part).withColumn("device", device)
    status = status.where(known).withColumn("salt", copies).withColumn("device", device)
    return join(actions, status, key="device").select("device.deviceid", *JOIN_COLUMNS[1:])


def stream_regular_join(actions: DataFrame, status: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every action with every status row of its device, whenever either arrives."""
    return _salted_join(regular_join, actions, status, salts)


def stream_interval_join(actions: DataFrame, status: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every action with the status rows of its device at or before it."""
    return _salted_join(interval_join, actions, status, salts)


ROW_SCHEMA = T.StructType(
    [
        T.StructField("deviceid", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rowtime", T.TimestampType()),
        T.StructField("is_action", T.BooleanType()),
    ]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("deviceid", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("device_status_time", T.TimestampType()),
    ]
)

#: A join gives many more rows than it reads, so its tasks are cut smaller than Spark would by what
#: they read; else a few long tasks leave most cores idle.
PAIR_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def history_rows(actions: DataFrame, status: DataFrame) -> DataFrame:
    """One stream of both sides' rows, as :class:`HistoryPairs` takes them."""
    actions = actions.select("deviceid", "event_name", "rowtime", F.lit(True).alias("is_action"))
    status = status.select("deviceid", "name", "status", "rowtime", F.lit(False).alias("is_action"))
    return actions.unionByName(status, allowMissingColumns=True).select(*ROW_SCHEMA.names)


class HistoryPairs:
    """Handler of a ``history_rows`` stream: writes the pairs that each micro-batch completes.

    A batch's actions are joined with all status rows so far, and its status rows with the actions
    of earlier batches, so each pair comes out once. ``join`` is a join of :mod:`plantflow.operators.joins`.
    """

    def __init__(self, tables: BatchTables, join: Callable[..., DataFrame]):
        self.tables, self.join = tables, join

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Null devices match nothing.
        self.tables.write(batch.where("deviceid IS NOT NULL"), "rows", batch_id)
        # Read by the job's own session: in that of a micro-batch, Spark can't split a busy device.
        rows = self.tables.read_all("rows", ROW_SCHEMA)
        new, old = rows.where(F.col(BATCH_COL) == batch_id), rows.where(F.col(BATCH_COL) < batch_id)
        so_far = rows.where(F.col(BATCH_COL) <= batch_id)
        pairs = self.join(new.where("is_action"), so_far.where("NOT is_action"))
        if batch_id:
            pairs = pairs.unionByName(self.join(old.where("is_action"), new.where("NOT is_action")))
        self.tables.write(pairs, "pairs", batch_id, **PAIR_SETTINGS)

    def pairs(self) -> DataFrame:
        """All pairs so far."""
        return self.tables.read_all("pairs", PAIR_SCHEMA).drop(BATCH_COL)
