"""Per-micro-batch tables for ``foreachBatch`` jobs: idempotent writes and carried state.

A ``foreachBatch`` job writes everything a micro-batch produces under a folder named after the
batch id, replacing that folder if it exists. A batch that Spark retries after a failure
(same id, same input offsets from the checkpoint) therefore replaces its own earlier output
instead of adding to it, which makes the output exactly-once. State that one batch hands to the
next (an open window, a running total, a watermark) is written the same way and read back by
the next batch id, so a restart resumes from the last committed batch.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COL = "batch"
#: Timestamps are stored as microseconds: Spark's default, a 96-bit form for old readers, takes
#: longer to write and to read.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextmanager
def session_settings(session: SparkSession, settings: dict[str, str]):
    """Let ``settings`` hold in ``session`` inside the block."""
    before = {key: session.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            session.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            session.conf.set(key, value)


class BatchTables:
    """Folders ``root/<name>/batch=<id>`` holding one table per name and micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @contextmanager
    def bound_to(self, session: SparkSession):
        """Read state through ``session`` (a micro-batch's own session) inside the block, so
        that state joins the batch's plans with the same settings."""
        before = self.spark
        self.spark = session
        try:
            yield self
        finally:
            self.spark = before

    def path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"{BATCH_COL}={batch_id}")

    def write(self, df: DataFrame, name: str, batch_id: int, **settings: str) -> None:
        """Write (or replace) table ``name`` of batch ``batch_id``, with Spark settings that hold
        for this one write."""
        with session_settings(df.sparkSession, WRITE_SETTINGS | settings):
            df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """Table ``name`` of batch ``batch_id``; empty when that batch wrote none."""
        path = self.path(name, batch_id)
        if batch_id < 0 or not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of every batch, with the batch id in column ``batch``."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        path = os.path.join(self.root, name)
        if not self._exists(path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)

    def latest(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of the last batch that wrote it."""
        everything = self.read_all(name, schema)
        last = everything.agg({BATCH_COL: "max"}).collect()[0][0]
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.read(name, int(last), schema)


class KeyedState:
    """Per-key state of a ``foreachBatch`` job, written as deltas with periodic snapshots.

    Batch ``b`` writes only the keys it changed (``<name>_delta``); every ``snapshot_every``
    batches the whole state is written once (``<name>_snapshot``). The state as of the end of
    batch ``b`` is the last snapshot at or before ``b`` overlaid with the deltas after it, so
    a batch writes state in proportion to the keys it touched, and reads only those keys.
    Snapshot batch ids follow from the batch id alone, so a restarted job finds them without
    listing folders.
    """

    def __init__(self, tables: BatchTables, name: str, key: str, schema: T.StructType, snapshot_every: int = 20):
        self.tables = tables
        self.name = name
        self.key = key
        self.schema = schema
        self.every = snapshot_every

    def _snapshot_id(self, batch_id: int) -> int:
        """The last batch id at or before ``batch_id`` that writes a snapshot (-1 if none)."""
        return ((batch_id + 1) // self.every) * self.every - 1

    def _rows(self, batch_id: int, snapshot: int) -> DataFrame:
        """Snapshot ``snapshot`` and the deltas after it up to ``batch_id``, each row with the
        batch that wrote it."""
        from pyspark.sql import functions as F

        rows = self.tables.read(f"{self.name}_snapshot", snapshot, self.schema).withColumn(
            "_at", F.lit(snapshot)
        )
        for b in range(snapshot + 1, batch_id + 1):
            delta = self.tables.read(f"{self.name}_delta", b, self.schema).withColumn("_at", F.lit(b))
            rows = rows.unionByName(delta)
        return rows

    def _latest(self, rows: DataFrame) -> DataFrame:
        from pyspark.sql import functions as F

        others = [f.name for f in self.schema.fields if f.name != self.key]
        return (
            rows.groupBy(F.struct(F.col(self.key).alias("k")).alias("_sk"))
            .agg(F.max_by(F.struct(*others), F.col("_at")).alias("_v"))
            .select(
                *[
                    (F.col("_sk.k") if f.name == self.key else F.col(f"_v.{f.name}")).alias(f.name)
                    for f in self.schema.fields
                ]
            )
        )

    def lookup(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """State rows, as left by the batches before ``batch_id``, of the keys in ``keys``."""
        from pyspark.sql import functions as F

        rows = self._rows(batch_id - 1, self._snapshot_id(batch_id - 1))
        wanted = keys.select(F.struct(F.col(self.key).alias("k")).alias("_wk")).distinct()
        rows = rows.join(wanted, F.struct(F.col(self.key).alias("k")) == F.col("_wk"), "left_semi")
        return self._latest(rows)

    def update(self, batch_id: int, changed: DataFrame) -> None:
        """Record the new rows of the keys batch ``batch_id`` changed."""
        self.tables.write(changed, f"{self.name}_delta", batch_id)
        if self._snapshot_id(batch_id) == batch_id:
            rows = self._rows(batch_id, self._snapshot_id(batch_id - 1))
            self.tables.write(self._latest(rows), f"{self.name}_snapshot", batch_id)

    def current(self, batch_id: int) -> DataFrame:
        """The whole state after batch ``batch_id``."""
        return self._latest(self._rows(batch_id, self._snapshot_id(batch_id)))
