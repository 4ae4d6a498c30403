"""Structured Streaming jobs: appends, updating counts, Top-N, changelogs and ingest.

Every job keeps its progress in a checkpoint folder, so a stopped query restarts where it left
off, and writes its output exactly once:

* append-only results use Spark's file sink, whose commit log hides files of a batch that did
  not commit;
* ``foreachBatch`` jobs write one folder per batch id and replace it when Spark retries the
  batch (see :class:`plantflow.streaming.state.BatchTables`).

``run_until_idle`` drives a query with ``availableNow``: it processes everything that has
landed, in as many micro-batches as the source limits allow, and stops.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantflow.operators.ordered import top_n
from plantflow.streaming.state import BatchTables, KeyedState


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Start streaming queries with ``partitions`` shuffle partitions.

    A streaming query copies the session's configuration when it starts; its stateful
    operators pin the number of partitions in the checkpoint at the first start, and adaptive
    execution, which would otherwise coalesce small shuffles, is off inside micro-batches. The
    setting is therefore applied only around ``start()`` and restored at once.
    """
    if partitions is None:
        partitions = spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_until_idle(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, partitions: int | None = None
) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait for it to finish and return it.

    ``partitions`` (default: the cluster's default parallelism) sizes the query's shuffles and
    state; a query restarted from an existing checkpoint keeps the state partitions it began
    with.
    """
    with shuffle_partitions(spark, partitions):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_to_table(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append an append-only stream to a Parquet table, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    return run_until_idle(stream.sparkSession, writer, checkpoint)


def write_stream(
    stream: DataFrame,
    fmt: str,
    checkpoint: str,
    mode: str = "append",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Deliver a stream's rows to any sink Spark offers (``parquet``, ``console``, ...),
    continuously, with progress kept in ``checkpoint``. The caller stops the query."""
    writer = stream.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start(path) if path else writer.start()


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler)
    return run_until_idle(stream.sparkSession, writer, checkpoint)


class UpsertLog:
    """Upserts the changed rows of an updating aggregate into its current result table.

    Used with ``update`` output mode: each micro-batch holds the new values of the keys it
    changed. They are logged under the batch id, and every ``snapshot_every`` batches the
    current table (per key, the row of the latest batch) is written as ``snapshot`` under the
    batch id. A batch in between writes only the keys it changed, and :meth:`current` merges the
    last snapshot with the updates after it. With an interval of 1 the latest snapshot is always
    the complete current result, at the cost of writing all keys in every batch.
    """

    def __init__(self, tables: BatchTables, key: str, schema: T.StructType, snapshot_every: int = 20):
        self.tables = tables
        self.key = key
        self.schema = schema
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.tables.bound_to(batch.sparkSession):
            self.tables.write(batch, "updates", batch_id)
            if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
                self.tables.write(self._merged(upto=batch_id), "snapshot", batch_id)

    def _merged(self, upto: int | None = None) -> DataFrame:
        if upto is not None and self.snapshot_every == 1 and upto > 0:
            last = upto - 1
        else:
            snapshots = self.tables.read_all("snapshot", self.schema)
            if upto is not None:
                snapshots = snapshots.where(F.col("batch") < upto)
            last = snapshots.agg(F.max("batch")).collect()[0][0]
        updates = self.tables.read_all("updates", self.schema)
        if upto is not None:
            updates = updates.where(F.col("batch") <= upto)
        if last is not None:
            base = self.tables.read("snapshot", int(last), self.schema).withColumn(
                "batch", F.lit(int(last)).cast("bigint")
            )
            updates = base.unionByName(updates.where(F.col("batch") > last))
        others = [f.name for f in self.schema.fields if f.name != self.key]
        latest = F.max_by(F.struct(*others), F.col("batch"))
        return (
            updates.groupBy(F.struct(F.col(self.key).alias("k")).alias("_k"))
            .agg(latest.alias("_v"))
            .select(
                *[
                    (F.col("_k.k") if f.name == self.key else F.col(f"_v.{f.name}")).alias(f.name)
                    for f in self.schema.fields
                ]
            )
        )

    def current(self) -> DataFrame:
        return self._merged()


class CountChangelog:
    """Turns an updating count per key into a changelog of inserts and revisions.

    Used with ``update`` output mode on ``groupBy(key).count()``: Spark counts each batch's
    rows per key before the shuffle, so a key holding a large share of the rows adds one row
    per task, and each micro-batch holds the new counts of the keys it changed. Joined with the
    previous version of those keys, a key's first count becomes ``+I`` at version 1 and every
    later one a ``-U`` row with the previous count and a ``+U`` row with the new, both at the
    next version. Changes are appended under the batch id; the per-key versions are handed on
    as keyed state, of which a batch writes the keys it changed, so a retried batch produces the
    same rows.
    """

    def __init__(self, tables: BatchTables, key: str, key_type: T.DataType, count_name: str):
        self.tables = tables
        self.key = key
        self.count_name = count_name
        self.state_schema = T.StructType(
            [
                T.StructField(key, key_type),
                T.StructField("total", T.LongType()),
                T.StructField("version", T.LongType()),
            ]
        )
        self.versions = KeyedState(tables, "versions", key, self.state_schema)
        self.change_schema = T.StructType(
            [
                T.StructField("op", T.StringType()),
                T.StructField("version", T.LongType()),
                T.StructField(key, key_type),
                T.StructField(count_name, T.LongType()),
            ]
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.tables.bound_to(batch.sparkSession):
            self._log(batch, batch_id)

    def _log(self, batch: DataFrame, batch_id: int) -> None:
        k = self.key
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        previous = self.versions.lookup(batch_id, batch)
        new = batch.select(
            F.struct(F.col(k).alias("k")).alias("_k"), k, F.col(self.count_name).alias("_new")
        )
        old = previous.select(
            F.struct(F.col(k).alias("k")).alias("_ok"),
            F.col("total").alias("_old"),
            F.col("version").alias("_ver"),
        )
        joined = new.join(old, F.col("_k") == F.col("_ok"), "left").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            version = (F.coalesce(F.col("_ver"), F.lit(0)) + 1).cast("bigint").alias("version")
            entries = F.when(
                F.col("_old").isNull(),
                F.array(F.struct(F.lit("+I").alias("op"), F.col("_new").alias("n"))),
            ).otherwise(
                F.array(
                    F.struct(F.lit("-U").alias("op"), F.col("_old").alias("n")),
                    F.struct(F.lit("+U").alias("op"), F.col("_new").alias("n")),
                )
            )
            changes = joined.select(version, k, F.explode(entries).alias("_c")).select(
                F.col("_c.op").alias("op"),
                "version",
                k,
                F.col("_c.n").cast("bigint").alias(self.count_name),
            )
            self.tables.write(changes, "changes", batch_id)
            touched = joined.select(k, F.col("_new").cast("bigint").alias("total"), version)
            self.versions.update(batch_id, touched)
        finally:
            joined.unpersist()
            batch.unpersist()

    def changes(self) -> DataFrame:
        return self.tables.read_all("changes", self.change_schema).drop("batch")


def changelog_of_counts(stream: DataFrame, key: str, count_name: str, tables: BatchTables, checkpoint: str) -> DataFrame:
    """Run the changelog of the running count per ``key`` of ``stream``; return all change rows
    (``op, version, key, count_name``)."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    log = CountChangelog(tables, key, stream.schema[key].dataType, count_name)
    foreach_batch(counts, log, checkpoint, mode="update")
    return log.changes()


TOP_SCHEMA_EXTRA = [T.StructField("rownum", T.LongType()), T.StructField("version", T.LongType())]


class TopNLog:
    """The first ``n`` rows of a stream by a total order, kept across micro-batches.

    Each micro-batch's own top ``n`` (a per-task top-n and a merge, never a sort of the batch)
    is merged with the stored top ``n`` of the previous batch and ranked again; the result is
    stored under the batch id, so a retried batch recomputes the same ranks. Every rank whose
    row changed is also logged as a change: ``+I`` the first time a rank is filled, then a
    ``-U`` row with the row that held it and a ``+U`` row with the row that now holds it.
    """

    def __init__(self, tables: BatchTables, n: int, row_schema: T.StructType, order: Callable[[], list]):
        self.tables = tables
        self.n = n
        self.row_schema = row_schema
        self.order = order
        self.top_schema = T.StructType(list(row_schema.fields) + TOP_SCHEMA_EXTRA)
        self.change_schema = T.StructType(
            [T.StructField("op", T.StringType()), T.StructField("version", T.LongType())]
            + list(row_schema.fields)
            + [T.StructField("rownum", T.LongType())]
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.tables.bound_to(batch.sparkSession):
            self._rank(batch, batch_id)

    def _rank(self, batch: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.row_schema.fields]
        previous = self.tables.read("top", batch_id - 1, self.top_schema)
        candidates = previous.select(*cols).unionByName(batch.select(*cols).orderBy(*self.order()).limit(self.n))
        ranked = top_n(candidates, self.n, self.order(), "rownum")
        old = previous.select(
            "rownum", "version", F.struct(*cols).alias("_old")
        )
        joined = ranked.select("rownum", F.struct(*cols).alias("_new")).join(old, "rownum", "left")
        joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            same = F.coalesce(F.col("_old").eqNullSafe(F.col("_new")), F.lit(False))
            changed = joined.where(~same)
            version = F.coalesce(F.col("version"), F.lit(0)) + F.lit(1)
            kept = joined.select(
                *[F.col(f"_new.{c}").alias(c) for c in cols],
                "rownum",
                F.when(~same, version)
                .otherwise(F.col("version"))
                .cast("bigint")
                .alias("version"),
            )
            inserted = changed.where(F.col("_old").isNull()).select(
                F.lit("+I").alias("op"), version.cast("bigint").alias("version"),
                *[F.col(f"_new.{c}").alias(c) for c in cols], "rownum",
            )
            before = changed.where(F.col("_old").isNotNull()).select(
                F.lit("-U").alias("op"), version.cast("bigint").alias("version"),
                *[F.col(f"_old.{c}").alias(c) for c in cols], "rownum",
            )
            after = changed.where(F.col("_old").isNotNull()).select(
                F.lit("+U").alias("op"), version.cast("bigint").alias("version"),
                *[F.col(f"_new.{c}").alias(c) for c in cols], "rownum",
            )
            self.tables.write(inserted.unionByName(before).unionByName(after), "changes", batch_id)
            self.tables.write(kept, "top", batch_id)
        finally:
            joined.unpersist()

    def current(self) -> DataFrame:
        cols = [f.name for f in self.row_schema.fields]
        return self.tables.latest("top", self.top_schema).select(*cols, "rownum")

    def changes(self) -> DataFrame:
        return self.tables.read_all("changes", self.change_schema).drop("batch")


class SplitToTables:
    """Writes a decoded micro-batch as typed rows (``table``) and rejects (``quarantine``).

    ``decode`` returns the batch with a ``reason`` column that is null for accepted rows; it is
    evaluated once per batch for both outputs.
    """

    def __init__(
        self,
        tables: BatchTables,
        decode: Callable[[DataFrame], DataFrame],
        accepted_cols: list[str],
        rejected_cols: list[str],
        then: Callable[[DataFrame, int], None] | None = None,
    ):
        self.tables = tables
        self.decode = decode
        self.accepted_cols = accepted_cols
        self.rejected_cols = rejected_cols
        self.then = then

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.tables.bound_to(batch.sparkSession):
            self._split(batch, batch_id)

    def _split(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.decode(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = decoded.where(F.col("reason").isNull()).select(*self.accepted_cols)
            rejected = decoded.where(F.col("reason").isNotNull()).select(*self.rejected_cols)
            self.tables.write(rejected, "quarantine", batch_id)
            if self.then is None:
                self.tables.write(accepted, "table", batch_id)
            else:
                self.then(accepted, batch_id)
        finally:
            decoded.unpersist()

    def table(self, schema: T.StructType) -> DataFrame:
        return self.tables.read_all("table", schema).drop("batch")

    def quarantine(self, schema: T.StructType) -> DataFrame:
        return self.tables.read_all("quarantine", schema).drop("batch")

