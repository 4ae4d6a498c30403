"""Queries that read the broker's message log as a stream, with the live source's rules.

Messages are taken in ``msg_id`` (log offset) order. Payloads of the action and status topics
are decoded with :func:`plantflow.sources.topic_log.decode_messages`; rejected messages go to a
quarantine. Every accepted message counts once under its own ``msg_id``, so a redelivered
message counts again. Event-time queries give each row the watermark it meets in offset order:
the largest event time among accepted messages of the same topic with a smaller offset.

Each function takes ``(spark, data_dir)``, runs a streaming job with its checkpoint and outputs
in a new job folder, and returns the final result table; the ``*_stream`` helpers take the log
stream and a :class:`Job` so that a job can be resumed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.operators.joins import interval_join, regular_join
from plantflow.operators.lateness import arrival_slice_by_offset
from plantflow.operators.windows import WindowKind
from plantflow.plans import catalog
from plantflow.plans.stream_queries import GROUP_SCHEMA, HAVING_SCHEMA, Job, history_join_stream
from plantflow.schemas import ACTION, ACTION_TOPIC, STATUS, STATUS_TOPIC, RecordLayout
from plantflow.sources.tables import action_view, spread, table_path
from plantflow.sources.topic_log import decode_messages, select_topic
from plantflow.streaming import jobs
from plantflow.streaming.sources import parquet_stream
from plantflow.streaming.state import BatchTables
from plantflow.streaming.watermarked import (
    ACTION_ROW_SCHEMA,
    ArrivalOrder,
    PatternPairs,
    RunningCount,
    WindowCounts,
)
from plantflow.streaming.window_pairs import WindowPairs, both_sides

# Messages arrive in log-offset order.
LOG_ARRIVAL = ArrivalOrder(("msg_id",), lambda: arrival_slice_by_offset("msg_id"))

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("reason", T.StringType())]
)


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log landing at ``source`` (a table or folder) as a stream."""
    return parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_stream(spark, table_path(data_dir, "topic_messages"))


def _decoder(layout: RecordLayout, topic: str) -> Callable[[DataFrame], DataFrame]:
    def decode(messages: DataFrame) -> DataFrame:
        return decode_messages(select_topic(messages, topic), layout, ["msg_id"])

    return decode


def decoded_stream(log: DataFrame, layout: RecordLayout, topic: str) -> DataFrame:
    """Accepted rows of one topic, decoded inside the stream (for Spark's stateful operators)."""
    decoded = _decoder(layout, topic)(log)
    return decoded.where(F.col("reason").isNull()).select("msg_id", *layout.names, "rowtime")


def quarantine_stream(log: DataFrame, topics: list[tuple[RecordLayout, str]], job: Job) -> DataFrame:
    """Append the rejected messages of ``topics`` (layout, topic name) to
    ``job.root/quarantine`` in one streaming query; return the quarantine."""
    bad = None
    for layout, topic in topics:
        decoded = _decoder(layout, topic)(log)
        part = decoded.where(F.col("reason").isNotNull()).select("msg_id", "reason")
        bad = part if bad is None else bad.unionByName(part)
    path = os.path.join(job.root, "quarantine")
    jobs.append_to_table(bad, path, os.path.join(job.root, "quarantine-checkpoint"))
    return log.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(path)


class _Decoded:
    """Decodes each micro-batch of action messages, quarantines rejects, then hands the
    accepted rows to ``inner``."""

    def __init__(self, tables: BatchTables, inner: Callable[[DataFrame, int], None]):
        self.split = jobs.SplitToTables(
            tables,
            lambda messages: decode_messages(spread(messages), ACTION, ["msg_id"]),
            ["msg_id", *ACTION.names, "rowtime"],
            ["msg_id", "reason"],
            then=inner,
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.split(batch, batch_id)


class _PerBatch:
    """Writes ``fn`` of each micro-batch's rows as that batch's result."""

    def __init__(self, tables: BatchTables, fn: Callable[[DataFrame], DataFrame]):
        self.tables = tables
        self.fn = fn

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.write(self.fn(batch), "result", batch_id)


def _run(log: DataFrame, job: Job, inner) -> None:
    # Outside the micro-batch, the topic and the columns reach the scan.
    messages = select_topic(log, ACTION_TOPIC).select("msg_id", "payload")
    jobs.foreach_batch(messages, _Decoded(job.tables, inner), job.checkpoint)


def append_query_stream(spark: SparkSession, log: DataFrame, job: Job, fn, schema: T.StructType) -> DataFrame:
    _run(log, job, _PerBatch(job.tables, fn))
    return job.tables.read_all("result", schema).drop("batch")


PROJECTION_SCHEMA = T.StructType([T.StructField("event_name", T.StringType())])


def live_projection(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Action names from the message log."""
    return append_query_stream(
        spark, _log(spark, data_dir), job or Job(spark, "live_projection"), catalog.projection, PROJECTION_SCHEMA
    )


def live_where_filter(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Actions of user 1 from the message log."""
    return append_query_stream(
        spark,
        _log(spark, data_dir),
        job or Job(spark, "live_where_filter"),
        lambda rows: catalog.where_filter(action_view(rows)),
        ACTION_ROW_SCHEMA,
    )


def window_counts_stream(spark: SparkSession, log: DataFrame, kind: WindowKind, job: Job) -> DataFrame:
    handler = WindowCounts(job.tables, LOG_ARRIVAL, kind)
    _run(log, job, handler)
    return handler.final()


def live_tumbling_window(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Ten-minute window counts from the message log, late rows dropped by offset order."""
    kind = WindowKind.tumbling(catalog.WINDOW_SIZE)
    return window_counts_stream(spark, _log(spark, data_dir), kind, job or Job(spark, "live_tumbling_window"))


def live_window_aggregation(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """The second, identical window count from the message log."""
    kind = WindowKind.tumbling(catalog.WINDOW_SIZE)
    return window_counts_stream(spark, _log(spark, data_dir), kind, job or Job(spark, "live_window_aggregation"))


def live_hopping_window(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Hopping window counts from the message log."""
    kind = WindowKind.hopping(catalog.WINDOW_SIZE, catalog.HOP_SLIDE)
    return window_counts_stream(spark, _log(spark, data_dir), kind, job or Job(spark, "live_hopping_window"))


def live_cumulate_window(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Cumulating window counts from the message log."""
    kind = WindowKind.cumulating(catalog.WINDOW_SIZE, catalog.CUMULATE_STEP)
    return window_counts_stream(spark, _log(spark, data_dir), kind, job or Job(spark, "live_cumulate_window"))


def over_aggregation_stream(spark: SparkSession, log: DataFrame, job: Job) -> DataFrame:
    handler = RunningCount(job.tables, LOG_ARRIVAL)
    _run(log, job, handler)
    return handler.final()


def live_over_aggregation(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Running count per device from the message log, late rows dropped."""
    return over_aggregation_stream(spark, _log(spark, data_dir), job or Job(spark, "live_over_aggregation"))


def pattern_stream(spark: SparkSession, log: DataFrame, job: Job) -> DataFrame:
    handler = PatternPairs(job.tables, LOG_ARRIVAL)
    _run(log, job, handler)
    return handler.final()


def live_pattern_recognition(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Device-1-then-device-2 pairs per user from the message log, late rows dropped."""
    return pattern_stream(spark, _log(spark, data_dir), job or Job(spark, "live_pattern_recognition"))


def top_n_stream(spark: SparkSession, log: DataFrame, job: Job) -> jobs.TopNLog:
    top = jobs.TopNLog(job.tables, catalog.TOP_N, ACTION_ROW_SCHEMA, catalog.top_n_order)
    _run(log, job, lambda rows, batch_id: top(action_view(rows), batch_id))
    return top


def live_top_n(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """The two latest actions from the message log, as an updating result."""
    return top_n_stream(spark, _log(spark, data_dir), job or Job(spark, "live_top_n")).current()


def _updating(spark: SparkSession, log: DataFrame, job: Job, query, key: str, schema: T.StructType) -> DataFrame:
    quarantine_stream(log, [(ACTION, ACTION_TOPIC)], job)
    counts = query(decoded_stream(log, ACTION, ACTION_TOPIC))
    upserts = jobs.UpsertLog(job.tables, key, schema)
    jobs.foreach_batch(counts.select(*[f.name for f in schema.fields]), upserts, job.checkpoint, mode="update")
    return upserts.current()


def live_group_aggregation(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Current count of actions per user from the message log."""
    current = _updating(
        spark, _log(spark, data_dir), job or Job(spark, "live_group_aggregation"),
        catalog.group_aggregation, "userid", GROUP_SCHEMA,
    )
    return current.select("number_of_results_per_user", "userid")


def live_having_filter(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Current count of actions per device above 1 from the message log."""
    return _updating(
        spark, _log(spark, data_dir), job or Job(spark, "live_having_filter"),
        catalog.having_filter, "deviceid", HAVING_SCHEMA,
    )


def _joined(spark: SparkSession, data_dir: str, name: str, join, job: Job | None = None) -> DataFrame:
    job = job or Job(spark, name)
    log = _log(spark, data_dir)
    quarantine_stream(log, [(ACTION, ACTION_TOPIC), (STATUS, STATUS_TOPIC)], job)
    actions = decoded_stream(log, ACTION, ACTION_TOPIC)
    status = decoded_stream(_log(spark, data_dir), STATUS, STATUS_TOPIC)
    return history_join_stream(actions, status, join, job)


def live_regular_join(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Actions and all status rows of their device, both topics read as unbounded streams."""
    return _joined(spark, data_dir, "live_regular_join", regular_join, job)


def live_interval_join(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Actions and earlier-or-equal status rows of their device, from the message log."""
    return _joined(spark, data_dir, "live_interval_join", interval_join, job)


def window_join_stream(log: DataFrame, job: Job) -> DataFrame:
    quarantine_stream(log, [(ACTION, ACTION_TOPIC), (STATUS, STATUS_TOPIC)], job)
    actions, status = decoded_stream(log, ACTION, ACTION_TOPIC), decoded_stream(log, STATUS, STATUS_TOPIC)
    handler = WindowPairs(job.tables, LOG_ARRIVAL)
    jobs.foreach_batch(both_sides(actions, status, {"msg_id": ("msg_id", "msg_id")}), handler, job.checkpoint)
    return handler.pairs()


def live_window_join(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Actions and status rows of one device in the same ten-minute window, from the two topics.
    A row is left out if its own topic's zero-delay watermark had reached the end of its window."""
    return window_join_stream(_log(spark, data_dir), job or Job(spark, "live_window_join"))


def run_live_query(spark: SparkSession, data_dir: str, name: str, job: Job | None = None) -> DataFrame:
    """Run one of the fourteen named queries on the message log, chosen case-insensitively.

    Passing the same ``job`` again resumes it from its checkpoint and state, so calling this
    repeatedly follows the log as it grows."""
    key = name.lower()
    table = {
        "projection": live_projection,
        "tumblingwindow": live_tumbling_window,
        "hoppingwindow": live_hopping_window,
        "cumulatewindow": live_cumulate_window,
        "groupaggregation": live_group_aggregation,
        "windowaggregation": live_window_aggregation,
        "overaggregation": live_over_aggregation,
        "regularjoin": live_regular_join,
        "intervaljoin": live_interval_join,
        "windowjoin": live_window_join,
        "wherefilter": live_where_filter,
        "havingfilter": live_having_filter,
        "topnfilter": live_top_n,
        "patternrecognition": live_pattern_recognition,
    }
    if key not in table:
        raise ValueError(f"unknown query {name!r}; choose one of {', '.join(sorted(table))}")
    return table[key](spark, data_dir, job)


# -- DuckDB statements of the same results -------------------------------------------------


def _statements():
    from plantflow.plans import log_queries as lq
    from plantflow.plans import stream_queries as sq
    from plantflow.plans import table_queries as tq

    a, d = lq.ACCEPTED_ACTION_MESSAGES_SQL, lq.ACCEPTED_STATUS_MESSAGES_SQL
    # Accepted actions with the watermark each meets in log-offset order.
    marked = sq.marked_sql(a, "msg_id")
    return {
        "projection": tq.projection_sql(a),
        "where_filter": tq.where_filter_sql(a),
        "group_aggregation": tq.group_aggregation_sql(a),
        "having_filter": tq.having_filter_sql(a),
        "top_n": tq.top_n_sql(a),
        "regular_join": tq.regular_join_sql(a, d),
        "interval_join": tq.interval_join_sql(a, d),
        "tumbling_window": sq.tumbling_late_sql(marked),
        "hopping_window": sq.hopping_late_sql(marked),
        "cumulate_window": sq.cumulate_late_sql(marked),
        "over_aggregation": sq.over_late_sql(marked),
        "pattern_recognition": sq.pattern_late_sql(marked),
        "window_join": sq.window_join_late_sql(marked, sq.marked_sql(d, "msg_id")),
    }


_SQL = _statements()
LIVE_PROJECTION_SQL = _SQL["projection"]
LIVE_WHERE_FILTER_SQL = _SQL["where_filter"]
LIVE_GROUP_AGGREGATION_SQL = _SQL["group_aggregation"]
LIVE_HAVING_FILTER_SQL = _SQL["having_filter"]
LIVE_TOP_N_SQL = _SQL["top_n"]
LIVE_REGULAR_JOIN_SQL = _SQL["regular_join"]
LIVE_INTERVAL_JOIN_SQL = _SQL["interval_join"]
LIVE_TUMBLING_WINDOW_SQL = _SQL["tumbling_window"]
LIVE_WINDOW_AGGREGATION_SQL = _SQL["tumbling_window"]
LIVE_HOPPING_WINDOW_SQL = _SQL["hopping_window"]
LIVE_CUMULATE_WINDOW_SQL = _SQL["cumulate_window"]
LIVE_OVER_AGGREGATION_SQL = _SQL["over_aggregation"]
LIVE_PATTERN_RECOGNITION_SQL = _SQL["pattern_recognition"]
LIVE_WINDOW_JOIN_SQL = _SQL["window_join"]
