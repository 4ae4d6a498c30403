"""Queries that read the typed tables as streams, in arrival (``received_at``) order.

Each function takes ``(spark, data_dir)``, runs a Structured Streaming job over everything
that has landed, with its checkpoint and outputs in a new job folder, and returns the job's
final result table. Passing the same :class:`Job` again resumes from its checkpoint.

Event-time queries give every row the watermark it meets in arrival order (the largest event
time that arrived before it), so their results do not depend on how the stream is cut into
micro-batches; see :mod:`plantflow.streaming.watermarked`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.functions.time import from_micros, to_micros
from plantflow.operators.joins import interval_join, regular_join
from plantflow.operators.lateness import arrival_slice_by_offset, arrival_slice_by_time, late_rows
from plantflow.operators.windows import WindowKind
from plantflow.plans import catalog
from plantflow.plans.storage import job_dir
from plantflow.sources.tables import action_view, device_actions, table_path, with_rowtime
from plantflow.streaming import jobs
from plantflow.streaming.joins import HistoryPairs, history_rows
from plantflow.streaming.sources import parquet_stream
from plantflow.streaming.state import BatchTables
from plantflow.streaming.watermarked import (
    ACTION_ROW,
    ACTION_ROW_SCHEMA,
    ArrivalOrder,
    PatternPairs,
    RunningCount,
    WindowCounts,
)
from plantflow.streaming.window_pairs import WindowPairs, both_sides

# Rows of the typed tables arrive in received_at order, ties broken by actionid.
TABLE_ARRIVAL = ArrivalOrder(("received_at", "actionid"), lambda: arrival_slice_by_time("received_at"))


class Job:
    """Folders of one streaming job: checkpoint, per-batch tables and the result table."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or job_dir(spark, name)
        self.checkpoint = os.path.join(self.root, "checkpoint")
        self.result = os.path.join(self.root, "result")
        self.tables = BatchTables(spark, os.path.join(self.root, "batches"))


def action_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Device actions landing at ``source`` (a table or folder) as a stream, with ``rowtime``."""
    return with_rowtime(parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger))


def status_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Device status rows landing at ``source`` as a stream, with ``rowtime``."""
    return with_rowtime(parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger))


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return action_stream(spark, table_path(data_dir, "device_actions"))


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_stream(spark, table_path(data_dir, "device_status"))


def _append(spark: SparkSession, stream: DataFrame, job: Job) -> DataFrame:
    jobs.append_to_table(stream, job.result, job.checkpoint)
    return spark.read.parquet(job.result)


# -- append-only results ---------------------------------------------------------------


def where_filter_stream(spark: SparkSession, actions: DataFrame, job: Job) -> DataFrame:
    return _append(spark, catalog.where_filter(action_view(actions)), job)


def stream_where_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of user 1, appended continuously; late rows included."""
    return where_filter_stream(spark, _actions(spark, data_dir), Job(spark, "stream_where_filter"))


def projection_stream(spark: SparkSession, actions: DataFrame, job: Job) -> DataFrame:
    return _append(spark, catalog.projection(actions), job)


def stream_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action name of every arriving action."""
    return projection_stream(spark, _actions(spark, data_dir), Job(spark, "stream_projection"))


def history_join_stream(actions: DataFrame, status: DataFrame, join: Callable[..., DataFrame], job: Job) -> DataFrame:
    """Pairs of the two streams by ``join``, ``regular_join`` or ``interval_join``, whenever either row arrives."""
    handler = HistoryPairs(job.tables, join)
    jobs.foreach_batch(history_rows(actions, status), handler, job.checkpoint)
    return handler.pairs()


def stream_regular_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions paired with all status rows of their device, both read as unbounded streams."""
    job = Job(spark, "stream_regular_join")
    return history_join_stream(_actions(spark, data_dir), _status(spark, data_dir), regular_join, job)


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions paired with earlier-or-equal status rows of their device, as streams."""
    job = Job(spark, "stream_interval_join")
    return history_join_stream(_actions(spark, data_dir), _status(spark, data_dir), interval_join, job)


# -- exact-watermark event-time operators ----------------------------------------------


def window_counts_stream(spark: SparkSession, actions: DataFrame, kind: WindowKind, job: Job, order: ArrivalOrder = TABLE_ARRIVAL) -> DataFrame:
    handler = WindowCounts(job.tables, order, kind)
    jobs.foreach_batch(actions.select("rowtime", *order.columns), handler, job.checkpoint)
    return handler.final()


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute window counts; a row whose watermark has reached its window's end is late."""
    kind = WindowKind.tumbling(catalog.WINDOW_SIZE)
    return window_counts_stream(spark, _actions(spark, data_dir), kind, Job(spark, "stream_tumbling_window"))


def stream_hopping_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hopping window counts (ten minutes, five-minute slide), each window decided separately."""
    kind = WindowKind.hopping(catalog.WINDOW_SIZE, catalog.HOP_SLIDE)
    return window_counts_stream(spark, _actions(spark, data_dir), kind, Job(spark, "stream_hopping_window"))


def stream_cumulate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulating window counts (ten minutes in two-minute steps), each step decided separately."""
    kind = WindowKind.cumulating(catalog.WINDOW_SIZE, catalog.CUMULATE_STEP)
    return window_counts_stream(spark, _actions(spark, data_dir), kind, Job(spark, "stream_cumulate_window"))


def over_aggregation_stream(spark: SparkSession, actions: DataFrame, job: Job, order: ArrivalOrder = TABLE_ARRIVAL) -> DataFrame:
    handler = RunningCount(job.tables, order)
    jobs.foreach_batch(actions.select(*dict.fromkeys([*ACTION_ROW, *order.columns])), handler, job.checkpoint)
    return handler.final()


def stream_over_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per device of the rows that are not late, in event-time order."""
    return over_aggregation_stream(spark, _actions(spark, data_dir), Job(spark, "stream_over_aggregation"))


def pattern_stream(spark: SparkSession, actions: DataFrame, job: Job, order: ArrivalOrder = TABLE_ARRIVAL) -> DataFrame:
    handler = PatternPairs(job.tables, order)
    jobs.foreach_batch(actions.select(*dict.fromkeys([*ACTION_ROW, *order.columns])), handler, job.checkpoint)
    return handler.final()


def stream_pattern_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-1-then-device-2 pairs per user among the rows that are not late."""
    return pattern_stream(spark, _actions(spark, data_dir), Job(spark, "stream_pattern_recognition"))


def window_join_stream(actions: DataFrame, status: DataFrame, job: Job) -> DataFrame:
    """Pairs of the two streams; rows of either arrive in ``received_at`` order, those that
    arrive at one instant by action or device id."""
    order = {"received_at": ("received_at", "received_at"), "id": ("actionid", "deviceid")}
    handler = WindowPairs(job.tables, ArrivalOrder(tuple(order), lambda: arrival_slice_by_time("received_at")))
    jobs.foreach_batch(both_sides(actions, status, order), handler, job.checkpoint)
    return handler.pairs()


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and status rows of one device in the same ten-minute window, both read as
    streams. A row is left out if its own stream's zero-delay watermark had reached the end of
    its window when it arrived."""
    return window_join_stream(_actions(spark, data_dir), _status(spark, data_dir), Job(spark, "stream_window_join"))


LATE_COLUMNS = ["actionid", "deviceid", "rowtime", "received_at", "watermark", "lateness_ms"]

LATE_ACTIONS_SQL = """
SELECT actionid, deviceid, rt AS rowtime, timezone('UTC', received_at) AS received_at,
       w AS watermark, epoch_ms(w) - epoch_ms(rt) AS lateness_ms
FROM (SELECT *, max(rt) OVER (ORDER BY received_at, actionid, rt
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
      FROM (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_actions))
WHERE rt < w
"""


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows that a zero-delay watermark in arrival order makes late, with the watermark
    each met and by how many milliseconds it was behind."""
    late = late_rows(
        device_actions(spark, data_dir),
        "rowtime",
        list(TABLE_ARRIVAL.columns),
        TABLE_ARRIVAL.slice(),
    )
    return late.select(*LATE_COLUMNS)


LATE_STATUS_COLUMNS = ["deviceid", "status", "rowtime", "received_at", "watermark", "lateness_ms"]

# Status rows arrive in received_at order; rows arriving at the same instant are ordered by
# device id and event time, which makes the order total up to exact copies.
STATUS_ARRIVAL = ArrivalOrder(("received_at", "deviceid"), lambda: arrival_slice_by_time("received_at"))

LATE_STATUS_SQL = """
SELECT deviceid, status, rt AS rowtime, timezone('UTC', received_at) AS received_at,
       w AS watermark, epoch_ms(w) - epoch_ms(rt) AS lateness_ms
FROM (SELECT *, max(rt) OVER (ORDER BY received_at, deviceid NULLS FIRST, rt
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
      FROM (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_status))
WHERE rt < w
"""


def late_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows that a zero-delay watermark in arrival order makes late: the status events
    a window or join over the status stream would drop, with how far behind each one was."""
    from plantflow.sources.tables import device_status

    late = late_rows(
        device_status(spark, data_dir), "rowtime", list(STATUS_ARRIVAL.columns), STATUS_ARRIVAL.slice()
    )
    return late.select(*LATE_STATUS_COLUMNS)


# -- updating results and changelogs ---------------------------------------------------

GROUP_SCHEMA = T.StructType(
    [T.StructField("userid", T.LongType()), T.StructField("number_of_results_per_user", T.LongType())]
)
HAVING_SCHEMA = T.StructType(
    [T.StructField("deviceid", T.LongType()), T.StructField("numberOfResultsForDevice", T.LongType())]
)


def group_aggregation_stream(spark: SparkSession, actions: DataFrame, job: Job) -> DataFrame:
    counts = catalog.group_aggregation(actions).select("userid", "number_of_results_per_user")
    log = jobs.UpsertLog(job.tables, "userid", GROUP_SCHEMA)
    jobs.foreach_batch(counts, log, job.checkpoint, mode="update")
    return log.current().select("number_of_results_per_user", "userid")


def stream_group_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current count of actions per user, updated as rows arrive."""
    return group_aggregation_stream(spark, _actions(spark, data_dir), Job(spark, "stream_group_aggregation"))


def having_filter_stream(spark: SparkSession, actions: DataFrame, job: Job) -> DataFrame:
    log = jobs.UpsertLog(job.tables, "deviceid", HAVING_SCHEMA)
    jobs.foreach_batch(catalog.having_filter(actions), log, job.checkpoint, mode="update")
    return log.current()


def stream_having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current count of actions per device above 1, updated as rows arrive."""
    return having_filter_stream(spark, _actions(spark, data_dir), Job(spark, "stream_having_filter"))


def top_n_log(job: Job) -> jobs.TopNLog:
    return jobs.TopNLog(job.tables, catalog.TOP_N, ACTION_ROW_SCHEMA, catalog.top_n_order)


def top_n_stream(spark: SparkSession, actions: DataFrame, job: Job) -> jobs.TopNLog:
    log = top_n_log(job)
    jobs.foreach_batch(action_view(actions), log, job.checkpoint)
    return log


def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two latest actions by event time, maintained over the stream."""
    return top_n_stream(spark, _actions(spark, data_dir), Job(spark, "stream_top_n")).current()


def changelog_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the two-latest-actions result per rank: +I, then -U/+U pairs per version."""
    log = top_n_stream(spark, _actions(spark, data_dir), Job(spark, "changelog_top_n"))
    return log.changes()


def changelog_group_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user action count as a changelog of inserts and revisions."""
    job = Job(spark, "changelog_group_aggregation")
    return jobs.changelog_of_counts(
        _actions(spark, data_dir), "userid", "number_of_results_per_user", job.tables, job.checkpoint
    )


def changelog_having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device count for devices above 1 as a changelog of inserts and revisions."""
    job = Job(spark, "changelog_having_filter")
    kept = _actions(spark, data_dir).where(F.col("deviceid") > catalog.HAVING_MIN_DEVICE)
    return jobs.changelog_of_counts(kept, "deviceid", "numberOfResultsForDevice", job.tables, job.checkpoint)


# -- DuckDB statements of the final results ------------------------------------------------


def marked_sql(source: str, arrival: str) -> str:
    """Rows of ``source`` (with ``rt``) with ``w``, the largest ``rt`` that arrived before each
    row in ``arrival`` order."""
    return f"""
(SELECT *, max(rt) OVER (ORDER BY {arrival}, rt
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
 FROM {source})
"""


def tumbling_late_sql(marked: str) -> str:
    return f"""
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS number_of_results
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, rt) AS ws FROM {marked})
WHERE w IS NULL OR w < ws + INTERVAL 10 MINUTE
GROUP BY ws
"""


def hopping_late_sql(marked: str) -> str:
    return f"""
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS number_of_results
FROM (SELECT w, time_bucket(INTERVAL 5 MINUTE, rt) - to_minutes(5 * i) AS ws
      FROM {marked}, range(2) r(i))
WHERE w IS NULL OR w < ws + INTERVAL 10 MINUTE
GROUP BY ws
"""


def cumulate_late_sql(marked: str) -> str:
    return f"""
SELECT p AS window_start, p + to_minutes(2 * k) AS window_end, count(*) AS number_of_results
FROM (SELECT rt, w, time_bucket(INTERVAL 10 MINUTE, rt) AS p FROM {marked}), range(1, 6) s(k)
WHERE p + to_minutes(2 * k) > rt AND (w IS NULL OR w < p + to_minutes(2 * k))
GROUP BY 1, 2
"""


def over_late_sql(marked: str) -> str:
    return f"""
SELECT actionid, userid, deviceid, event_name,
       count(*) OVER (PARTITION BY deviceid ORDER BY rt) AS number_of_results_per_device
FROM {marked} WHERE w IS NULL OR rt >= w
"""


def pattern_late_sql(marked: str) -> str:
    return f"""
SELECT deviceid AS aid, nxt AS bid
FROM (SELECT deviceid,
             lead(deviceid) OVER (PARTITION BY userid
                                  ORDER BY rt, actionid, deviceid ASC NULLS FIRST) AS nxt
      FROM {marked} WHERE w IS NULL OR rt >= w)
WHERE deviceid = 1 AND nxt = 2
"""


def window_join_late_sql(actions: str, status: str) -> str:
    """Pairs of ``marked_sql`` rows whose own watermark had not reached their window's end."""
    in_time = """(SELECT *, time_bucket(INTERVAL 10 MINUTE, rt) AS ws FROM {0}
      WHERE w IS NULL OR w < time_bucket(INTERVAL 10 MINUTE, rt) + INTERVAL 10 MINUTE)"""
    return f"""
SELECT a.event_name, d.name, a.deviceid, a.ws AS window_start, a.ws + INTERVAL 10 MINUTE AS window_end
FROM {in_time.format(actions)} a JOIN {in_time.format(status)} d ON a.deviceid = d.deviceid AND a.ws = d.ws
"""


# Device actions with their event time, and the watermark each meets in received_at order.
_ACTIONS_RT = "(SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_actions)"
_MARKED_SQL = marked_sql(_ACTIONS_RT, "received_at, actionid")

STREAM_TUMBLING_WINDOW_SQL = tumbling_late_sql(_MARKED_SQL)
STREAM_HOPPING_WINDOW_SQL = hopping_late_sql(_MARKED_SQL)
STREAM_CUMULATE_WINDOW_SQL = cumulate_late_sql(_MARKED_SQL)
STREAM_OVER_AGGREGATION_SQL = over_late_sql(_MARKED_SQL)
STREAM_PATTERN_RECOGNITION_SQL = pattern_late_sql(_MARKED_SQL)
STREAM_WINDOW_JOIN_SQL = window_join_late_sql(
    _MARKED_SQL, marked_sql(_ACTIONS_RT.replace("device_actions", "device_status"), "received_at, deviceid NULLS FIRST")
)


# -- user records as a stream ----------------------------------------------------------------

# Records carry no arrival time: within a micro-batch they arrive in stored order.
USER_ARRIVAL = ArrivalOrder(("arrival",), lambda: arrival_slice_by_offset("arrival"))


class _InStoredOrder:
    """Numbers the rows of each micro-batch before ``inner`` counts them."""

    def __init__(self, inner: WindowCounts):
        self.inner = inner

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.inner(batch.withColumn("arrival", F.monotonically_increasing_id()), batch_id)


def user_window_counts_stream(spark: SparkSession, users: DataFrame, job: Job) -> DataFrame:
    """Hopping (ten minutes, five-minute slide) and cumulating (ten minutes in two-minute
    steps) counts of user records with a known id, with a zero-delay watermark on ``timeValue``:
    a record is left out of the windows that had ended when it arrived.

    ``timeValue`` is a zone-less wall-clock time; inside the stream it is the UTC instant with
    the same reading. Windows still open at the end of the input are part of the result.
    """
    instant = F.timestamp_micros(to_micros("timeValue", zoneless=True))
    kinds = {
        "hopping": WindowKind.hopping(catalog.WINDOW_SIZE, catalog.HOP_SLIDE),
        "cumulating": WindowKind.cumulating(catalog.WINDOW_SIZE, catalog.CUMULATE_STEP),
    }
    found = []
    for name, kind in kinds.items():
        part = Job(spark, name, root=os.path.join(job.root, name))
        counts = WindowCounts(part.tables, USER_ARRIVAL, kind, count_col="nameid")
        jobs.foreach_batch(users.select(instant.alias("rowtime"), "nameid"), _InStoredOrder(counts), part.checkpoint)
        found.append(
            counts.final().select(
                F.lit(name).alias("window_kind"),
                *[from_micros(to_micros(c), zoneless=True).alias(c) for c in ("window_start", "window_end")],
                "number_of_results",
            )
        )
    return found[0].unionByName(found[1])


def stream_user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-record hopping and cumulating counts as streams with a zero-delay watermark on
    ``timeValue``; output column ``window_kind`` tells the two apart."""
    users = parquet_stream(spark, table_path(data_dir, "user_records"))
    return user_window_counts_stream(spark, users, Job(spark, "stream_user_window_counts"))
