"""Reports that combine the plant's histories: actions, device status and user records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.time import to_micros
from plantflow.operators.asof import with_latest_state
from plantflow.plans.file_queries import ACCEPTED_ACTION_LINES_SQL, action_file_ingest
from plantflow.plans.log_queries import ACCEPTED_ACTION_MESSAGES_SQL, action_payload_decode
from plantflow.plans.storage import job_dir, write_table
from plantflow.sources.tables import device_actions, device_status, user_records

ACTION_KEY = ["actionid", "userid", "deviceid", "event_name", "rowtime"]
WAYS = ["table_deliveries", "file_deliveries", "message_deliveries"]

_ACTIONS = "(SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_actions)"
_STATUS = "(SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_status)"

ACTION_HISTORY_MERGE_SQL = f"""
SELECT actionid, userid, deviceid, event_name, rt AS rowtime, count(*) FILTER (way = 1) AS table_deliveries,
       count(*) FILTER (way = 2) AS file_deliveries, count(*) FILTER (way = 3) AS message_deliveries
FROM (SELECT actionid, userid, deviceid, event_name, rt, 1 AS way FROM {_ACTIONS}
      UNION ALL SELECT actionid, userid, deviceid, event_name, rt, 2 FROM {ACCEPTED_ACTION_LINES_SQL}
      UNION ALL SELECT actionid, userid, deviceid, event_name, rt, 3 FROM {ACCEPTED_ACTION_MESSAGES_SQL})
GROUP BY ALL
"""

ACTION_DEVICE_STATE_SQL = f"""
SELECT a.actionid, a.userid, a.deviceid, a.event_name, a.rt AS action_time, s.name, s.status, s.rt AS device_status_time
FROM {_ACTIONS} a LEFT JOIN LATERAL (
    SELECT * FROM {_STATUS} s WHERE s.deviceid = a.deviceid AND s.rt <= a.rt
    ORDER BY s.rt DESC, received_at DESC, status DESC NULLS LAST, name DESC NULLS LAST LIMIT 1) s ON true
"""

DEVICE_CONNECTION_PERIODS_SQL = f"""
WITH known AS (
    SELECT deviceid, rt, bool_and(lower(trim(status)) = 'connected') AS up FROM {_STATUS}
    WHERE deviceid IS NOT NULL AND lower(trim(status)) IN ('connected', 'disconnected') GROUP BY ALL),
changes AS (
    SELECT * FROM (SELECT *, lag(up, 1, false) OVER (PARTITION BY deviceid ORDER BY rt) AS was FROM known) WHERE up <> was),
periods AS (
    SELECT deviceid, up, rt AS since, lead(rt) OVER (PARTITION BY deviceid ORDER BY rt) AS until FROM changes)
SELECT deviceid, since AS connected_from, until AS connected_until, epoch_ms(until) - epoch_ms(since) AS duration_ms,
       (SELECT count(*) FROM {_ACTIONS} a WHERE a.deviceid = p.deviceid AND a.rt >= since AND (until IS NULL OR a.rt < until))
           AS number_of_actions
FROM periods p WHERE up
"""

USER_ACTIVITY_REPORT_SQL = f"""
SELECT a.userid, any_value(u.name) AS name, count(*) AS number_of_actions, count(DISTINCT deviceid) AS number_of_devices,
       min(rt) AS first_action_time, max(rt) AS last_action_time
FROM {_ACTIONS} a LEFT JOIN (
    SELECT nameid, name, row_number() OVER (PARTITION BY nameid ORDER BY "timeValue" DESC, name) AS place
    FROM user_records WHERE name IS NOT NULL) u ON u.nameid = a.userid AND place = 1
GROUP BY a.userid
"""


def _result(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the query's result table in a new job folder and return it."""
    return write_table(df, os.path.join(job_dir(spark, name), "result"))


def action_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per action with its deliveries by table, landed file and broker message.

    Lines and messages that break their rules go to their ingests' quarantines.
    """
    sources = [device_actions(spark, data_dir), action_file_ingest(spark, data_dir), action_payload_decode(spark, data_dir)]
    merged = None
    for own, rows in zip(WAYS, sources):
        part = rows.select(*ACTION_KEY, *[F.lit(int(way == own)).alias(way) for way in WAYS])
        merged = part if merged is None else merged.unionByName(part)
    merged = merged.groupBy(*ACTION_KEY).agg(*[F.sum(way).alias(way) for way in WAYS])
    return _result(spark, "action_history_merge", merged)


def action_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with the name and status that its device had at that moment."""
    order = ["rowtime", "received_at", "status", "name"]
    found = with_latest_state(
        device_actions(spark, data_dir).select(*ACTION_KEY), device_status(spark, data_dir), "deviceid", "rowtime", order
    )
    return found.select(
        *ACTION_KEY[:4],
        F.col("rowtime").alias("action_time"),
        "state.name",
        "state.status",
        F.col("state.rowtime").alias("device_status_time"),
    )


def changes_of(moments: DataFrame, flag: str) -> DataFrame:
    """The ``moments`` (``deviceid``, ``rowtime``, ``flag``) at which a device's flag differs from its
    moment before; the flag is 0 before a device's first moment."""
    found = with_latest_state(moments, moments, "deviceid", "rowtime", ["rowtime", flag], before_only=True)
    return found.where(F.col(flag) != F.coalesce(F.col("state")[flag], F.lit(0))).drop("state")


def connection_changes(status_rows: DataFrame) -> DataFrame:
    """Moments at which a device's connection begins (``connected`` 1) or ends (0).

    A status counts whatever its case and surrounding spaces; of both at one moment,
    disconnected counts.
    """
    status = F.lower(F.trim("status"))
    known = status_rows.where(F.col("deviceid").isNotNull() & status.isin("connected", "disconnected"))
    known = known.groupBy("deviceid", "rowtime").agg(F.min((status == "connected").cast("int")).alias("connected"))
    return changes_of(known, "connected")


def device_connection_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's connection periods, with their length and the actions made in them."""
    state = ["rowtime", "connected"]
    changes = write_table(connection_changes(device_status(spark, data_dir)), job_dir(spark, "connection-changes"))
    # Changes alternate, so the one before a disconnection is the start of its period.
    ends = with_latest_state(changes.where("connected = 0"), changes, "deviceid", "rowtime", state, before_only=True)
    ends = ends.select("deviceid", F.col("state.rowtime").alias("since"), F.col("rowtime").alias("connected_until"))
    actions = device_actions(spark, data_dir).select("deviceid", "rowtime")
    made = with_latest_state(actions, changes, "deviceid", "rowtime", state).where("state.connected = 1")
    made = made.groupBy("deviceid", F.col("state.rowtime").alias("since")).agg(F.count("*").alias("made"))
    starts = changes.where("connected = 1").select("deviceid", F.col("rowtime").alias("since"))
    return (
        starts.join(ends, ["deviceid", "since"], "left")
        .join(made, ["deviceid", "since"], "left")
        .select(
            "deviceid",
            F.col("since").alias("connected_from"),
            "connected_until",
            ((to_micros("connected_until") - to_micros("since")) / 1000).cast("bigint").alias("duration_ms"),
            F.coalesce("made", F.lit(0)).cast("bigint").alias("number_of_actions"),
        )
    )


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each acting user's current name, actions, devices, and first and last action."""
    activity = (
        device_actions(spark, data_dir)
        .groupBy("userid")
        .agg(
            F.count("*").alias("number_of_actions"),
            F.countDistinct("deviceid").alias("number_of_devices"),
            F.min("rowtime").alias("first_action_time"),
            F.max("rowtime").alias("last_action_time"),
        )
    )
    latest_first = F.struct((-to_micros("timeValue", zoneless=True)).alias("age"), "name")
    names = user_records(spark, data_dir).where("name IS NOT NULL").groupBy("nameid").agg(F.min(latest_first).alias("current"))
    return activity.join(names, F.col("userid") == F.col("nameid"), "left").select(
        "userid", F.col("current.name").alias("name"), "number_of_actions", "number_of_devices", "first_action_time", "last_action_time"
    )
