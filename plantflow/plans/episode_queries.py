"""Reports on stretches of time: sessions, error episodes, the fleet's load and lost rows.

Rows of one user or device are put in order by the as-of operator, which spreads a busy key over
tasks; counts are aggregated before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.time import duration_micros, to_micros
from plantflow.operators.asof import with_latest_state
from plantflow.operators.lateness import with_arrival_watermark
from plantflow.operators.windows import tag_tumbling
from plantflow.plans.catalog import WINDOW_SIZE
from plantflow.plans.history_queries import changes_of, connection_changes
from plantflow.plans.storage import job_dir, write_table
from plantflow.plans.stream_queries import TABLE_ARRIVAL
from plantflow.sources.tables import device_actions, device_status

SESSION_PAUSE = "10 minutes"

_ACTIONS = "(SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_actions)"
_STATUS = "(SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS rt FROM device_status)"

USER_SESSIONS_SQL = f"""
SELECT userid, min(rt) AS session_start, max(rt) AS session_end, count(*) AS number_of_actions,
       count(DISTINCT deviceid) AS number_of_devices
FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY userid ORDER BY rt) AS session
      FROM (SELECT *, coalesce(rt > lag(rt) OVER (PARTITION BY userid ORDER BY rt) + INTERVAL 10 MINUTE, true) AS starts
            FROM {_ACTIONS} WHERE userid IS NOT NULL))
GROUP BY userid, session
"""

DEVICE_ERROR_EPISODES_SQL = f"""
WITH acts AS (
    SELECT *, coalesce(lower(trim(event_name)) = 'senderror', false) AS error FROM {_ACTIONS} WHERE deviceid IS NOT NULL),
moments AS (SELECT deviceid, rt, bool_or(error) AS faulty FROM acts GROUP BY ALL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT faulty) OVER (PARTITION BY deviceid ORDER BY rt) AS episode,
           min(rt) FILTER (WHERE NOT faulty) OVER (PARTITION BY deviceid ORDER BY rt
                                                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_good
    FROM moments),
errors AS (SELECT DISTINCT deviceid, rt, actionid, userid, event_name FROM acts WHERE error)
SELECT deviceid, min(rt) AS first_error_time, max(rt) AS last_error_time, count(*) AS number_of_errors,
       any_value(next_good) AS recovered_at
FROM numbered JOIN errors USING (deviceid, rt) WHERE faulty GROUP BY deviceid, episode
"""

CONNECTED_DEVICE_LOAD_SQL = f"""
WITH known AS (
    SELECT deviceid, rt, bool_and(lower(trim(status)) = 'connected') AS up FROM {_STATUS}
    WHERE deviceid IS NOT NULL AND lower(trim(status)) IN ('connected', 'disconnected') GROUP BY ALL),
changes AS (
    SELECT rt, sum(CASE WHEN up THEN 1 ELSE -1 END) AS change
    FROM (SELECT *, lag(up, 1, false) OVER (PARTITION BY deviceid ORDER BY rt) AS was FROM known) WHERE up <> was GROUP BY rt),
levels AS (
    SELECT rt, time_bucket(INTERVAL 10 MINUTE, rt) AS ws, sum(change) OVER (ORDER BY rt) AS after,
           sum(change) OVER (ORDER BY rt) - change AS before FROM changes),
moments AS (SELECT ws, rt, after AS level FROM levels UNION ALL SELECT ws, ws, before FROM levels
            QUALIFY row_number() OVER (PARTITION BY ws ORDER BY rt) = 1 AND rt > ws)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, max(level)::BIGINT AS most_connected,
       min(level)::BIGINT AS fewest_connected, arg_max(level, rt)::BIGINT AS connected_at_end
FROM moments GROUP BY ws
"""

WINDOW_COMPLETENESS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS number_of_results,
       count(*) FILTER (WHERE w IS NULL OR w < ws + INTERVAL 10 MINUTE) AS on_time_results,
       greatest(0, coalesce(max(epoch_ms(w) - epoch_ms(ws + INTERVAL 10 MINUTE)) + 1, 0)) AS needed_delay_ms
FROM (SELECT rt, time_bucket(INTERVAL 10 MINUTE, rt) AS ws,
             max(rt) OVER (ORDER BY received_at, actionid, rt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
      FROM {_ACTIONS})
GROUP BY ws
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's actions in sessions, which end when the user pauses for more than ten minutes."""
    actions = device_actions(spark, data_dir).where("userid IS NOT NULL").select("userid", "deviceid", "rowtime")
    moments = actions.select("userid", "rowtime").distinct()
    starts = with_latest_state(moments, moments, "userid", "rowtime", ["rowtime"], before_only=True)
    pause = to_micros("rowtime") - to_micros("state.rowtime")
    starts = starts.where(F.coalesce(pause > duration_micros(SESSION_PAUSE), F.lit(True))).select("userid", "rowtime")
    starts = write_table(starts, job_dir(spark, "session-starts"))
    rows = with_latest_state(actions, starts, "userid", "rowtime", ["rowtime"])
    return rows.groupBy("userid", F.col("state.rowtime").alias("session_start")).agg(
        F.max("rowtime").alias("session_end"),
        F.count("*").alias("number_of_actions"),
        F.countDistinct("deviceid").alias("number_of_devices"),
    )


def device_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's errors in a row: from when to when, how many, and when it next did something else.

    A moment is faulty if any of the device's actions at that time is an error. Redelivered
    actions count once.
    """
    actions = device_actions(spark, data_dir).where("deviceid IS NOT NULL")
    actions = actions.select("deviceid", "rowtime", "actionid", "userid", "event_name")
    error = F.coalesce(F.lower(F.trim("event_name")) == "senderror", F.lit(False))
    moments = actions.groupBy("deviceid", "rowtime").agg(F.max(error.cast("int")).alias("faulty"))
    changes = write_table(changes_of(moments, "faulty"), job_dir(spark, "error-changes"))
    state = ["rowtime", "faulty"]
    errors = with_latest_state(actions.where(error).distinct(), changes, "deviceid", "rowtime", state)
    errors = errors.groupBy("deviceid", F.col("state.rowtime").alias("first_error_time")).agg(
        F.max("rowtime").alias("last_error_time"), F.count("*").alias("number_of_errors")
    )
    # Changes alternate, so the one before a recovery is the start of its episode.
    ends = with_latest_state(changes.where("faulty = 0"), changes, "deviceid", "rowtime", state, before_only=True)
    ends = ends.select("deviceid", F.col("state.rowtime").alias("first_error_time"), F.col("rowtime").alias("recovered_at"))
    return errors.join(ends, ["deviceid", "first_error_time"], "left")


def connected_device_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices of the fleet were connected at once, per ten-minute window with a change.

    Changes are added up per window first. Only these sums, one row per window, are put in one
    order; the levels within a window are found window by window.
    """
    changes = connection_changes(device_status(spark, data_dir))
    moments = changes.groupBy("rowtime").agg(F.sum(F.col("connected") * 2 - 1).alias("change"))
    moments = write_table(tag_tumbling(moments, "rowtime", WINDOW_SIZE), job_dir(spark, "load-changes"))
    earlier = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("window_start").agg(F.sum("change").alias("change"), F.min("rowtime").alias("first"))
    before = before.select("window_start", "first", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("window_start").orderBy("rowtime")
    levels = moments.join(before, "window_start").withColumn("level", F.col("before") + F.sum("change").over(so_far))
    # The level before the first change counts unless that change is at the very start.
    start = F.when(F.col("first") > F.col("window_start"), F.col("before"))
    return levels.groupBy("window_start", "window_end").agg(
        F.greatest(F.max("level"), F.max(start)).alias("most_connected"),
        F.least(F.min("level"), F.min(start)).alias("fewest_connected"),
        F.max_by("level", "rowtime").alias("connected_at_end"),
    )


def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-minute window: all its actions, those a zero-delay watermark keeps, and the smallest
    delay in milliseconds that would keep them all."""
    rows = device_actions(spark, data_dir).select("rowtime", *TABLE_ARRIVAL.columns)
    rows = with_arrival_watermark(rows, "rowtime", list(TABLE_ARRIVAL.columns), TABLE_ARRIVAL.slice())
    rows = tag_tumbling(rows, "rowtime", WINDOW_SIZE)
    behind = F.floor((to_micros("watermark") - to_micros("window_end")) / 1000)
    return rows.groupBy("window_start", "window_end").agg(
        F.count("*").alias("number_of_results"),
        F.count_if(F.coalesce(F.col("watermark") < F.col("window_end"), F.lit(True))).alias("on_time_results"),
        F.greatest(F.lit(0), F.coalesce(F.max(behind) + 1, F.lit(0))).cast("bigint").alias("needed_delay_ms"),
    )
