"""Queries over the typed tables ``device_actions`` and ``device_status`` of a data folder.

Every function takes ``(spark, data_dir)`` and returns the result as a DataFrame. Beside each
query is a DuckDB statement over views named after the tables that states the same result
independently; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflow.plans import catalog
from plantflow.sources.tables import action_view, device_actions, device_status


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_actions(spark, data_dir)


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_status(spark, data_dir).select("deviceid", "name", "status", "rowtime")


# Event time of an action or status row as DuckDB reads it (UTC wall clock, milliseconds).
ROWTIME_SQL = "strptime(event_time, '%Y-%m-%d %H:%M:%S.%g')"
ACTIONS_SQL = f"(SELECT *, {ROWTIME_SQL} AS rt FROM device_actions)"
STATUS_SQL = f"(SELECT *, {ROWTIME_SQL} AS rt FROM device_status)"


def projection_sql(a: str) -> str:
    return f"SELECT event_name FROM {a}"


PROJECTION_SQL = projection_sql(ACTIONS_SQL)


def projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action name of every device action, repeats kept."""
    return catalog.projection(_actions(spark, data_dir))


def where_filter_sql(a: str) -> str:
    return f"""
SELECT actionid, userid, deviceid, event_name, rt AS rowtime
FROM {a} WHERE userid = 1
"""


WHERE_FILTER_SQL = where_filter_sql(ACTIONS_SQL)


def where_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """All actions of user 1."""
    return catalog.where_filter(action_view(_actions(spark, data_dir)))


def having_filter_sql(a: str) -> str:
    return f"""
SELECT deviceid, count(*) AS numberOfResultsForDevice
FROM {a} GROUP BY deviceid HAVING deviceid > 1
"""


HAVING_FILTER_SQL = having_filter_sql(ACTIONS_SQL)


def having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per device, for devices above 1."""
    return catalog.having_filter(_actions(spark, data_dir))


def group_aggregation_sql(a: str) -> str:
    return f"""
SELECT count(*) AS number_of_results_per_user, userid FROM {a} GROUP BY userid
"""


GROUP_AGGREGATION_SQL = group_aggregation_sql(ACTIONS_SQL)


def group_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per user over all time."""
    return catalog.group_aggregation(_actions(spark, data_dir))


def tumbling_window_sql(a: str) -> str:
    return f"""
SELECT time_bucket(INTERVAL 10 MINUTE, rt) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, rt) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS number_of_results
FROM {a} GROUP BY 1, 2
"""


TUMBLING_WINDOW_SQL = tumbling_window_sql(ACTIONS_SQL)


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per ten-minute tumbling window."""
    return catalog.tumbling_window(_actions(spark, data_dir))


WINDOW_AGGREGATION_SQL = TUMBLING_WINDOW_SQL


def window_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second named ten-minute window count; it states the same result as
    :func:`tumbling_window` and shares its plan."""
    return catalog.window_aggregation(_actions(spark, data_dir))


def hopping_window_sql(a: str) -> str:
    return f"""
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS number_of_results
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, rt) - to_minutes(5 * i) AS ws
      FROM {a}, range(2) r(i))
GROUP BY ws
"""


HOPPING_WINDOW_SQL = hopping_window_sql(ACTIONS_SQL)


def hopping_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per ten-minute window sliding by five minutes."""
    return catalog.hopping_window(_actions(spark, data_dir))


def cumulate_window_sql(a: str) -> str:
    return f"""
SELECT p AS window_start, p + to_minutes(2 * k) AS window_end, count(*) AS number_of_results
FROM (SELECT time_bucket(INTERVAL 10 MINUTE, rt) AS p, rt FROM {a}), range(1, 6) s(k)
WHERE p + to_minutes(2 * k) > rt
GROUP BY 1, 2
"""


CUMULATE_WINDOW_SQL = cumulate_window_sql(ACTIONS_SQL)


def cumulate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions in ten-minute periods growing in two-minute steps."""
    return catalog.cumulate_window(_actions(spark, data_dir))


def over_aggregation_sql(a: str) -> str:
    return f"""
SELECT actionid, userid, deviceid, event_name,
       count(*) OVER (PARTITION BY deviceid ORDER BY rt) AS number_of_results_per_device
FROM {a}
"""


OVER_AGGREGATION_SQL = over_aggregation_sql(ACTIONS_SQL)


def over_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with its device's running count in event-time order."""
    return catalog.over_aggregation(_actions(spark, data_dir))


def top_n_sql(a: str) -> str:
    return f"""
SELECT actionid, userid, deviceid, event_name, rt AS rowtime,
       row_number() OVER (ORDER BY rt DESC, actionid ASC, userid ASC NULLS FIRST,
                          deviceid ASC NULLS FIRST, event_name ASC NULLS FIRST) AS rownum
FROM {a}
QUALIFY rownum <= 2
"""


TOP_N_SQL = top_n_sql(ACTIONS_SQL)


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two actions with the latest event time, numbered."""
    return catalog.top_n_latest(action_view(_actions(spark, data_dir)))


def pattern_recognition_sql(a: str) -> str:
    return f"""
SELECT deviceid AS aid, nxt AS bid
FROM (SELECT deviceid,
             lead(deviceid) OVER (PARTITION BY userid
                                  ORDER BY rt, actionid, deviceid ASC NULLS FIRST) AS nxt
      FROM {a})
WHERE deviceid = 1 AND nxt = 2
"""


PATTERN_RECOGNITION_SQL = pattern_recognition_sql(ACTIONS_SQL)


def pattern_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a device-1 action immediately followed by a device-2 action."""
    return catalog.pattern_recognition(_actions(spark, data_dir))


EVENT_TIME_CAST_SQL = f"SELECT actionid, event_time, rt AS rowtime FROM {ACTIONS_SQL}"


def event_time_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action's event-time text and the UTC instant it denotes."""
    return _actions(spark, data_dir).select("actionid", "event_time", "rowtime")


def device_window_counts_sql(a: str) -> str:
    return f"""
SELECT deviceid, time_bucket(INTERVAL 10 MINUTE, rt) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, rt) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS number_of_results
FROM {a} GROUP BY 1, 2, 3
"""


DEVICE_WINDOW_COUNTS_SQL = device_window_counts_sql(ACTIONS_SQL)


def device_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's actions per ten-minute tumbling window."""
    return catalog.device_window_counts(_actions(spark, data_dir))


def regular_join_sql(a: str, d: str) -> str:
    return f"""
SELECT a.deviceid, a.event_name, a.rt AS action_time, d.name, d.status,
       d.rt AS device_status_time
FROM {a} a JOIN {d} d ON a.deviceid = d.deviceid
"""


REGULAR_JOIN_SQL = regular_join_sql(ACTIONS_SQL, STATUS_SQL)


def regular_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with every status row of its device."""
    return catalog.regular_join_query(_actions(spark, data_dir), _status(spark, data_dir))


def interval_join_sql(a: str, d: str) -> str:
    return f"""
SELECT a.deviceid, a.event_name, a.rt AS action_time, d.name, d.status,
       d.rt AS device_status_time
FROM {a} a JOIN {d} d ON a.deviceid = d.deviceid AND a.rt >= d.rt
"""


INTERVAL_JOIN_SQL = interval_join_sql(ACTIONS_SQL, STATUS_SQL)


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with each status row of its device at or before it."""
    return catalog.interval_join_query(_actions(spark, data_dir), _status(spark, data_dir))


def window_join_sql(a: str, d: str) -> str:
    return f"""
SELECT a.event_name, d.name, d.deviceid, time_bucket(INTERVAL 10 MINUTE, a.rt) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, a.rt) + INTERVAL 10 MINUTE AS window_end
FROM {a} a JOIN {d} d
  ON a.deviceid = d.deviceid
 AND time_bucket(INTERVAL 10 MINUTE, a.rt) = time_bucket(INTERVAL 10 MINUTE, d.rt)
"""


WINDOW_JOIN_SQL = window_join_sql(ACTIONS_SQL, STATUS_SQL)


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and status rows of one device in the same ten-minute window."""
    return catalog.window_join_query(_actions(spark, data_dir), _status(spark, data_dir))
