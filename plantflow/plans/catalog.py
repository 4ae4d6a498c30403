"""The fourteen named device queries, over an action view and a status view.

Each function takes DataFrames in the live layout (actions: ``actionid, userid, deviceid,
event_name, rowtime``; status: ``deviceid, name, status, rowtime``) and returns the query's
result, so the same query runs on typed tables, on rows ingested from landed files or on rows
decoded from the message log. Columns and durations of the queries are fixed here, as named
queries; the operators underneath take them as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.aggregates import count_per_key, count_per_key_where
from plantflow.operators.joins import interval_join, regular_join, window_join
from plantflow.operators.ordered import consecutive_pairs, running_count, top_n
from plantflow.operators.windows import cumulating_counts, hopping_counts, tumbling_counts

WINDOW_SIZE = "10 minutes"
HOP_SLIDE = "5 minutes"
CUMULATE_STEP = "2 minutes"
TOP_N = 2
PATTERN_FIRST_DEVICE = 1
PATTERN_SECOND_DEVICE = 2
FILTER_USER = 1
HAVING_MIN_DEVICE = 1

ACTION_OUT = ["actionid", "userid", "deviceid", "event_name"]


def projection(actions: DataFrame) -> DataFrame:
    """Action name of every action, repeats kept."""
    return actions.select("event_name")


def where_filter(actions: DataFrame) -> DataFrame:
    """All actions of user 1, with every column."""
    return actions.where(F.col("userid") == FILTER_USER).select(*ACTION_OUT, "rowtime")


def having_filter(actions: DataFrame) -> DataFrame:
    """Actions per device, for devices whose id is above 1."""
    counts = count_per_key_where(
        actions, "deviceid", "numberOfResultsForDevice", F.col("deviceid") > HAVING_MIN_DEVICE
    )
    return counts.select("deviceid", "numberOfResultsForDevice")


def group_aggregation(actions: DataFrame) -> DataFrame:
    """Actions per user over all time; null users form one group."""
    counts = count_per_key(actions, "userid", "number_of_results_per_user")
    return counts.select("number_of_results_per_user", "userid")


def tumbling_window(actions: DataFrame) -> DataFrame:
    """Actions per ten-minute tumbling window."""
    return tumbling_counts(actions, "rowtime", WINDOW_SIZE)


def window_aggregation(actions: DataFrame) -> DataFrame:
    """The second, identical ten-minute window count."""
    return tumbling_window(actions)


def hopping_window(actions: DataFrame) -> DataFrame:
    """Actions per ten-minute window starting every five minutes."""
    return hopping_counts(actions, "rowtime", WINDOW_SIZE, HOP_SLIDE)


def cumulate_window(actions: DataFrame) -> DataFrame:
    """Actions in ten-minute periods growing in two-minute steps."""
    return cumulating_counts(actions, "rowtime", WINDOW_SIZE, CUMULATE_STEP)


def over_aggregation(actions: DataFrame) -> DataFrame:
    """Each action with its device's running count in event-time order (ties share a count)."""
    counted = running_count(actions, "deviceid", "rowtime", "number_of_results_per_device")
    return counted.select(*ACTION_OUT, "number_of_results_per_device")


def top_n_order() -> list:
    """Order of the latest-actions report: latest event time first, then lower action id; the
    last three columns only make the order total so that rank numbers are deterministic."""
    return [
        F.col("rowtime").desc(),
        F.col("actionid").asc(),
        F.col("userid").asc_nulls_first(),
        F.col("deviceid").asc_nulls_first(),
        F.col("event_name").asc_nulls_first(),
    ]


def top_n_latest(actions: DataFrame) -> DataFrame:
    """The two actions with the latest event time, numbered 1 and 2."""
    return top_n(actions.select(*ACTION_OUT, "rowtime"), TOP_N, top_n_order(), "rownum")


# Sequence order for pattern matching: event time, then action id; device id makes it total.
PATTERN_ORDER = ["rowtime", "actionid", "deviceid"]


def pattern_recognition(actions: DataFrame) -> DataFrame:
    """Per user, a device-1 action immediately followed by a device-2 action: (aid, bid)."""
    return consecutive_pairs(
        actions,
        key="userid",
        order=PATTERN_ORDER,
        first=F.col("deviceid") == PATTERN_FIRST_DEVICE,
        second=F.col("deviceid") == PATTERN_SECOND_DEVICE,
        measures={"aid": ("A", "deviceid"), "bid": ("B", "deviceid")},
        time_col="rowtime",
    )


def device_window_counts(actions: DataFrame) -> DataFrame:
    """Each device's actions per ten-minute tumbling window."""
    return tumbling_counts(actions, "rowtime", WINDOW_SIZE, keys=("deviceid",))


def regular_join_query(actions: DataFrame, status: DataFrame) -> DataFrame:
    return regular_join(actions, status)


def interval_join_query(actions: DataFrame, status: DataFrame) -> DataFrame:
    return interval_join(actions, status)


def window_join_query(actions: DataFrame, status: DataFrame) -> DataFrame:
    return window_join(actions, status, WINDOW_SIZE)


# The fourteen named queries, by the name a user selects (matched case-insensitively), with
# the number of views each reads.
ACTION_QUERIES = {
    "projection": projection,
    "tumblingwindow": tumbling_window,
    "hoppingwindow": hopping_window,
    "cumulatewindow": cumulate_window,
    "groupaggregation": group_aggregation,
    "windowaggregation": window_aggregation,
    "overaggregation": over_aggregation,
    "wherefilter": where_filter,
    "havingfilter": having_filter,
    "topnfilter": top_n_latest,
    "patternrecognition": pattern_recognition,
}
JOIN_QUERIES = {
    "regularjoin": regular_join_query,
    "intervaljoin": interval_join_query,
    "windowjoin": window_join_query,
}


def run_named(name: str, actions: DataFrame, status: DataFrame) -> DataFrame:
    """Run one of the fourteen named queries, chosen case-insensitively."""
    key = name.lower()
    if key in ACTION_QUERIES:
        return ACTION_QUERIES[key](actions)
    if key in JOIN_QUERIES:
        return JOIN_QUERIES[key](actions, status)
    names = sorted(ACTION_QUERIES) + sorted(JOIN_QUERIES)
    raise ValueError(f"unknown query {name!r}; choose one of {', '.join(names)}")
