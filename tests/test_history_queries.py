"""Reports over several tables against independent DuckDB statements, and the as-of join."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_bag, duckdb_rows

from pyspark.sql import functions as F

from plantflow.operators.asof import with_latest_state
from plantflow.plans import episode_queries as e
from plantflow.plans import file_queries as f
from plantflow.plans import history_queries as q

CASES = [
    ("action_history_merge", q.action_history_merge, q.ACTION_HISTORY_MERGE_SQL),
    ("action_device_state", q.action_device_state, q.ACTION_DEVICE_STATE_SQL),
    ("device_connection_periods", q.device_connection_periods, q.DEVICE_CONNECTION_PERIODS_SQL),
    ("user_activity_report", q.user_activity_report, q.USER_ACTIVITY_REPORT_SQL),
    ("user_sessions", e.user_sessions, e.USER_SESSIONS_SQL),
    ("device_error_episodes", e.device_error_episodes, e.DEVICE_ERROR_EPISODES_SQL),
    ("connected_device_load", e.connected_device_load, e.CONNECTED_DEVICE_LOAD_SQL),
    ("window_completeness", e.window_completeness, e.WINDOW_COMPLETENESS_SQL),
    ("user_file_ingest", f.user_file_ingest, f.USER_FILE_INGEST_SQL),
    ("strict_action_file_load", f.strict_action_file_load, f.STRICT_ACTION_FILE_LOAD_SQL),
    ("strict_status_file_load", f.strict_status_file_load, f.STRICT_STATUS_FILE_LOAD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_matches_duckdb(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(fn(spark, data_dir), duckdb_rows(data_dir, sql))


@pytest.mark.parametrize("before_only", [False, True])
def test_latest_state_across_slices(spark, before_only):
    pick = random.Random(4)
    moment = lambda: pick.randint(0, 6 * 3600)
    rows = [(i, pick.choice([1, 1, 2, None]), moment()) for i in range(200)]
    states = [(pick.choice([1, 2, None]), moment(), i) for i in range(30)]
    seconds = F.timestamp_seconds("t").alias("at")
    left = spark.createDataFrame(rows, "id int, k int, t int").select("id", "k", seconds)
    right = spark.createDataFrame(states, "k int, t int, v int").select("k", seconds, "v")
    found = with_latest_state(left, right, "k", "at", ["at", "v"], before_only=before_only, slice_width="20 minutes")
    want = {}
    for i, k, t in rows:
        known = [(st, v) for sk, st, v in states if sk == k is not None and (st < t or st == t and not before_only)]
        want[i] = max(known)[1] if known else None
    assert {r.id: r.state and r.state.v for r in found.collect()} == want
