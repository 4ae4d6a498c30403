"""Typed-table queries against independent DuckDB statements, on regular and odd data."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag, duckdb_rows

from plantflow.plans import table_queries as q

CASES = [
    ("projection", q.projection, q.PROJECTION_SQL),
    ("where_filter", q.where_filter, q.WHERE_FILTER_SQL),
    ("having_filter", q.having_filter, q.HAVING_FILTER_SQL),
    ("group_aggregation", q.group_aggregation, q.GROUP_AGGREGATION_SQL),
    ("tumbling_window", q.tumbling_window, q.TUMBLING_WINDOW_SQL),
    ("window_aggregation", q.window_aggregation, q.WINDOW_AGGREGATION_SQL),
    ("hopping_window", q.hopping_window, q.HOPPING_WINDOW_SQL),
    ("cumulate_window", q.cumulate_window, q.CUMULATE_WINDOW_SQL),
    ("over_aggregation", q.over_aggregation, q.OVER_AGGREGATION_SQL),
    ("top_n", q.top_n, q.TOP_N_SQL),
    ("pattern_recognition", q.pattern_recognition, q.PATTERN_RECOGNITION_SQL),
    ("event_time_cast", q.event_time_cast, q.EVENT_TIME_CAST_SQL),
    ("device_window_counts", q.device_window_counts, q.DEVICE_WINDOW_COUNTS_SQL),
    ("regular_join", q.regular_join, q.REGULAR_JOIN_SQL),
    ("interval_join", q.interval_join, q.INTERVAL_JOIN_SQL),
    ("window_join", q.window_join, q.WINDOW_JOIN_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_matches_duckdb(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(fn(spark, data_dir), duckdb_rows(data_dir, sql))
