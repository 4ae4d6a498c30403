"""User-record queries against DuckDB; message decoding against the plain-Python decoder."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_bag, bag, duckdb_rows, spark_rows
from rule_decoder import decode

from plantflow.plans import log_queries, user_queries as u
from plantflow.schemas import ACTION, ACTION_TOPIC, STATUS, STATUS_TOPIC
from plantflow.sources.tables import read_table
from plantflow.sources.topic_log import decode_payloads, select_topic

CASES = [
    ("user_tumbling_count", u.user_tumbling_count, u.USER_TUMBLING_COUNT_SQL),
    ("user_hopping_count", u.user_hopping_count, u.USER_HOPPING_COUNT_SQL),
    ("user_cumulate_count", u.user_cumulate_count, u.USER_CUMULATE_COUNT_SQL),
    ("user_name_projection", u.user_name_projection, u.USER_NAME_PROJECTION_SQL),
    ("user_group_count", u.user_group_count, u.USER_GROUP_COUNT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_user_queries_match_duckdb(spark, odd_dir, name, fn, sql):
    assert_same_bag(fn(spark, odd_dir), duckdb_rows(odd_dir, sql))


def test_user_windows_do_not_depend_on_session_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = bag(spark_rows(u.user_tumbling_count(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == bag(duckdb_rows(odd_dir, u.USER_TUMBLING_COUNT_SQL))


def test_processing_time_is_one_value_within_the_run(spark, odd_dir):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = u.processing_time_stamp(spark, odd_dir).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r.proctime for r in rows}
    assert len(rows) == read_table(spark, odd_dir, "user_records").count()
    assert len(stamps) == 1
    (stamp,) = stamps
    assert start - dt.timedelta(seconds=1) <= stamp <= end + dt.timedelta(seconds=1)


@pytest.mark.parametrize("topic,layout", [(ACTION_TOPIC, ACTION), (STATUS_TOPIC, STATUS)])
def test_decode_matches_plain_decoder(spark, odd_dir, topic, layout):
    log = read_table(spark, odd_dir, "topic_messages")
    msgs = [(r.msg_id, bytes(r.payload)) for r in select_topic(log, topic).select("msg_id", "payload").collect()]
    want_ok, want_bad = [], []
    for mid, payload in msgs:
        try:
            text = payload.decode("utf-8")
        except UnicodeDecodeError:
            want_bad.append(mid)
            continue
        got = decode(text, layout, file_mode=False)
        if got is None:
            want_bad.append(mid)
        else:
            want_ok.append((mid,) + got)
    ok, bad = decode_payloads(select_topic(log, topic), layout)
    assert bag(spark_rows(ok)) == bag(want_ok)
    assert sorted(r.msg_id for r in bad.collect()) == sorted(want_bad)


def test_topic_select_is_exact(spark, odd_dir):
    got = log_queries.topic_select(spark, odd_dir)
    want = duckdb_rows(odd_dir, "SELECT count(*) FROM topic_messages WHERE topic = 'plant7/device-actions'")
    assert got.count() == want[0][0]
    assert {r.topic for r in got.select("topic").distinct().collect()} == {ACTION_TOPIC}


def _log_cases():
    from plantflow.plans import live_queries as lv

    return [
        ("action_payload_decode", log_queries.action_payload_decode, log_queries.ACTION_PAYLOAD_DECODE_SQL),
        ("status_payload_decode", log_queries.status_payload_decode, log_queries.STATUS_PAYLOAD_DECODE_SQL),
        ("topic_select", log_queries.topic_select, log_queries.TOPIC_SELECT_SQL),
        ("live_projection", lv.live_projection, lv.LIVE_PROJECTION_SQL),
        ("live_having_filter", lv.live_having_filter, lv.LIVE_HAVING_FILTER_SQL),
        ("live_top_n", lv.live_top_n, lv.LIVE_TOP_N_SQL),
        ("live_interval_join", lv.live_interval_join, lv.LIVE_INTERVAL_JOIN_SQL),
        ("live_hopping_window", lv.live_hopping_window, lv.LIVE_HOPPING_WINDOW_SQL),
        ("live_over_aggregation", lv.live_over_aggregation, lv.LIVE_OVER_AGGREGATION_SQL),
        ("live_pattern_recognition", lv.live_pattern_recognition, lv.LIVE_PATTERN_RECOGNITION_SQL),
    ]


@pytest.mark.parametrize("case", range(10))
def test_log_queries_match_duckdb(spark, odd_dir, case):
    name, fn, sql = _log_cases()[case]
    assert_same_bag(fn(spark, odd_dir), duckdb_rows(odd_dir, sql))
