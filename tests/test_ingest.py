"""Landed-line ingest and message decoding against a plain-Python decoder of the same rules."""

from __future__ import annotations

import pytest
from conftest import bag, spark_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rule_decoder import decode, is_blank

from plantflow.plans import file_queries
from plantflow.schemas import ACTION, STATUS
from plantflow.sources.json_lines import ingest_json_lines, strict_load
from plantflow.sources.tables import read_table
from plantflow.sources.topic_log import decode_payloads


def _expected_lines(rows, layout):
    accepted, rejected = [], []
    for path, line_no, line in rows:
        if is_blank(line):
            continue
        got = decode(line, layout, file_mode=True)
        if got is None:
            rejected.append((path, line_no, line))
        else:
            accepted.append((path, line_no) + got)
    return accepted, rejected


@pytest.mark.parametrize("table,layout", [("action_lines", ACTION), ("status_lines", STATUS)])
def test_ingest_matches_plain_decoder(spark, odd_dir, table, layout):
    lines = read_table(spark, odd_dir, table)
    rows = [tuple(r) for r in lines.select("path", "line_no", "line").collect()]
    want_ok, want_bad = _expected_lines(rows, layout)
    ok, bad = ingest_json_lines(lines, layout)
    assert bag(spark_rows(ok)) == bag(want_ok)
    assert bag(spark_rows(bad.select("path", "line_no", "line"))) == bag(want_bad)
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_edge_lines(spark):
    # Lines made up for the test: blank, explicit null, extra field, quoted integer,
    # missing field, wrong case, decimal id, impossible time, array, truncated text.
    lines = [
        "",
        "   ",
        '{"actionid": 1, "userid": null, "deviceid": 2, "event_name": null, "event_time": "2026-03-02 10:20:00"}',
        '{"actionid": "7", "userid": 1, "deviceid": 2, "event_name": "x", "event_time": "2026-03-02 10:20:00.5", "extra": true}',
        '{"actionid": 1, "userid": 1, "deviceid": 2, "event_time": "2026-03-02 10:20:00.000"}',
        '{"ActionId": 1, "userid": 1, "deviceid": 2, "event_name": "x", "event_time": "2026-03-02 10:20:00.000"}',
        '{"actionid": 12.5, "userid": 1, "deviceid": 2, "event_name": "x", "event_time": "2026-03-02 10:20:00.000"}',
        '{"actionid": 1, "userid": 1, "deviceid": 2, "event_name": "x", "event_time": "2026-02-30 10:20:00.000"}',
        '[1, 2]',
        '{"actionid": 1, "userid": 1',
        '{"actionid": 99999999999999999999, "userid": 1, "deviceid": 2, "event_name": "x", "event_time": "2026-03-02 10:20:00.000"}',
        '{"actionid": 1, "userid": 1, "deviceid": 2, "event_name": 5, "event_time": "2026-03-02 10:20:00.000"}',
    ]
    df = spark.createDataFrame(
        [("f.json", i + 1, s) for i, s in enumerate(lines)], "path string, line_no int, line string"
    )
    ok, bad = ingest_json_lines(df, ACTION)
    assert sorted(r.line_no for r in ok.collect()) == [3, 4]
    assert sorted(r.line_no for r in bad.collect()) == [5, 6, 7, 8, 9, 10, 11, 12]
    row = ok.where("line_no = 4").first()
    assert row.actionid == 7 and row.rowtime.microsecond == 500_000


def test_strict_load_fails_and_names_the_line(spark, sf_small):
    lines = read_table(spark, sf_small, "action_lines")
    with pytest.raises(PySparkException, match=r"line at landing/actions/.*:[0-9]+"):
        strict_load(lines, ACTION).count()


def test_strict_load_passes_clean_lines(spark):
    # A made-up clean line with an extra field and an explicit null, plus a blank line.
    df = spark.createDataFrame(
        [("a.json", 1, '{"deviceid": 2, "name": null, "status": "connected", "event_time": "2026-03-02 10:20:00.000", "x": 1}'),
         ("a.json", 2, " ")],
        "path string, line_no int, line string",
    )
    got = strict_load(df, STATUS).collect()
    assert len(got) == 1 and got[0].deviceid == 2 and got[0].name is None


def test_file_query_matches_table_form(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "action_lines").select("path", "line_no", "line").collect()]
    want, _ = _expected_lines(rows, ACTION)
    got = file_queries.file_group_aggregation(spark, odd_dir)
    counts = {}
    for r in want:
        counts[r[3]] = counts.get(r[3], 0) + 1
    assert bag(spark_rows(got)) == bag([(n, u) for u, n in counts.items()])


FILE_CASES = [
    ("action_file_ingest", file_queries.action_file_ingest, file_queries.ACTION_FILE_INGEST_SQL),
    ("status_file_ingest", file_queries.status_file_ingest, file_queries.STATUS_FILE_INGEST_SQL),
    ("file_projection", file_queries.file_projection, file_queries.FILE_PROJECTION_SQL),
    ("file_tumbling_window", file_queries.file_tumbling_window, file_queries.FILE_TUMBLING_WINDOW_SQL),
    ("file_hopping_window", file_queries.file_hopping_window, file_queries.FILE_HOPPING_WINDOW_SQL),
    ("file_cumulate_window", file_queries.file_cumulate_window, file_queries.FILE_CUMULATE_WINDOW_SQL),
    ("file_group_aggregation", file_queries.file_group_aggregation, file_queries.FILE_GROUP_AGGREGATION_SQL),
    ("file_window_aggregation", file_queries.file_window_aggregation, file_queries.FILE_WINDOW_AGGREGATION_SQL),
    ("file_over_aggregation", file_queries.file_over_aggregation, file_queries.FILE_OVER_AGGREGATION_SQL),
    ("file_regular_join", file_queries.file_regular_join, file_queries.FILE_REGULAR_JOIN_SQL),
    ("file_interval_join", file_queries.file_interval_join, file_queries.FILE_INTERVAL_JOIN_SQL),
    ("file_window_join", file_queries.file_window_join, file_queries.FILE_WINDOW_JOIN_SQL),
    ("file_where_filter", file_queries.file_where_filter, file_queries.FILE_WHERE_FILTER_SQL),
    ("file_having_filter", file_queries.file_having_filter, file_queries.FILE_HAVING_FILTER_SQL),
    ("file_top_n", file_queries.file_top_n, file_queries.FILE_TOP_N_SQL),
    ("file_pattern_recognition", file_queries.file_pattern_recognition, file_queries.FILE_PATTERN_RECOGNITION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", FILE_CASES, ids=[c[0] for c in FILE_CASES])
def test_file_queries_match_duckdb(spark, odd_dir, name, fn, sql):
    from conftest import assert_same_bag, duckdb_rows

    assert_same_bag(fn(spark, odd_dir), duckdb_rows(odd_dir, sql))


def test_only_a_single_complete_object_is_accepted(spark):
    """Made-up lines and messages with text around or inside an otherwise valid object."""
    good = '{"deviceid": 4, "name": "a ]} b", "status": "connected", "event_time": "2026-03-04 05:06:07"}'
    spoilt = [f"{good} junk", good * 2, f"{good} ]", f"{good},0] x", f"{good},{good}", good.replace("4,", '"4\\n",'), good[:-1]]
    lines = spark.createDataFrame([("p", i, t) for i, t in enumerate([good, f"  {good} ", *spoilt])], "path string, line_no int, line string")
    accepted, rejected = ingest_json_lines(lines, STATUS)
    assert sorted(r.line_no for r in accepted.collect()) == [0, 1]
    assert rejected.count() == len(spoilt)
    messages = lines.select(F.col("line_no").cast("bigint").alias("msg_id"), F.col("line").cast("binary").alias("payload"))
    accepted, rejected = decode_payloads(messages, STATUS)
    assert sorted(r.msg_id for r in accepted.collect()) == [0, 1] and rejected.count() == len(spoilt)


def test_streamed_text_files_keep_their_line_numbers(spark, tmp_path):
    from plantflow.plans.ingest_queries import LINES_QUARANTINE_SCHEMA, lines_ingest_stream
    from plantflow.plans.stream_queries import Job
    from plantflow.sources.json_lines import read_json_lines

    (tmp_path / "in").mkdir()
    for name, n in (("small", 20), ("large", 3000)):
        (tmp_path / "in" / f"{name}.json").write_text("".join(f"{name} {i}\n" for i in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = lines_ingest_stream(
            read_json_lines(spark, str(tmp_path / "in"), streaming=True), STATUS, Job(spark, "numbers", str(tmp_path / "job"))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = split.quarantine(LINES_QUARANTINE_SCHEMA).collect()
    assert len(rows) == 3020 and all(r.line.split()[1] == str(r.line_no) for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_times_do_not_depend_on_the_session_zone(spark, zone):
    from plantflow.functions.time import from_micros, to_micros

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT explode(sequence(0, 120)) AS m").select(
            F.expr("timestamp_ntz'2026-03-08 01:30:00.123456' + make_dt_interval(0, 0, m)").alias("t"), "m"
        )
        rows = times.select("m", "t", to_micros("t", True).alias("n"), from_micros(to_micros("t", True), True).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r.n == 1772933400123456 + r.m * 60_000_000 and r.back == r.t for r in rows)
