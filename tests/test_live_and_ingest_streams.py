"""Message-log streams and continuous ingest against batch decoding plus DuckDB statements."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from conftest import assert_same_bag, bag, spark_rows

from plantflow.plans import ingest_queries, live_queries
from plantflow.plans import stream_queries as s
from plantflow.schemas import ACTION, ACTION_TOPIC, STATUS, STATUS_TOPIC
from plantflow.sources.json_lines import ingest_json_lines
from plantflow.sources.tables import read_table
from plantflow.sources.topic_log import decode_payloads, select_topic


@pytest.fixture(scope="module")
def decoded(spark, odd_dir):
    """Actions and status decoded in batch from the log, as DuckDB views with ``rt``."""
    log = read_table(spark, odd_dir, "topic_messages")
    actions, _ = decode_payloads(select_topic(log, ACTION_TOPIC), ACTION)
    status, _ = decode_payloads(select_topic(log, STATUS_TOPIC), STATUS)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in (("decoded_actions", actions), ("decoded_status", status)):
        table = df.withColumnRenamed("rowtime", "rt").toArrow()
        con.register(name + "_arrow", table)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_arrow")
    return con


def _rows(con, sql):
    return con.execute(sql).fetchall()


MARKED = s.marked_sql("decoded_actions", "msg_id")

LIVE = [
    ("live_tumbling_window", live_queries.live_tumbling_window, s.tumbling_late_sql(MARKED)),
    ("live_hopping_window", live_queries.live_hopping_window, s.hopping_late_sql(MARKED)),
    ("live_cumulate_window", live_queries.live_cumulate_window, s.cumulate_late_sql(MARKED)),
    ("live_over_aggregation", live_queries.live_over_aggregation, s.over_late_sql(MARKED)),
    ("live_projection", live_queries.live_projection, "SELECT event_name FROM decoded_actions"),
    ("live_where_filter", live_queries.live_where_filter,
     "SELECT actionid, userid, deviceid, event_name, rt FROM decoded_actions WHERE userid = 1"),
    ("live_group_aggregation", live_queries.live_group_aggregation,
     "SELECT count(*), userid FROM decoded_actions GROUP BY userid"),
    ("live_having_filter", live_queries.live_having_filter,
     "SELECT deviceid, count(*) FROM decoded_actions WHERE deviceid > 1 GROUP BY deviceid"),
    ("live_top_n", live_queries.live_top_n,
     "SELECT actionid, userid, deviceid, event_name, rt, row_number() OVER (ORDER BY rt DESC, actionid, "
     "userid NULLS FIRST, deviceid NULLS FIRST, event_name NULLS FIRST) AS rn FROM decoded_actions QUALIFY rn <= 2"),
    ("live_regular_join", live_queries.live_regular_join,
     "SELECT a.deviceid, a.event_name, a.rt, d.name, d.status, d.rt FROM decoded_actions a "
     "JOIN decoded_status d ON a.deviceid = d.deviceid"),
    ("live_interval_join", live_queries.live_interval_join,
     "SELECT a.deviceid, a.event_name, a.rt, d.name, d.status, d.rt FROM decoded_actions a "
     "JOIN decoded_status d ON a.deviceid = d.deviceid AND a.rt >= d.rt"),
    ("live_window_join", live_queries.live_window_join,
     s.window_join_late_sql(MARKED, s.marked_sql("decoded_status", "msg_id"))),
]


@pytest.mark.parametrize("name,fn,sql", LIVE, ids=[c[0] for c in LIVE])
def test_live_query_matches(spark, odd_dir, decoded, name, fn, sql):
    want = _rows(decoded, sql)
    assert want
    assert_same_bag(fn(spark, odd_dir), want)


def test_live_pattern_finds_a_pair(spark, tmp_path):
    """Made-up messages: user 5 uses device 1 and then device 2; user 6 in the other order, user 7
    with another device between, and user 8's second action is late."""
    steps = [(5, 1), (6, 2), (7, 1), (8, 1), (5, 2), (6, 1), (7, 3), (7, 2)]
    rows = [(u, d, f"2026-03-02 10:00:{i:02d}.000") for i, (u, d) in enumerate(steps)] + [(8, 2, "2026-03-02 10:00:05.500")]
    action = '{"actionid": %d, "userid": %d, "deviceid": %d, "event_name": "press", "event_time": "%s"}'
    log = [(i, ACTION_TOPIC, bytearray((action % (i, *row)).encode())) for i, row in enumerate(rows)]
    log = spark.createDataFrame(log, "msg_id bigint, topic string, payload binary")
    log.withColumn("received_at", F.lit("2026-03-02 11:00:00").cast("timestamp")).coalesce(1).write.parquet(f"{tmp_path}/topic_messages.parquet")
    assert spark_rows(live_queries.live_pattern_recognition(spark, str(tmp_path))) == [(1, 2)]


def _land_log(data_dir, parts):
    table = pq.read_table(os.path.join(data_dir, "topic_messages.parquet")).sort_by("msg_id")
    landing = tempfile.mkdtemp(prefix="log-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(landing, f"log-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return landing


def test_live_windows_over_many_batches(spark, odd_dir, decoded):
    landing = _land_log(odd_dir, parts=5)
    job = s.Job(spark, "live_cumulate_many")
    from plantflow.operators.windows import WindowKind

    stream = live_queries.log_stream(spark, landing, max_files_per_trigger=1)
    got = live_queries.window_counts_stream(spark, stream, WindowKind.cumulating("10 minutes", "2 minutes"), job)
    assert_same_bag(got, _rows(decoded, s.cumulate_late_sql(MARKED)))


def test_topic_ingest_resumes_without_loss_or_repeats(spark, odd_dir):
    landing = _land_log(odd_dir, parts=4)
    parked = tempfile.mkdtemp(prefix="parked-")
    late = sorted(os.listdir(landing))[2:]
    for f in late:
        os.rename(os.path.join(landing, f), os.path.join(parked, f))
    job = s.Job(spark, "topic_ingest_restart")
    ingest_queries.topic_ingest_stream(
        live_queries.log_stream(spark, landing, max_files_per_trigger=1), ACTION, ACTION_TOPIC, job
    )
    for i, f in enumerate(late):
        os.rename(os.path.join(parked, f), os.path.join(landing, f))
        os.utime(os.path.join(landing, f), (time.time() + i, time.time() + i))
    split = ingest_queries.topic_ingest_stream(
        live_queries.log_stream(spark, landing, max_files_per_trigger=1), ACTION, ACTION_TOPIC, job
    )
    ok, bad = decode_payloads(select_topic(read_table(spark, odd_dir, "topic_messages"), ACTION_TOPIC), ACTION)
    got = split.table(ingest_queries.messages_schema(ACTION))
    assert bag(spark_rows(got)) == bag(spark_rows(ok))
    got_bad = split.quarantine(ingest_queries.MESSAGES_QUARANTINE_SCHEMA)
    assert bag(spark_rows(got_bad)) == bag(spark_rows(bad))


def test_file_stream_ingest_matches_batch(spark, odd_dir):
    got = ingest_queries.action_file_stream_ingest(spark, odd_dir)
    ok, _ = ingest_json_lines(read_table(spark, odd_dir, "action_lines"), ACTION)
    assert bag(spark_rows(got)) == bag(spark_rows(ok))


def test_landed_text_files_stream_with_line_numbers(spark, odd_dir):
    """Lines written back to text files, one file per landed path, and ingested as a stream."""
    rows = read_table(spark, odd_dir, "status_lines").orderBy("path", "line_no").collect()
    landing = tempfile.mkdtemp(prefix="text-")
    files = {}
    for r in rows:
        files.setdefault(r.path, []).append(r)
    names = {}
    for i, (path, lines) in enumerate(sorted(files.items())):
        name = os.path.join(landing, f"f{i:05d}.json")
        names["file:" + name] = path
        by_no = {r.line_no: r.line for r in lines}
        with open(name, "w", encoding="utf-8") as fh:
            fh.write("\n".join(by_no.get(n, "") for n in range(1, max(by_no) + 1)) + "\n")
    from plantflow.sources.json_lines import read_json_lines

    job = s.Job(spark, "text_ingest")
    split = ingest_queries.lines_ingest_stream(read_json_lines(spark, landing, streaming=True), STATUS, job)
    got = [(names[r.path],) + tuple(r)[1:] for r in split.table(ingest_queries.lines_schema(STATUS)).collect()]
    ok, _ = ingest_json_lines(read_table(spark, odd_dir, "status_lines").dropDuplicates(["path", "line_no"]), STATUS)
    assert bag(got) == bag(spark_rows(ok))


def test_named_runner_modes(spark, odd_dir):
    from plantflow.plans import file_queries, runner

    a = runner.run_query(spark, odd_dir, "testing", "HAVINGFILTER")
    b = file_queries.file_having_filter(spark, odd_dir)
    assert bag(spark_rows(a)) == bag(spark_rows(b))
    with pytest.raises(ValueError):
        runner.run_query(spark, odd_dir, "other", "projection")
    with pytest.raises(ValueError):
        runner.run_query(spark, odd_dir, "live", "noSuchQuery")


def test_json_table_from_text_files(spark, tmp_path):
    from plantflow.sources.json_lines import read_json_table

    # Two made-up landed files: one clean line, one blank line, one line missing a field.
    (tmp_path / "a.json").write_text(
        '{"deviceid": 2, "name": "n", "status": "connected", "event_time": "2026-03-02 10:20:00.000"}\n\n'
    )
    (tmp_path / "b.json").write_text('{"deviceid": 3, "name": "m", "event_time": "2026-03-02 10:21:00"}\n')
    rows, bad = read_json_table(spark, str(tmp_path), STATUS)
    assert [(r.deviceid, r.line_no) for r in rows.collect()] == [(2, 1)]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(1, "missing field status")]
    strict, _ = read_json_table(spark, str(tmp_path), STATUS, strict=True)
    with pytest.raises(Exception, match="b.json:1"):
        strict.collect()


def test_named_runner_live_mode(spark, odd_dir):
    from plantflow.plans import runner

    a = runner.run_query(spark, odd_dir, "live", "WhereFilter")
    b = live_queries.live_where_filter(spark, odd_dir)
    assert bag(spark_rows(a)) == bag(spark_rows(b))


def test_live_query_resumes_on_the_same_job(spark, odd_dir, decoded):
    landing = _land_log(odd_dir, parts=4)
    parked = tempfile.mkdtemp(prefix="parked-")
    late = sorted(os.listdir(landing))[2:]
    for f in late:
        os.rename(os.path.join(landing, f), os.path.join(parked, f))
    job = s.Job(spark, "live_follow")
    data_dir = tempfile.mkdtemp(prefix="follow-")
    os.symlink(landing, os.path.join(data_dir, "topic_messages.parquet"))
    live_queries.run_live_query(spark, data_dir, "tumblingWindow", job)
    for i, f in enumerate(late):
        os.rename(os.path.join(parked, f), os.path.join(landing, f))
        os.utime(os.path.join(landing, f), (time.time() + i, time.time() + i))
    got = live_queries.run_live_query(spark, data_dir, "TUMBLINGWINDOW", job)
    assert_same_bag(got, _rows(decoded, s.tumbling_late_sql(MARKED)))


def test_line_numbers_across_many_splits(spark, tmp_path):
    from plantflow.sources.json_lines import read_json_lines

    # A made-up landed file long enough to be cut into many small splits.
    lines = [f'{{"n": {i}, "pad": "{"x" * (i % 17)}"}}' if i % 5 else "" for i in range(1, 400)]
    (tmp_path / "big.json").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.json").write_text("a\r\nb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_json_lines(spark, str(tmp_path))
        got = {(r.path.rsplit("/", 1)[-1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {("big.json", i + 1): line for i, line in enumerate(lines)}
    want.update({("small.json", 1): "a", ("small.json", 2): "b"})
    assert got == want


def test_runner_strict_testing_mode_fails_on_dirty_lines(spark, odd_dir):
    from plantflow.plans import runner

    with pytest.raises(Exception, match="invalid action line at"):
        runner.run_query(spark, odd_dir, "testing", "projection", strict=True).collect()


def test_strict_join_writes_nothing_when_a_status_line_is_invalid(spark, odd_dir, tmp_path):
    from plantflow.plans import file_queries, storage

    os.symlink(os.path.join(odd_dir, "clean_action_lines.parquet"), tmp_path / "action_lines.parquet")
    os.symlink(os.path.join(odd_dir, "status_lines.parquet"), tmp_path / "status_lines.parquet")
    root = storage.checkpoint_root(spark).removeprefix("file:")
    runs = os.path.join(root, "plantflow", "file_regularjoin", "*")
    before = glob.glob(runs)
    with pytest.raises(Exception, match="invalid status line at"):
        file_queries.run_file_query(spark, str(tmp_path), "regularJoin", strict=True)
    assert glob.glob(runs) == before
