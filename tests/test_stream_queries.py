"""Streaming queries: final results against DuckDB statements, independence from how the
input is cut into micro-batches, and restarts from the checkpoint."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from conftest import assert_same_bag, bag, duckdb_rows, spark_rows

from plantflow.operators.joins import interval_join, regular_join
from plantflow.sources.tables import read_table
from plantflow.operators.windows import WindowKind
from plantflow.plans import catalog
from plantflow.plans import stream_queries as s
from plantflow.plans import table_queries as t
from plantflow.streaming import jobs, joins, window_pairs
from plantflow.streaming.state import BatchTables, session_settings

SINGLE = [
    ("late_actions", s.late_actions, s.LATE_ACTIONS_SQL),
    ("late_status", s.late_status, s.LATE_STATUS_SQL),
    ("stream_tumbling_window", s.stream_tumbling_window, s.STREAM_TUMBLING_WINDOW_SQL),
    ("stream_hopping_window", s.stream_hopping_window, s.STREAM_HOPPING_WINDOW_SQL),
    ("stream_cumulate_window", s.stream_cumulate_window, s.STREAM_CUMULATE_WINDOW_SQL),
    ("stream_over_aggregation", s.stream_over_aggregation, s.STREAM_OVER_AGGREGATION_SQL),
    ("stream_pattern_recognition", s.stream_pattern_recognition, s.STREAM_PATTERN_RECOGNITION_SQL),
    ("stream_where_filter", s.stream_where_filter, t.WHERE_FILTER_SQL),
    ("stream_projection", s.stream_projection, t.PROJECTION_SQL),
    ("stream_regular_join", s.stream_regular_join, t.REGULAR_JOIN_SQL),
    ("stream_interval_join", s.stream_interval_join, t.INTERVAL_JOIN_SQL),
    ("stream_window_join", s.stream_window_join, s.STREAM_WINDOW_JOIN_SQL),
    ("stream_group_aggregation", s.stream_group_aggregation, t.GROUP_AGGREGATION_SQL),
    ("stream_having_filter", s.stream_having_filter, t.HAVING_FILTER_SQL),
    ("stream_top_n", s.stream_top_n, t.TOP_N_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SINGLE, ids=[c[0] for c in SINGLE])
def test_final_result_matches_duckdb(spark, odd_dir, name, fn, sql):
    assert_same_bag(fn(spark, odd_dir), duckdb_rows(odd_dir, sql))


def _land_in_arrival_order(spark, data_dir, parts, name="device_actions", tie="actionid"):
    """Split a table into ``parts`` files by arrival order, for replay as a stream."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    # Rows that arrive at one instant may not be split: a null id comes first, which Arrow puts last.
    table = table.sort_by([("received_at", "ascending"), (tie, "ascending")])
    landing = tempfile.mkdtemp(prefix="landing-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return landing, files


def _hide(files):
    """Move files out of the landing folder so that they land later."""
    parked = tempfile.mkdtemp(prefix="parked-")
    moved = []
    for f in files:
        target = os.path.join(parked, os.path.basename(f))
        os.rename(f, target)
        moved.append((target, f))
    return moved


def _land(moved):
    for i, (parked, original) in enumerate(moved):
        os.rename(parked, original)
        stamp = time.time() + i
        os.utime(original, (stamp, stamp))


RESTARTED = [
    ("tumbling", lambda sp, st, job: s.window_counts_stream(sp, st, WindowKind.tumbling("10 minutes"), job), s.STREAM_TUMBLING_WINDOW_SQL),
    ("cumulating", lambda sp, st, job: s.window_counts_stream(sp, st, WindowKind.cumulating("10 minutes", "2 minutes"), job), s.STREAM_CUMULATE_WINDOW_SQL),
    ("over", lambda sp, st, job: s.over_aggregation_stream(sp, st, job), s.STREAM_OVER_AGGREGATION_SQL),
    ("pattern", lambda sp, st, job: s.pattern_stream(sp, st, job), s.STREAM_PATTERN_RECOGNITION_SQL),
    ("top_n", lambda sp, st, job: s.top_n_stream(sp, st, job).current(), t.TOP_N_SQL),
    ("group", lambda sp, st, job: s.group_aggregation_stream(sp, st, job), t.GROUP_AGGREGATION_SQL),
    ("where", lambda sp, st, job: s.where_filter_stream(sp, st, job), t.WHERE_FILTER_SQL),
]


@pytest.mark.parametrize("name,run,sql", RESTARTED, ids=[c[0] for c in RESTARTED])
def test_many_batches_and_a_restart(spark, odd_dir, name, run, sql):
    landing, files = _land_in_arrival_order(spark, odd_dir, parts=6)
    later = _hide(files[3:])
    job = s.Job(spark, f"restart_{name}")
    run(spark, s.action_stream(spark, landing, max_files_per_trigger=1), job)
    _land(later)
    got = run(spark, s.action_stream(spark, landing, max_files_per_trigger=2), job)
    assert_same_bag(got, duckdb_rows(odd_dir, sql))


def test_changelogs_fold_to_the_batch_result(spark, odd_dir):
    log = s.changelog_group_aggregation(spark, odd_dir)
    rows = spark_rows(log.select("op", "version", "userid", "number_of_results_per_user"))
    last = {}
    for op, version, user, n in rows:
        if op in ("+I", "+U") and version >= last.get(user, (0, 0))[0]:
            last[user] = (version, n)
    folded = [(n, u) for u, (_, n) in last.items()]
    assert bag(folded) == bag(duckdb_rows(odd_dir, t.GROUP_AGGREGATION_SQL))
    firsts = [r for r in rows if r[1] == 1]
    assert all(r[0] == "+I" for r in firsts)


def test_having_changelog_has_only_devices_above_one(spark, odd_dir):
    log = s.changelog_having_filter(spark, odd_dir)
    last = {}
    for r in log.collect():
        if r.op != "-U" and r.version >= last.get(r.deviceid, (0, None))[0]:
            last[r.deviceid] = (r.version, (r.deviceid, r[log.columns[-1]]))
    want = duckdb_rows(odd_dir, "SELECT deviceid, count(*) FROM device_actions WHERE deviceid > 1 GROUP BY deviceid")
    assert want and bag([row for _, row in last.values()]) == bag(want)


def test_top_n_changelog_ends_at_the_top_rows(spark, odd_dir):
    landing, files = _land_in_arrival_order(spark, odd_dir, parts=4)
    job = s.Job(spark, "changelog_top_n_many")
    log = s.top_n_stream(spark, s.action_stream(spark, landing, max_files_per_trigger=1), job)
    changes = log.changes().collect()
    last = {}
    for r in changes:
        if r.op in ("+I", "+U") and r.version >= last.get(r.rownum, (0, None))[0]:
            last[r.rownum] = (r.version, (r.actionid, r.userid, r.deviceid, r.event_name, r.rowtime, r.rownum))
    assert bag([v for _, v in last.values()]) == bag(duckdb_rows(odd_dir, t.TOP_N_SQL))
    assert {r.op for r in changes} <= {"+I", "-U", "+U"}


def test_window_join_across_batches_and_a_restart(spark, odd_dir):
    """However the two streams are cut into batches, the same rows are late."""
    want = duckdb_rows(odd_dir, s.STREAM_WINDOW_JOIN_SQL)
    assert len(want) < len(duckdb_rows(odd_dir, t.WINDOW_JOIN_SQL))
    actions, files = _land_in_arrival_order(spark, odd_dir, parts=6)
    status, more = _land_in_arrival_order(spark, odd_dir, parts=4, name="device_status", tie="deviceid")
    later = [*_hide(files[3:]), *_hide(more[1:])]
    job = s.Job(spark, "window_join_restart")
    run = lambda n: s.window_join_stream(s.action_stream(spark, actions, n), s.status_stream(spark, status, n), job)
    run(1)
    _land(later)
    assert_same_bag(run(1), want)
    waiting = job.tables.latest("actions_waiting", window_pairs.WAITING_SCHEMA).count()
    assert 0 < waiting < read_table(spark, odd_dir, "device_actions").count() / 10


@pytest.mark.parametrize("join,sql", [(regular_join, t.REGULAR_JOIN_SQL), (interval_join, t.INTERVAL_JOIN_SQL)])
def test_history_joins_keep_each_row_once_across_batches_and_a_restart(spark, odd_dir, join, sql):
    actions, files = _land_in_arrival_order(spark, odd_dir, parts=4)
    status, more = _land_in_arrival_order(spark, odd_dir, parts=3, name="device_status", tie="deviceid")
    later = [*_hide(files[2:]), *_hide(more[1:])]
    job = s.Job(spark, "history_join_restart")
    run = lambda: s.history_join_stream(s.action_stream(spark, actions, 1), s.status_stream(spark, status, 1), join, job)
    run()
    _land(later)
    assert_same_bag(run(), duckdb_rows(odd_dir, sql))
    known = sum(read_table(spark, odd_dir, n).where("deviceid IS NOT NULL").count() for n in ("device_actions", "device_status"))
    assert job.tables.read_all("rows", joins.ROW_SCHEMA).count() == known


def test_joined_pairs_are_written_by_many_tasks_with_plain_timestamps(spark, tmp_path):
    """Made-up rows with long names, about 20 MB in all."""
    start = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    actions = spark.range(60_000).selectExpr(
        "id AS deviceid", "repeat(sha2(string(id), 512) || sha2(string(-id), 512), 4) AS event_name", "string(null) AS name", "string(null) AS status", "true AS is_action"
    )
    status = spark.range(60_000).selectExpr("id AS deviceid", "string(null) AS event_name", "'n' AS name", "'on' AS status", "false AS is_action")
    batch = actions.union(status).withColumn("rowtime", F.lit(start)).select(*joins.ROW_SCHEMA.names)
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.parquet.outputTimestampType", "spark.sql.autoBroadcastJoinThreshold")
    before = {key: spark.conf.get(key) for key in keys}
    # So that the size alone decides how many tasks write.
    with session_settings(spark, {keys[2]: "-1", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}):
        handler = joins.HistoryPairs(BatchTables(spark, str(tmp_path)), regular_join)
        handler(batch, 0)
    assert handler.pairs().count() == 60_000
    files = [str(p) for p in (tmp_path / "pairs").rglob("*.parquet")]
    assert len(files) > 1
    schema = pq.ParquetFile(files[0]).schema
    assert {schema.column(i).physical_type for i in range(len(schema)) if schema.column(i).name.endswith("time")} == {"INT64"}
    assert {key: spark.conf.get(key) for key in keys} == before


def test_a_busy_device_in_one_window_is_dealt_over_tasks(spark):
    """Made-up rows: device 7 has nearly all actions of its window."""
    start = dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc)
    row = lambda device, label, i, new: (device, label, start + dt.timedelta(seconds=i), start, start, new)
    schema = T.StructType([*window_pairs.WAITING_SCHEMA.fields, T.StructField("new", T.BooleanType())])
    actions = [row(7 if i % 20 else 8, f"press {i}", i, i > 30) for i in range(60)]
    status = [row(device, f"name {i}", i, i > 2) for device in (7, 8, 9) for i in range(5)]
    want = [(a[1], d[1], a[0]) for a in actions for d in status if a[0] == d[0] and (a[5] or d[5])]
    sides = spark.createDataFrame(actions, schema), spark.createDataFrame(status, schema)
    for hot_rows in (10, 1000):
        got = window_pairs.pair_rows(*sides, hot_rows).select("event_name", "name", "deviceid")
        assert bag(spark_rows(got)) == bag(want)


@pytest.mark.parametrize("salts", [1, 8])
def test_joins_of_a_dominant_device_across_a_restart(spark, tmp_path, salts):
    """Device 7 (made up for the test) has nearly all rows; null devices match nothing."""
    time_of = lambda i: dt.datetime(2026, 5, 4, 10, i % 60, tzinfo=dt.timezone.utc)
    actions = [(None if i == 5 else 3 if i == 6 else 7, f"press {i}", time_of(i)) for i in range(40)]
    status = [(None if i == 1 else 3 if i == 2 else 7, f"name {i}", "on", time_of(7 * i)) for i in range(8)]
    schemas = {
        "actions": "deviceid bigint, event_name string, rowtime timestamp",
        "status": "deviceid bigint, name string, status string, rowtime timestamp",
    }

    def land(name, rows):
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        a, d = (spark.readStream.schema(schemas[n]).parquet(str(tmp_path / n)) for n in schemas)
        jobs.append_to_table(joins.stream_interval_join(a, d, salts), str(tmp_path / "out"), str(tmp_path / "progress"))
        return spark.read.parquet(str(tmp_path / "out"))

    land("actions", actions[:25])
    land("status", status[:3])
    run()
    land("actions", actions[25:])
    land("status", status[3:])
    want = [(a[0], a[1], d[1]) for a in actions for d in status if a[0] is not None and a[0] == d[0] and a[2] >= d[3]]
    assert bag(spark_rows(run().select("deviceid", "event_name", "name"))) == bag(want)


def test_upsert_snapshots_keep_the_current_rows(spark, odd_dir):
    landing, _ = _land_in_arrival_order(spark, odd_dir, parts=5)
    job = s.Job(spark, "upsert_snapshots")
    log = jobs.UpsertLog(job.tables, "userid", s.GROUP_SCHEMA, snapshot_every=2)
    stream = s.action_stream(spark, landing, max_files_per_trigger=1)
    counts = catalog.group_aggregation(stream).select("userid", "number_of_results_per_user")
    jobs.foreach_batch(counts, log, job.checkpoint, mode="update")
    got = log.current().select("number_of_results_per_user", "userid")
    assert_same_bag(got, duckdb_rows(odd_dir, t.GROUP_AGGREGATION_SQL))


def test_changelog_stream_resumes(spark, odd_dir):
    landing, files = _land_in_arrival_order(spark, odd_dir, parts=4)
    later = _hide(files[2:])
    job = s.Job(spark, "changelog_restart")

    def run():
        stream = s.action_stream(spark, landing, max_files_per_trigger=1)
        return jobs.changelog_of_counts(stream, "deviceid", "n", job.tables, job.checkpoint)

    run()
    _land(later)
    rows = run().collect()
    last = {}
    for r in rows:
        if r.op != "-U" and r.version >= last.get(r.deviceid, (0, 0))[0]:
            last[r.deviceid] = (r.version, r.n)
    versions = {}
    for r in rows:
        versions.setdefault(r.deviceid, []).append((r.version, r.op))
    for seq in versions.values():
        vs = sorted({v for v, _ in seq})
        assert vs == list(range(1, len(vs) + 1))
    want = duckdb_rows(odd_dir, "SELECT deviceid, count(*) FROM device_actions GROUP BY deviceid")
    assert bag([(k, n) for k, (_, n) in last.items()]) == bag(want)


class _FailOnce:
    """Runs a handler, then fails once on one batch after its outputs are written, as a lost
    driver would between writing a batch and committing it."""

    def __init__(self, handler, batch_id):
        self.handler = handler
        self.batch_id = batch_id
        self.failed = False

    def __call__(self, batch, batch_id):
        self.handler(batch, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("simulated failure after the batch's writes")


@pytest.mark.parametrize("kind", ["windows", "running", "pattern", "top"])
def test_a_batch_that_fails_after_writing_is_redone_once(spark, odd_dir, kind):
    from pyspark.errors import StreamingQueryException

    from plantflow.sources.tables import action_view
    from plantflow.streaming import jobs
    from plantflow.streaming.watermarked import PatternPairs, RunningCount, WindowCounts

    landing, _ = _land_in_arrival_order(spark, odd_dir, parts=5)
    job = s.Job(spark, f"fail_{kind}")
    handler, sql = {
        "windows": (WindowCounts(job.tables, s.TABLE_ARRIVAL, WindowKind.hopping("10 minutes", "5 minutes")), s.STREAM_HOPPING_WINDOW_SQL),
        "running": (RunningCount(job.tables, s.TABLE_ARRIVAL), s.STREAM_OVER_AGGREGATION_SQL),
        "pattern": (PatternPairs(job.tables, s.TABLE_ARRIVAL), s.STREAM_PATTERN_RECOGNITION_SQL),
        "top": (s.top_n_log(job), t.TOP_N_SQL),
    }[kind]
    flaky = _FailOnce(handler, 2)
    stream = s.action_stream(spark, landing, max_files_per_trigger=1)
    if kind == "top":
        stream = action_view(stream)
    with pytest.raises(StreamingQueryException):
        jobs.foreach_batch(stream, flaky, job.checkpoint)
    stream = s.action_stream(spark, landing, max_files_per_trigger=1)
    if kind == "top":
        stream = action_view(stream)
    jobs.foreach_batch(stream, flaky, job.checkpoint)
    got = handler.current() if kind == "top" else handler.final()
    assert_same_bag(got, duckdb_rows(odd_dir, sql))


def test_user_window_stream_has_every_window_without_late_records(spark, odd_dir):
    size, ends = dt.timedelta(minutes=10), {"hopping": 5, "cumulating": 2}
    want, seen = {}, dt.datetime.min
    for r in read_table(spark, odd_dir, "user_records").toLocalIterator():
        period = r.timeValue - dt.timedelta(minutes=r.timeValue.minute % 10, seconds=r.timeValue.second, microseconds=r.timeValue.microsecond)
        for kind, step in ends.items():
            for n in range(1, 20 // step + 1):
                end = period + n * dt.timedelta(minutes=step)
                start = end - size if kind == "hopping" else period
                if start <= r.timeValue < end <= start + size and seen < end:
                    want[kind, start, end] = want.get((kind, start, end), 0) + (r.nameid is not None)
        seen = max(seen, r.timeValue)
    got = s.stream_user_window_counts(spark, odd_dir)
    assert {tuple(r[:3]): r[3] for r in got.collect()} == want
    assert got.count() == len(want)


@pytest.mark.parametrize("kind", ["running", "pattern"])
def test_keyed_state_snapshots_across_failures_and_restarts(spark, odd_dir, kind):
    from pyspark.errors import StreamingQueryException

    from plantflow.streaming import jobs
    from plantflow.streaming.watermarked import PatternPairs, RunningCount

    landing, files = _land_in_arrival_order(spark, odd_dir, parts=6)
    later = _hide(files[4:])
    job = s.Job(spark, f"snapshots_{kind}")
    make = RunningCount if kind == "running" else PatternPairs
    sql = s.STREAM_OVER_AGGREGATION_SQL if kind == "running" else s.STREAM_PATTERN_RECOGNITION_SQL
    flaky = _FailOnce(make(job.tables, s.TABLE_ARRIVAL, snapshot_every=2), 3)
    with pytest.raises(StreamingQueryException):
        jobs.foreach_batch(s.action_stream(spark, landing, max_files_per_trigger=1), flaky, job.checkpoint)
    jobs.foreach_batch(s.action_stream(spark, landing, max_files_per_trigger=1), flaky, job.checkpoint)
    _land(later)
    handler = make(job.tables, s.TABLE_ARRIVAL, snapshot_every=2)
    jobs.foreach_batch(s.action_stream(spark, landing, max_files_per_trigger=1), handler, job.checkpoint)
    assert_same_bag(handler.final(), duckdb_rows(odd_dir, sql))
