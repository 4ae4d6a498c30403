"""Operators against brute-force Python on rows built here, including odd rows (null keys,
tied times, copies), with slices small enough that the skew-splitting paths are exercised."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import bag, spark_rows
from pyspark.sql import functions as F

from plantflow.operators.lateness import arrival_slice_by_time, with_arrival_watermark, with_slices
from plantflow.operators.ordered import consecutive_pairs, running_count, top_n
from plantflow.operators.windows import WindowKind, window_counts

BASE = dt.datetime(2026, 3, 2, 15, 0, 0)
SCHEMA = "actionid bigint, userid bigint, deviceid bigint, rowtime timestamp, received_at timestamp"


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        t = BASE + dt.timedelta(milliseconds=rnd.choice([0, 500, 1000, 1500]) + 1000 * rnd.randrange(40))
        arrival = t + dt.timedelta(milliseconds=rnd.randrange(-2000, 30000))
        user = rnd.choice([1, 1, 1, 2, 3, None])
        device = rnd.choice([1, 2, 2, 3, None])
        out.append((i, user, device, t, arrival))
        if rnd.random() < 0.1:
            out.append((i, user, device, t, arrival))
    return out


@pytest.mark.parametrize("hot_rows", [0, 60, 1_000_000])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_count_matches_brute_force(spark, seed, hot_rows):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_count(df, "deviceid", "rowtime", "n", slice_width="2 seconds", hot_rows=hot_rows)
    want = [(r[0], sum(1 for o in rows if o[2] == r[2] and o[3] <= r[3])) for r in rows]
    assert bag(spark_rows(got.select("actionid", "n"))) == bag(want)


@pytest.mark.parametrize("hot_rows", [0, 60, 1_000_000])
def test_running_count_on_top_of_carried_totals(spark, hot_rows):
    rows, totals = _rows(9), {1: 1000, None: 7, 99: 5}
    df = spark.createDataFrame(rows, SCHEMA)
    carried = spark.createDataFrame(list(totals.items()), "deviceid bigint, total bigint")
    got = running_count(df, "deviceid", "rowtime", "n", slice_width="2 seconds", hot_rows=hot_rows, carried=carried)
    want = [(r[0], totals.get(r[2], 0) + sum(1 for o in rows if o[2] == r[2] and o[3] <= r[3])) for r in rows]
    assert bag(spark_rows(got.select("actionid", "n"))) == bag(want)


def _pairs_brute(rows):
    out = []
    for user in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0], -1 if r[2] is None else r[2]))
        for a, b in zip(seq, seq[1:]):
            if a[2] == 1 and b[2] == 2:
                out.append((1, 2))
    return out


def test_rows_of_a_busy_key_meet_only_by_slice(spark, capsys):
    """A join that shuffles rows by their key would leave all of a busy key in one task."""
    from plantflow.plans import catalog

    rows = spark.range(10).selectExpr("id AS userid", "id AS actionid", "id AS deviceid", "timestamp_seconds(id) AS rowtime")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        catalog.pattern_recognition(rows).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("hot_rows", [0, 60, 1_000_000])
@pytest.mark.parametrize("seed", [4, 5, 6])
def test_pattern_matches_brute_force(spark, seed, hot_rows):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = consecutive_pairs(
        df, "userid", ["rowtime", "actionid", "deviceid"], F.col("deviceid") == 1, F.col("deviceid") == 2,
        {"aid": ("A", "deviceid"), "bid": ("B", "deviceid")}, "rowtime", slice_width="1 second",
        hot_rows=hot_rows,
    )
    assert bag(spark_rows(got)) == bag(_pairs_brute(rows))


def _watermarks(rows):
    order = sorted(rows, key=lambda r: (r[4], r[0], r[3]))
    out, best = [], None
    for r in order:
        out.append((r, best))
        best = r[3] if best is None else max(best, r[3])
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_arrival_watermark_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_arrival_watermark(df, "rowtime", ["received_at", "actionid"], arrival_slice_by_time("received_at", "3 seconds"))
    want = [(r[0], r[3], w) for r, w in _watermarks(rows)]
    assert bag(spark_rows(got.select("actionid", "rowtime", "watermark"))) == bag(want)


def _windows_brute(rows, kind, size_s, step_s, use_watermark):
    counts = {}
    for r, w in _watermarks(rows):
        t = (r[3] - BASE).total_seconds()
        if kind == "tumbling":
            s = t - t % size_s
            wins = [(s, s + size_s)]
        elif kind == "hopping":
            first = t - t % step_s
            wins = [(first - k * step_s, first - k * step_s + size_s) for k in range(size_s // step_s)]
        else:
            p = t - t % size_s
            wins = [(p, p + k * step_s) for k in range(1, size_s // step_s + 1) if p + k * step_s > t]
        for s, e in wins:
            if use_watermark and w is not None and (w - BASE).total_seconds() >= e:
                continue
            counts[(s, e)] = counts.get((s, e), 0) + 1
    return [(BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=e), n) for (s, e), n in counts.items()]


@pytest.mark.parametrize("use_watermark", [False, True])
@pytest.mark.parametrize("kind", ["tumbling", "hopping", "cumulating"])
def test_window_counts_match_brute_force(spark, kind, use_watermark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, SCHEMA)
    if use_watermark:
        df = with_arrival_watermark(df, "rowtime", ["received_at", "actionid"], arrival_slice_by_time("received_at", "3 seconds"))
    spec = {
        "tumbling": WindowKind.tumbling("10 seconds"),
        "hopping": WindowKind.hopping("10 seconds", "5 seconds"),
        "cumulating": WindowKind.cumulating("10 seconds", "2 seconds"),
    }[kind]
    got = window_counts(df, "rowtime", spec, watermark_col="watermark" if use_watermark else None)
    want = _windows_brute(rows, kind, 10, {"tumbling": 10, "hopping": 5, "cumulating": 2}[kind], use_watermark)
    assert bag(spark_rows(got)) == bag(want)


def test_top_n_ties_take_the_lower_id(spark):
    t = BASE
    rows = [(5, 1, 1, t, t), (3, 1, 1, t, t), (4, 1, 1, t - dt.timedelta(minutes=1), t)]
    got = top_n(spark.createDataFrame(rows, SCHEMA), 2, [F.col("rowtime").desc(), F.col("actionid")])
    assert [(r.actionid, r.rownum) for r in got.orderBy("rownum").collect()] == [(3, 1), (5, 2)]


def _at(hh, mm):
    return dt.datetime(2026, 3, 4, hh, mm)


@pytest.fixture(scope="module")
def pump_rows(spark):
    """Five actions and three status rows of one morning, made up for the test: a row on a
    window boundary, ids out of time order, and status rows before and after the actions."""
    actions = spark.createDataFrame(
        [
            (71, 8, 1, "openValve", _at(6, 4)),
            (70, 8, 2, "closeValve", _at(6, 9)),
            (72, 1, 5, "readMeter", _at(6, 10)),
            (75, 8, 1, "openValve", _at(6, 17)),
            (73, 1, 5, "readMeter", _at(6, 31)),
        ],
        "actionid bigint, userid bigint, deviceid bigint, event_name string, rowtime timestamp",
    )
    status = spark.createDataFrame(
        [
            (5, "meter east", "connected", _at(6, 12)),
            (5, "meter east", "disconnected", _at(6, 39)),
            (2, "valve north", "connected", _at(5, 55)),
        ],
        "deviceid bigint, name string, status string, rowtime timestamp",
    )
    return actions, status


def test_pump_rows_expected_results(pump_rows):
    from plantflow.plans import catalog

    a, d = pump_rows
    w = lambda df: sorted((r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M"), r.number_of_results) for r in df.collect())
    assert w(catalog.tumbling_window(a)) == [("06:00", "06:10", 2), ("06:10", "06:20", 2), ("06:30", "06:40", 1)]
    assert w(catalog.hopping_window(a)) == [
        ("05:55", "06:05", 1), ("06:00", "06:10", 2), ("06:05", "06:15", 2), ("06:10", "06:20", 2),
        ("06:15", "06:25", 1), ("06:25", "06:35", 1), ("06:30", "06:40", 1),
    ]
    assert [c for _, _, c in w(catalog.cumulate_window(a))] == [1, 1, 2, 1, 1, 1, 2, 2, 1, 1, 1, 1, 1]
    assert sorted(spark_rows(catalog.over_aggregation(a).select("actionid", "number_of_results_per_device"))) == [
        (70, 1), (71, 1), (72, 1), (73, 2), (75, 2)
    ]
    assert sorted(spark_rows(catalog.having_filter(a))) == [(2, 1), (5, 2)]
    assert sorted(spark_rows(catalog.group_aggregation(a))) == [(2, 1), (3, 8)]
    assert [r.actionid for r in catalog.top_n_latest(a).orderBy("rownum").collect()] == [73, 75]
    assert len(spark_rows(catalog.pattern_recognition(a))) == 1
    assert sorted(r.actionid for r in catalog.where_filter(a).collect()) == [72, 73]
    assert catalog.regular_join_query(a, d).count() == 5
    assert catalog.interval_join_query(a, d).count() == 2
    got = sorted((r.event_name, r.name, r.deviceid) for r in catalog.window_join_query(a, d).collect())
    assert got == [("readMeter", "meter east", 5)] * 2


def test_edge_cases(spark):
    ts = lambda m, s=0: _at(15, m) + dt.timedelta(seconds=s)
    schema = "actionid bigint, userid bigint, deviceid bigint, event_name string, rowtime timestamp"
    from plantflow.plans import catalog

    tied = spark.createDataFrame([(1, 1, 7, "x", ts(25)), (2, 1, 7, "x", ts(20)), (3, 1, 7, "x", ts(25))], schema)
    got = sorted(spark_rows(catalog.over_aggregation(tied).select("actionid", "number_of_results_per_device")))
    assert got == [(1, 3), (2, 1), (3, 3)]
    broken = spark.createDataFrame([(1, 1, 1, "x", ts(1)), (2, 1, 3, "x", ts(2)), (3, 1, 2, "x", ts(3))], schema)
    assert catalog.pattern_recognition(broken).count() == 0
    interleaved = spark.createDataFrame([(1, 1, 1, "x", ts(1)), (2, 2, 3, "x", ts(2)), (3, 1, 2, "x", ts(3))], schema)
    assert catalog.pattern_recognition(interleaved).count() == 1
    nulls = spark.createDataFrame([(1, 1, None, "x", ts(1)), (2, 1, None, "x", ts(2)), (3, None, 2, "x", ts(3))], schema)
    assert sorted(spark_rows(catalog.over_aggregation(nulls).select("actionid", "number_of_results_per_device"))) == [
        (1, 1), (2, 2), (3, 1)
    ]
    assert catalog.having_filter(nulls).count() == 1
    status = spark.createDataFrame([(None, "n", "connected", ts(1))], "deviceid bigint, name string, status string, rowtime timestamp")
    assert catalog.regular_join_query(nulls, status).count() == 0


def test_batch_changelog_folds_to_counts(spark):
    from plantflow.operators.changelog import changelog_of_counts

    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    log = changelog_of_counts(
        df, "userid", ["received_at", "actionid", "rowtime"], "n", slice_width="2 seconds", hot_rows=0
    )
    got = spark_rows(log.select("op", "version", "userid", "n"))
    last = {}
    for op, version, user, n in got:
        assert (op == "+I") == (version == 1)
        if op != "-U":
            last[user] = max(last.get(user, (0, 0)), (version, n))
        else:
            assert n == version - 1
    counts = {}
    for r in rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    assert {u: n for u, (_, n) in last.items()} == counts


def test_views_answer_sql(spark):
    from plantflow.sources.views import register_event_views

    rows = _rows(12)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("event_name", F.lit("x"))
    register_event_views(spark, df)
    got = spark.sql(
        "SELECT deviceid, count(*) AS n FROM device_actions_view GROUP BY deviceid HAVING deviceid > 1"
    )
    want = {}
    for r in rows:
        if r[2] is not None and r[2] > 1:
            want[r[2]] = want.get(r[2], 0) + 1
    assert bag(spark_rows(got)) == bag(want.items())


def test_arrival_watermark_with_many_slice_groups(spark, monkeypatch):
    from plantflow.operators import lateness

    monkeypatch.setattr(lateness, "SLICE_GROUP", 2)
    rows = _rows(13)
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_arrival_watermark(df, "rowtime", ["received_at", "actionid"], arrival_slice_by_time("received_at", "1 second"))
    want = [(r[0], r[3], w) for r, w in _watermarks(rows)]
    assert bag(spark_rows(got.select("actionid", "rowtime", "watermark"))) == bag(want)


def test_spread_only_touches_under_partitioned_input(spark):
    from plantflow.sources.tables import spread

    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_out.count() == 1000


def test_streaming_start_restores_the_session_setting(spark, sf_small):
    from plantflow.plans import stream_queries as s

    before = spark.conf.get("spark.sql.shuffle.partitions")
    s.stream_projection(spark, sf_small)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_watermark_of_a_bulk_load(spark):
    """Most rows arrive at one moment; they are dealt over many slices, with the same watermarks."""
    rows = [(i, u, d, t, BASE if i > 40 else arrival) for i, u, d, t, arrival in _rows(11, 600)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    order, by_second = ["received_at", "actionid"], arrival_slice_by_time("received_at", "1 second")
    sizes = [r["count"] for r in with_slices(df, order, by_second, slice_rows=20).groupBy("_aslice").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 200
    assert len(sizes) >= 8 + with_slices(df, order, by_second).select("_aslice").distinct().count()
    got = with_arrival_watermark(df, "rowtime", order, by_second, slice_rows=20)
    want, seen = [], None
    for row in sorted(rows, key=lambda r: (r[4], r[0], r[3])):
        want.append((row[0], row[3], seen))
        seen = row[3] if seen is None else max(seen, row[3])
    assert bag(spark_rows(got.select("actionid", "rowtime", "watermark"))) == bag(want)
