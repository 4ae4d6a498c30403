"""Laws the results must obey, checked on the data folders and on generated rows."""

from __future__ import annotations

import datetime as dt

from conftest import bag, spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantflow.operators.windows import cumulating_counts, hopping_counts, tumbling_counts
from plantflow.plans import stream_queries as s
from plantflow.plans import table_queries as t
from plantflow.plans import user_queries as u
from plantflow.sources.tables import read_table


def _total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_window_laws_on_the_table(spark, sf_small):
    rows = read_table(spark, sf_small, "device_actions").count()
    tumbling = t.tumbling_window(spark, sf_small)
    assert _total(tumbling, "number_of_results") == rows
    assert _total(t.hopping_window(spark, sf_small), "number_of_results") == 2 * rows
    cumulate = t.cumulate_window(spark, sf_small)
    last_steps = cumulate.where(
        (F.unix_micros("window_end") - F.unix_micros("window_start")) == 600_000_000
    ).select("window_start", "window_end", "number_of_results")
    assert bag(spark_rows(last_steps)) == bag(spark_rows(tumbling))
    falls = cumulate.alias("a").join(
        cumulate.alias("b"),
        (F.col("a.window_start") == F.col("b.window_start")) & (F.col("a.window_end") < F.col("b.window_end")),
    ).where(F.col("a.number_of_results") > F.col("b.number_of_results"))
    assert falls.count() == 0
    per_device = t.device_window_counts(spark, sf_small).groupBy("window_start", "window_end").agg(
        F.sum("number_of_results").alias("n")
    )
    assert bag(spark_rows(per_device)) == bag(spark_rows(tumbling))


def test_count_and_join_laws(spark, sf_small):
    rows = read_table(spark, sf_small, "device_actions").count()
    assert _total(t.group_aggregation(spark, sf_small), "number_of_results_per_user") == rows
    assert t.projection(spark, sf_small).count() == rows
    regular = bag(spark_rows(t.regular_join(spark, sf_small)))
    interval = bag(spark_rows(t.interval_join(spark, sf_small)))
    remaining = list(regular)
    for r in interval:
        remaining.remove(r)
    users = read_table(spark, sf_small, "user_records")
    known = users.where(F.col("nameid").isNotNull()).count()
    assert _total(u.user_tumbling_count(spark, sf_small), "number_of_results") == known
    assert _total(u.user_hopping_count(spark, sf_small), "number_of_results") == 2 * known
    assert _total(u.user_group_count(spark, sf_small), "cnt") == users.count()


def test_stream_counts_never_exceed_batch_counts(spark, sf_small):
    batch = {(r[0], r[1]): r[2] for r in spark_rows(t.cumulate_window(spark, sf_small))}
    for r in spark_rows(s.stream_cumulate_window(spark, sf_small)):
        assert r[2] <= batch[(r[0], r[1])]


times = st.lists(st.integers(min_value=0, max_value=3_600_000), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times)
def test_window_laws_on_generated_rows(spark, millis):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    df = spark.createDataFrame([(base + dt.timedelta(milliseconds=m),) for m in millis], "rowtime timestamp")
    tumbling = tumbling_counts(df, "rowtime", "10 minutes")
    assert _total(tumbling, "number_of_results") == len(millis)
    assert _total(hopping_counts(df, "rowtime", "10 minutes", "5 minutes"), "number_of_results") == 2 * len(millis)
    cumulate = cumulating_counts(df, "rowtime", "10 minutes", "2 minutes")
    full = cumulate.where((F.unix_micros("window_end") - F.unix_micros("window_start")) == 600_000_000)
    assert bag(spark_rows(full)) == bag(spark_rows(tumbling))
