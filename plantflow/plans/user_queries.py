"""Queries over registered user records (``user_records``).

``timeValue`` is a wall-clock time without a zone, so windows are aligned to wall-clock
midnight and returned as zone-less timestamps. The declared key ``nameid`` is not enforced and
removes no rows. Window counts count records with a known ``nameid``; a window holding only
records without one is still emitted, with 0.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.time import processing_time
from plantflow.plans.storage import job_dir, write_table
from plantflow.operators.aggregates import count_per_key
from plantflow.operators.windows import cumulating_counts, hopping_counts, tumbling_counts
from plantflow.sources.tables import user_records

WINDOW_SIZE = "10 minutes"
HOP_SLIDE = "5 minutes"
CUMULATE_STEP = "2 minutes"

USER_TUMBLING_COUNT_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, "timeValue") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timeValue") + INTERVAL 10 MINUTE AS window_end,
       count(nameid) AS number_of_results
FROM user_records GROUP BY 1, 2
"""


def _result(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the query's result table in a new job folder and return it."""
    return write_table(df, os.path.join(job_dir(spark, name), "result"))


def user_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a known id per ten-minute tumbling window of record time."""
    counts = tumbling_counts(
        user_records(spark, data_dir), "timeValue", WINDOW_SIZE, count_col="nameid", zoneless=True
    )
    return _result(spark, "user_tumbling_count", counts)


USER_HOPPING_COUNT_SQL = """
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(nameid) AS number_of_results
FROM (SELECT nameid, time_bucket(INTERVAL 5 MINUTE, "timeValue") - to_minutes(5 * i) AS ws
      FROM user_records, range(2) r(i))
GROUP BY ws
"""


def user_hopping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a known id per ten-minute window sliding by five minutes."""
    counts = hopping_counts(
        user_records(spark, data_dir), "timeValue", WINDOW_SIZE, HOP_SLIDE,
        count_col="nameid", zoneless=True,
    )
    return _result(spark, "user_hopping_count", counts)


USER_CUMULATE_COUNT_SQL = """
SELECT p AS window_start, p + to_minutes(2 * k) AS window_end, count(nameid) AS number_of_results
FROM (SELECT nameid, "timeValue" AS t, time_bucket(INTERVAL 10 MINUTE, "timeValue") AS p
      FROM user_records), range(1, 6) s(k)
WHERE p + to_minutes(2 * k) > t
GROUP BY 1, 2
"""


def user_cumulate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a known id in ten-minute periods growing in two-minute steps."""
    counts = cumulating_counts(
        user_records(spark, data_dir), "timeValue", WINDOW_SIZE, CUMULATE_STEP,
        count_col="nameid", zoneless=True,
    )
    return _result(spark, "user_cumulate_count", counts)


USER_NAME_PROJECTION_SQL = "SELECT name FROM user_records"


def user_name_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every user record, repeats kept."""
    return user_records(spark, data_dir).select("name")


USER_GROUP_COUNT_SQL = "SELECT count(*) AS cnt FROM user_records GROUP BY nameid"


def user_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per user id, returning only the counts (null ids form one group)."""
    return count_per_key(user_records(spark, data_dir), "nameid", "cnt").select("cnt")


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user record with ``proctime``, the wall-clock time it was processed."""
    users = user_records(spark, data_dir)
    return users.select("nameid", "name", "timeValue", processing_time().alias("proctime"))


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add ``proctime`` to any table or stream (one value per run or micro-batch)."""
    return df.withColumn("proctime", F.current_timestamp())
