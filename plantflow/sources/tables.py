"""Typed event tables: device actions, device-status history and user records.

The landed tables carry the event time as text; these readers add ``rowtime``, the event time
as a UTC instant in milliseconds, and keep every other column as stored. Nothing is
deduplicated: copies and redeliveries are separate rows, and a declared key (``nameid``) is
metadata only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.time import event_time_to_instant


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet dataset) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_rowtime(df: DataFrame, text_col: str = "event_time") -> DataFrame:
    """Add ``rowtime``: ``text_col`` read as a UTC instant (fails on malformed text)."""
    return df.withColumn("rowtime", event_time_to_instant(text_col))


def actions(df: DataFrame) -> DataFrame:
    """The action view every action query reads: ids, name and ``rowtime``.

    Extra columns of the input (``event_time``, ``received_at``, ``path``, ...) are kept so
    that arrival-order operators can use them; Spark prunes those a query does not read.
    """
    if "rowtime" not in df.columns:
        df = with_rowtime(df)
    return df


def device_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``device_actions`` table with ``rowtime`` added."""
    return actions(read_table(spark, data_dir, "device_actions"))


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``device_status`` history with ``rowtime`` added."""
    return with_rowtime(read_table(spark, data_dir, "device_status"))


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``user_records`` table: ``nameid``, ``name`` and wall-clock ``timeValue``."""
    return read_table(spark, data_dir, "user_records")


def action_view(df: DataFrame) -> DataFrame:
    """Action columns in the live layout: actionid, userid, deviceid, event_name, rowtime."""
    return df.select(
        F.col("actionid").cast("bigint").alias("actionid"),
        F.col("userid").cast("bigint").alias("userid"),
        F.col("deviceid").cast("bigint").alias("deviceid"),
        "event_name",
        "rowtime",
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a bounded input over all cores before CPU-heavy per-row work (JSON decoding).

    A small landed file can be a single Parquet row group, hence a single task. Only an input
    with fewer partitions than the cluster's default parallelism is redistributed (round
    robin); an input that is already spread is returned unchanged, so large inputs are never
    shuffled for this.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
