"""Continuous ingest: landed JSON-lines files and the message log into typed tables.

Each micro-batch is decoded once and split into the typed table and the quarantine, written
under the batch id (see :class:`plantflow.streaming.jobs.SplitToTables`). The file source
records in the checkpoint which files it has taken, and the log is read from the saved offset,
so a stopped job restarts without losing or repeating a line or a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantflow.plans.stream_queries import Job
from plantflow.schemas import ACTION, ACTION_TOPIC, STATUS, STATUS_TOPIC, RecordLayout
from plantflow.sources.json_lines import decode_lines, number_lines
from plantflow.sources.tables import spread, table_path
from plantflow.sources.topic_log import decode_messages, select_topic
from plantflow.streaming import jobs
from plantflow.streaming.sources import parquet_stream


def _typed_fields(layout: RecordLayout) -> list[T.StructField]:
    return [T.StructField(n, layout.spark_type(k)) for n, k in layout.fields] + [
        T.StructField("rowtime", T.TimestampType())
    ]


def lines_schema(layout: RecordLayout) -> T.StructType:
    """Typed table of ingested lines: ``path, line_no``, the declared fields, ``rowtime``."""
    keys = [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())]
    return T.StructType(keys + _typed_fields(layout))


LINES_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def messages_schema(layout: RecordLayout) -> T.StructType:
    """Typed table of decoded messages: ``msg_id``, the declared fields, ``rowtime``."""
    return T.StructType([T.StructField("msg_id", T.LongType())] + _typed_fields(layout))


MESSAGES_QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("reason", T.StringType())]
)


def lines_ingest_stream(lines: DataFrame, layout: RecordLayout, job: Job) -> jobs.SplitToTables:
    """Run the ingest of a stream of landed lines, either ``(path, line_no, line)`` rows or raw
    lines of text files from :func:`plantflow.sources.read_json_lines`; return its outputs."""
    split = jobs.SplitToTables(
        job.tables,
        lambda batch: decode_lines(spread(number_lines(batch)), layout),
        ["path", "line_no", *layout.names, "rowtime"],
        ["path", "line_no", "line", "reason"],
    )
    jobs.foreach_batch(lines, split, job.checkpoint)
    return split


def action_file_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action table ingested continuously from landed action lines."""
    lines = parquet_stream(spark, table_path(data_dir, "action_lines"))
    split = lines_ingest_stream(lines, ACTION, Job(spark, "action_file_stream_ingest"))
    return split.table(lines_schema(ACTION))


def status_file_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status table ingested continuously from landed status lines."""
    lines = parquet_stream(spark, table_path(data_dir, "status_lines"))
    split = lines_ingest_stream(lines, STATUS, Job(spark, "status_file_stream_ingest"))
    return split.table(lines_schema(STATUS))


def topic_ingest_stream(log: DataFrame, layout: RecordLayout, topic: str, job: Job) -> jobs.SplitToTables:
    """Run the decoding of one topic of a message-log stream; return its outputs."""
    split = jobs.SplitToTables(
        job.tables,
        lambda batch: decode_messages(spread(batch), layout, ["msg_id"]),
        ["msg_id", *layout.names, "rowtime"],
        ["msg_id", "reason"],
    )
    # Outside the micro-batch, the topic and the columns reach the scan.
    jobs.foreach_batch(select_topic(log, topic).select("msg_id", "payload"), split, job.checkpoint)
    return split


def topic_action_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action table decoded continuously from the action topic of the log."""
    log = parquet_stream(spark, table_path(data_dir, "topic_messages"))
    split = topic_ingest_stream(log, ACTION, ACTION_TOPIC, Job(spark, "topic_action_stream_ingest"))
    return split.table(messages_schema(ACTION))


def topic_status_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status table decoded continuously from the status topic of the log."""
    log = parquet_stream(spark, table_path(data_dir, "topic_messages"))
    split = topic_ingest_stream(log, STATUS, STATUS_TOPIC, Job(spark, "topic_status_stream_ingest"))
    return split.table(messages_schema(STATUS))
