"""Queries over the broker's message log ``topic_messages``: one topic's messages, and the
typed action and status rows decoded from them with the live source's rules.

Every function takes ``(spark, data_dir)``. The decoders write their quarantine of rejected
messages beside the typed table, under the job's folder.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.plans.json_rules_sql import accepted_json_sql
from plantflow.plans.storage import job_dir, write_table
from plantflow.schemas import ACTION, ACTION_TOPIC, STATUS, STATUS_TOPIC, RecordLayout
from plantflow.sources.tables import read_table, spread
from plantflow.sources.topic_log import decode_messages, select_topic


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def topic_select(spark: SparkSession, data_dir: str, topic: str = ACTION_TOPIC) -> DataFrame:
    """Messages of exactly one topic, as one subscription receives them."""
    return select_topic(message_log(spark, data_dir), topic)


def decode_to_tables(
    messages: DataFrame, layout: RecordLayout, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the typed rows (``out_dir/table``) and the quarantine (``out_dir/quarantine``) of
    one topic's messages, decoding each payload once."""
    decoded = decode_messages(spread(messages), layout, ["msg_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = decoded.where(F.col("reason").isNull()).select("msg_id", *layout.names, "rowtime")
        bad = decoded.where(F.col("reason").isNotNull()).select("msg_id", "reason")
        table = write_table(ok, os.path.join(out_dir, "table"))
        quarantine = write_table(bad, os.path.join(out_dir, "quarantine"))
    finally:
        decoded.unpersist()
    return table, quarantine


def action_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action rows decoded from the action topic (quarantine written beside them)."""
    messages = topic_select(spark, data_dir, ACTION_TOPIC)
    table, _ = decode_to_tables(messages, ACTION, job_dir(spark, "action_payload_decode"))
    return table


def status_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status rows decoded from the status topic (quarantine written beside them)."""
    messages = topic_select(spark, data_dir, STATUS_TOPIC)
    table, _ = decode_to_tables(messages, STATUS, job_dir(spark, "status_payload_decode"))
    return table


# -- DuckDB statements of the same results -------------------------------------------------


def accepted_messages_sql(topic: str, layout: RecordLayout) -> str:
    """Accepted messages of exactly ``topic`` with typed fields and rt, by the message rules."""
    texts = f"(SELECT msg_id, try(decode(payload)) AS text FROM topic_messages WHERE topic = '{topic}')"
    return accepted_json_sql(texts, "text", ["msg_id"], layout, False, True)


ACCEPTED_ACTION_MESSAGES_SQL = accepted_messages_sql(ACTION_TOPIC, ACTION)
ACCEPTED_STATUS_MESSAGES_SQL = accepted_messages_sql(STATUS_TOPIC, STATUS)

TOPIC_SELECT_SQL = f"SELECT * FROM topic_messages WHERE topic = '{ACTION_TOPIC}'"
ACTION_PAYLOAD_DECODE_SQL = f"""
SELECT msg_id, actionid, userid, deviceid, event_name, event_time, rt AS rowtime
FROM {ACCEPTED_ACTION_MESSAGES_SQL}
"""
STATUS_PAYLOAD_DECODE_SQL = f"""
SELECT msg_id, deviceid, name, status, event_time, rt AS rowtime
FROM {ACCEPTED_STATUS_MESSAGES_SQL}
"""

