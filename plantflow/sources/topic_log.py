"""The broker's message log as a source: topic selection and payload decoding.

A subscription to one topic becomes a filter on the landed log ``(msg_id, topic, payload,
received_at)``. Topic names match exactly: case, slashes and spaces count and no wildcard is
applied. When the log is laid out by topic the filter prunes whole partitions.

Payloads are decoded with the live source's rules: the bytes must be valid UTF-8 holding one
JSON object; a declared field may be absent (it reads as null) except the event time; any field
that is not declared rejects the message. Rejected messages go to a quarantine with a reason.
Redelivered messages are kept: each ``msg_id`` is its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.json_fields import REJECT_NOT_UTF8, decode_json
from plantflow.schemas import ACTION, ACTION_TOPIC, STATUS, STATUS_TOPIC, RecordLayout

LOG_COLUMNS = ["msg_id", "topic", "payload", "received_at"]


def select_topic(log: DataFrame, topic: str = ACTION_TOPIC) -> DataFrame:
    """Messages published to exactly ``topic``, with the log's columns as stored."""
    return log.where(F.col("topic") == F.lit(topic))


def decode_messages(messages: DataFrame, layout: RecordLayout, keep: list[str]) -> DataFrame:
    """Messages with typed fields, ``rowtime`` and a rejection ``reason`` (null if accepted)."""
    text = messages.select(*keep, F.col("payload").cast("string").alias("text"))
    not_utf8 = F.when(~F.is_valid_utf8(F.col("text")), F.lit(REJECT_NOT_UTF8))
    return decode_json(
        text,
        "text",
        layout,
        require_all_fields=False,
        reject_unknown_fields=True,
        keep=list(keep),
        pre_reason=not_utf8,
    )


def decode_payloads(
    messages: DataFrame, layout: RecordLayout, keep: tuple[str, ...] = ("msg_id",)
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine of one topic's messages.

    Returns ``(accepted, rejected)``: ``accepted`` has the ``keep`` columns, the declared fields
    and ``rowtime``; ``rejected`` has the ``keep`` columns and ``reason``.
    """
    keys = list(keep)
    decoded = decode_messages(messages, layout, keys)
    accepted = decoded.where(F.col("reason").isNull()).select(*keys, *layout.names, "rowtime")
    rejected = decoded.where(F.col("reason").isNotNull()).select(*keys, "reason")
    return accepted, rejected


def decode_action_messages(
    log: DataFrame, topic: str = ACTION_TOPIC, keep: tuple[str, ...] = ("msg_id",)
) -> tuple[DataFrame, DataFrame]:
    """Action rows decoded from the action topic of ``log``, and their quarantine."""
    return decode_payloads(select_topic(log, topic), ACTION, keep)


def decode_status_messages(
    log: DataFrame, topic: str = STATUS_TOPIC, keep: tuple[str, ...] = ("msg_id",)
) -> tuple[DataFrame, DataFrame]:
    """Status rows decoded from the status topic of ``log``, and their quarantine."""
    return decode_payloads(select_topic(log, topic), STATUS, keep)
