"""Sources: typed tables, landed JSON-lines files and the broker's message log."""

from plantflow.sources.json_lines import (
    ingest_action_lines,
    ingest_json_lines,
    ingest_status_lines,
    number_lines,
    read_json_lines,
    read_json_table,
    strict_action_load,
    strict_load,
    strict_status_load,
)
from plantflow.sources.tables import (
    action_view,
    device_actions,
    device_status,
    read_table,
    spread,
    table_path,
    user_records,
    with_rowtime,
)
from plantflow.sources.topic_log import (
    decode_action_messages,
    decode_messages,
    decode_payloads,
    decode_status_messages,
    select_topic,
)
from plantflow.sources.views import register_event_views, status_view

__all__ = [
    "action_view",
    "decode_messages",
    "number_lines",
    "read_json_table",
    "register_event_views",
    "spread",
    "status_view",
    "decode_action_messages",
    "decode_payloads",
    "decode_status_messages",
    "device_actions",
    "device_status",
    "ingest_action_lines",
    "ingest_json_lines",
    "ingest_status_lines",
    "read_json_lines",
    "read_table",
    "select_topic",
    "strict_action_load",
    "strict_load",
    "strict_status_load",
    "table_path",
    "user_records",
    "with_rowtime",
]
