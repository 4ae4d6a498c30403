"""Declared record layouts of the plant's event tables.

Each layout lists the JSON fields a landed line or a broker message carries, with the kind of
value each field must hold. ``int`` fields are 64-bit integers, ``string`` fields are text or
null, and ``time`` is the event-time text ``yyyy-MM-dd HH:mm:ss[.fff]`` read as UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class RecordLayout:
    """Field names and kinds of one record type, in declared order."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def spark_type(self, kind: str) -> T.DataType:
        return {"int": T.LongType(), "string": T.StringType(), "time": T.StringType()}[kind]


# Device action: which user did what on which device, and when (event time as text).
ACTION = RecordLayout(
    "action",
    (
        ("actionid", "int"),
        ("userid", "int"),
        ("deviceid", "int"),
        ("event_name", "string"),
        ("event_time", "time"),
    ),
)

# Device status: a device's name and connection status at an event time.
STATUS = RecordLayout(
    "status",
    (
        ("deviceid", "int"),
        ("name", "string"),
        ("status", "string"),
        ("event_time", "time"),
    ),
)

# User record: a user's name and the wall-clock time of the record.
USER = RecordLayout("user", (("nameid", "int"), ("name", "string"), ("timeValue", "time")))

# Column names of the typed tables that queries read.
ACTION_COLUMNS = ["actionid", "userid", "deviceid", "event_name", "rowtime"]
STATUS_COLUMNS = ["deviceid", "name", "status", "rowtime"]
USER_COLUMNS = ["nameid", "name", "timeValue"]

# Topics of the broker's message log that carry actions and status.
ACTION_TOPIC = "plant7/device-actions"
STATUS_TOPIC = "plant7/device-status"
