"""Event-time and processing-time column expressions.

Event times travel as text ``yyyy-MM-dd HH:mm:ss.SSS``. They are read as UTC instants with
millisecond precision whatever the session or machine time zone is, by appending an explicit
zone before parsing. Window arithmetic works on microseconds since the epoch, so window
boundaries are aligned to 00:00 UTC (or to wall-clock midnight for zone-less timestamps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of an event time, with an optional fraction of one to three digits, plus the
# explicit zone appended before parsing.
_EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS] z"
# Shape an event-time text must have before it is parsed.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_to_instant(text: str | Column) -> Column:
    """Parse event-time text as a UTC instant (TIMESTAMP), failing the job on bad text.

    Under ANSI mode (Spark's default) text that does not parse raises an error, which is the
    declared behaviour for typed tables whose event times are promised to be well formed.
    """
    return F.to_timestamp(F.concat(_col(text), F.lit(" UTC")), _EVENT_TIME_FORMAT)


def try_event_time_to_instant(text: str | Column) -> Column:
    """Parse event-time text as a UTC instant, or null when it is not a real time in the
    declared shape (wrong layout, more than three fraction digits, impossible dates)."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" UTC")), F.lit(_EVENT_TIME_FORMAT))
    return F.when(t.rlike(EVENT_TIME_SHAPE), parsed)


def processing_time() -> Column:
    """Wall-clock time of processing: one value per query run or micro-batch."""
    return F.current_timestamp()


def to_micros(ts: str | Column, zoneless: bool = False) -> Column:
    """Microseconds since the epoch; zone-less timestamps count from wall-clock 1970-01-01."""
    c = _col(ts)
    if zoneless:
        # Read field by field: a difference of timestamps would go through the session's zone.
        hours = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(c)
        seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
        return (hours * 60 + F.minute(c)) * 60_000_000 + seconds
    return F.unix_micros(c)


def from_micros(micros: str | Column, zoneless: bool = False) -> Column:
    """Inverse of :func:`to_micros`."""
    m = _col(micros)
    if zoneless:
        return F.timestamp_add("MICROSECOND", m, F.expr(_NTZ_EPOCH))
    return F.timestamp_micros(m)


def duration_micros(duration: str) -> int:
    """Length of a duration such as ``'10 minutes'`` or ``'2 min'`` in microseconds."""
    amount, unit = duration.strip().split(None, 1)
    unit = unit.strip().lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "ms": 1_000,
        "second": 1_000_000,
        "sec": 1_000_000,
        "minute": 60_000_000,
        "min": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }
    if unit not in scale:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(float(amount) * scale[unit])
