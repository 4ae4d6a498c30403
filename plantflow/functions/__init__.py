"""Column expressions shared by sources, operators and streaming jobs."""

from plantflow.functions.time import (
    EVENT_TIME_SHAPE,
    duration_micros,
    event_time_to_instant,
    from_micros,
    processing_time,
    to_micros,
    try_event_time_to_instant,
)

__all__ = [
    "EVENT_TIME_SHAPE",
    "duration_micros",
    "event_time_to_instant",
    "from_micros",
    "processing_time",
    "to_micros",
    "try_event_time_to_instant",
]
