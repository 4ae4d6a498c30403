"""DataFrame -> DataFrame operators; each works on bounded tables, and where Spark allows it
on streams too."""

from plantflow.operators.aggregates import count_per_key, count_per_key_where
from plantflow.operators.changelog import changelog_of_counts
from plantflow.operators.joins import interval_join, regular_join, window_join
from plantflow.operators.lateness import (
    arrival_slice_by_offset,
    arrival_slice_by_time,
    is_late,
    kept_rows,
    late_rows,
    with_arrival_watermark,
)
from plantflow.operators.ordered import consecutive_pairs, running_count, top_n
from plantflow.operators.windows import (
    WindowKind,
    cumulating_counts,
    hopping_counts,
    tag_tumbling,
    tumbling_counts,
    window_counts,
)

__all__ = [
    "WindowKind",
    "arrival_slice_by_offset",
    "arrival_slice_by_time",
    "changelog_of_counts",
    "consecutive_pairs",
    "count_per_key",
    "count_per_key_where",
    "cumulating_counts",
    "hopping_counts",
    "interval_join",
    "is_late",
    "kept_rows",
    "late_rows",
    "regular_join",
    "running_count",
    "tag_tumbling",
    "top_n",
    "tumbling_counts",
    "window_counts",
    "with_arrival_watermark",
]
