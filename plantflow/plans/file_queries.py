"""Queries that start from landed JSON-lines files (``action_lines``, ``status_lines``).

Ingest turns the landed lines into a typed table and a quarantine of rejected lines, both
written under the job's folder. The named queries then run on the typed rows exactly as on the
typed tables, and their result is written as a result table. Every function takes
``(spark, data_dir)``; ``data_dir`` holds the landed lines as tables of ``(path, line_no,
line)``. Landed text files are read into the same form by
:func:`plantflow.sources.read_json_lines`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from plantflow.plans import catalog
from plantflow.plans import table_queries as tq
from plantflow.plans.json_rules_sql import accepted_json_sql
from plantflow.plans.storage import job_dir, write_table
from plantflow.schemas import ACTION, STATUS, USER, RecordLayout
from plantflow.sources.json_lines import accepted_lines, decode_lines, rejected_lines, strict_load, user_rows
from plantflow.sources.tables import action_view, read_table, spread


def ingest_to_tables(lines: DataFrame, layout: RecordLayout, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table (``out_dir/table``) and the quarantine (``out_dir/quarantine``)
    of landed lines; return both as written. The lines are decoded once for both outputs."""
    decoded = decode_lines(spread(lines), layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = write_table(accepted_lines(decoded, layout), os.path.join(out_dir, "table"))
        quarantine = write_table(rejected_lines(decoded), os.path.join(out_dir, "quarantine"))
    finally:
        decoded.unpersist()
    return table, quarantine


def _ingest(spark: SparkSession, data_dir: str, table: str, layout: RecordLayout, job: str):
    return ingest_to_tables(read_table(spark, data_dir, table), layout, job_dir(spark, job))


def action_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action table loaded from landed action lines (quarantine written beside it)."""
    table, _ = _ingest(spark, data_dir, "action_lines", ACTION, "action_file_ingest")
    return table


def status_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status-history table loaded from landed status lines (quarantine beside it)."""
    table, _ = _ingest(spark, data_dir, "status_lines", STATUS, "status_file_ingest")
    return table


def user_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user table loaded from landed user lines (quarantine written beside it)."""
    out = job_dir(spark, "user_file_ingest")
    accepted, _ = ingest_to_tables(read_table(spark, data_dir, "user_lines"), USER, out)
    return write_table(user_rows(accepted), os.path.join(out, "users"))


def action_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected action lines with the reason for each."""
    _, quarantine = _ingest(spark, data_dir, "action_lines", ACTION, "action_file_ingest")
    return quarantine


def strict_action_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing action load: any invalid non-blank line fails the job, naming its path
    and line number, and no rows are committed."""
    lines = read_table(spark, data_dir, "clean_action_lines")
    return write_table(strict_load(spread(lines), ACTION), os.path.join(job_dir(spark, "strict_action_load"), "table"))


def strict_status_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing status load, as :func:`strict_action_file_load`."""
    lines = read_table(spark, data_dir, "clean_status_lines")
    return write_table(strict_load(spread(lines), STATUS), os.path.join(job_dir(spark, "strict_status_load"), "table"))


def _load(spark: SparkSession, data_dir: str, table: str, layout: RecordLayout, out: str, strict: bool) -> DataFrame:
    lines = read_table(spark, data_dir, table)
    if strict:
        return write_table(strict_load(spread(lines), layout), os.path.join(out, "table"))
    typed, _ = ingest_to_tables(lines, layout, out)
    return typed


def run_file_query(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Ingest the landed lines, run the named query on the typed rows and write its result.

    The status lines are ingested only when the query is a join. With ``strict`` any invalid
    line fails the job (nothing is written) instead of going to the quarantine.
    """
    out = job_dir(spark, f"file_{name.lower()}")
    if strict and name.lower() in catalog.JOIN_QUERIES:
        # A bad status line must fail the job before the action table is written.
        status_lines = strict_load(spread(read_table(spark, data_dir, "status_lines")), STATUS)
        status_lines.write.format("noop").mode("overwrite").save()
    actions = _load(spark, data_dir, "action_lines", ACTION, os.path.join(out, "actions"), strict)
    status = None
    if name.lower() in catalog.JOIN_QUERIES:
        status = _load(spark, data_dir, "status_lines", STATUS, os.path.join(out, "status"), strict)
    result = catalog.run_named(name, action_view(actions), status)
    return write_table(result, os.path.join(out, "result"))


def _file_query(name: str, doc: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return run_file_query(spark, data_dir, name)

    run.__doc__ = doc
    return run


file_projection = _file_query("projection", "Action names, from landed files.")
file_tumbling_window = _file_query("tumblingWindow", "Ten-minute window counts, from landed files.")
file_hopping_window = _file_query("hoppingWindow", "Hopping window counts, from landed files.")
file_cumulate_window = _file_query("cumulateWindow", "Cumulating window counts, from landed files.")
file_group_aggregation = _file_query("groupAggregation", "Actions per user, from landed files.")
file_window_aggregation = _file_query("windowAggregation", "Second window count, from landed files.")
file_over_aggregation = _file_query("overAggregation", "Running count per device, from landed files.")
file_regular_join = _file_query("regularJoin", "Regular join, from landed files.")
file_interval_join = _file_query("intervalJoin", "Interval join, from landed files.")
file_window_join = _file_query("windowJoin", "Window join, from landed files.")
file_where_filter = _file_query("whereFilter", "Actions of user 1, from landed files.")
file_having_filter = _file_query("havingFilter", "Actions per device above 1, from landed files.")
file_top_n = _file_query("topNFilter", "Two latest actions, from landed files.")
file_pattern_recognition = _file_query("patternRecognition", "Device 1 then 2 per user, from landed files.")


# -- DuckDB statements of the same results -------------------------------------------------


# Accepted landed lines with typed fields and rt, by the landed-file rules.
ACCEPTED_ACTION_LINES_SQL = accepted_json_sql("action_lines", "line", ["path", "line_no"], ACTION, True, False)
ACCEPTED_STATUS_LINES_SQL = accepted_json_sql("status_lines", "line", ["path", "line_no"], STATUS, True, False)

_CLEAN_ACTIONS = accepted_json_sql("clean_action_lines", "line", ["path", "line_no"], ACTION, True, False)
_CLEAN_STATUS = accepted_json_sql("clean_status_lines", "line", ["path", "line_no"], STATUS, True, False)
STRICT_ACTION_FILE_LOAD_SQL = f"SELECT actionid, userid, deviceid, event_name, event_time, rt AS rowtime FROM {_CLEAN_ACTIONS}"
STRICT_STATUS_FILE_LOAD_SQL = f"SELECT deviceid, name, status, event_time, rt AS rowtime FROM {_CLEAN_STATUS}"

_ACCEPTED_USER_LINES = accepted_json_sql("user_lines", "line", ["path", "line_no"], USER, True, False)
USER_FILE_INGEST_SQL = f'SELECT path, line_no, nameid, name, rt AS "timeValue" FROM {_ACCEPTED_USER_LINES}'

ACTION_FILE_INGEST_SQL = f"""
SELECT path, line_no, actionid, userid, deviceid, event_name, event_time, rt AS rowtime
FROM {ACCEPTED_ACTION_LINES_SQL}
"""
STATUS_FILE_INGEST_SQL = f"""
SELECT path, line_no, deviceid, name, status, event_time, rt AS rowtime
FROM {ACCEPTED_STATUS_LINES_SQL}
"""

_A, _D = ACCEPTED_ACTION_LINES_SQL, ACCEPTED_STATUS_LINES_SQL
FILE_PROJECTION_SQL = tq.projection_sql(_A)
FILE_TUMBLING_WINDOW_SQL = tq.tumbling_window_sql(_A)
FILE_HOPPING_WINDOW_SQL = tq.hopping_window_sql(_A)
FILE_CUMULATE_WINDOW_SQL = tq.cumulate_window_sql(_A)
FILE_GROUP_AGGREGATION_SQL = tq.group_aggregation_sql(_A)
FILE_WINDOW_AGGREGATION_SQL = tq.tumbling_window_sql(_A)
FILE_OVER_AGGREGATION_SQL = tq.over_aggregation_sql(_A)
FILE_REGULAR_JOIN_SQL = tq.regular_join_sql(_A, _D)
FILE_INTERVAL_JOIN_SQL = tq.interval_join_sql(_A, _D)
FILE_WINDOW_JOIN_SQL = tq.window_join_sql(_A, _D)
FILE_WHERE_FILTER_SQL = tq.where_filter_sql(_A)
FILE_HAVING_FILTER_SQL = tq.having_filter_sql(_A)
FILE_TOP_N_SQL = tq.top_n_sql(_A)
FILE_PATTERN_RECOGNITION_SQL = tq.pattern_recognition_sql(_A)

