"""Landed JSON-lines files: typed loading with a quarantine, or a strict all-or-nothing load.

Lines arrive as rows of ``(path, line_no, line)``, either from a table of landed lines or read
from text files (see :func:`read_json_lines`). Blank lines are skipped. Every other line is
accepted into the typed table or rejected into a quarantine with a reason; the rules are in
:mod:`plantflow.functions.json_fields` (all declared fields present, extra fields ignored).

The strict load mirrors a JSON table declared with ``fail-on-missing-field``: a single invalid
line fails the whole job with an error that names its path and line number, and the guard sits
in a filter so that column pruning or a bare ``count()`` cannot skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.json_fields import decode_json, is_blank
from plantflow.functions.time import from_micros, to_micros
from plantflow.schemas import ACTION, STATUS, RecordLayout

QUARANTINE_COLUMNS = ["path", "line_no", "line", "reason"]


def read_json_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read landed text files under ``path`` into ``(path, line_no, line)`` rows.

    Files are read line by line in splits like any text input, so a large file is spread over
    many tasks. Line numbers come from :func:`number_lines`. A stream (``streaming``) yields the
    raw lines of each new file with their split position; the ingest numbers them per
    micro-batch (a landed file is always taken whole by one micro-batch), with progress kept in
    the query's checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    return raw if streaming else number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, given each line's split (``_block``, the split's
    byte offset in its file) as read by :func:`read_json_lines`; rows must still be in
    reading order within each task (apply it to the scan, or to a micro-batch).

    A line belongs to the split in which it starts, so a file's line numbers are the counts of
    the lines of its earlier splits plus the position within the split: one small table of
    per-split counts, and a window per split, whose size the split size bounds.
    """
    if "_block" not in raw.columns:
        return raw
    # Ids grow in reading order within a task, and a task reads each split front to back.
    raw = raw.withColumn("_seq", F.monotonically_increasing_id())
    per_split = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        F.col("path").alias("_opath"),
        F.col("_block").alias("_oblock"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy("path", "_block").orderBy("_seq")
    joined = raw.join(
        offsets, (F.col("path") == F.col("_opath")) & (F.col("_block") == F.col("_oblock")), "inner"
    )
    return joined.select(
        "path",
        (F.col("_before") + F.row_number().over(within)).cast("int").alias("line_no"),
        "line",
    )


def decode_lines(
    lines: DataFrame, layout: RecordLayout, key_cols: tuple[str, ...] = ("path", "line_no")
) -> DataFrame:
    """Non-blank lines with typed fields, ``rowtime`` and a rejection ``reason`` (null when
    the line is accepted)."""
    return decode_json(
        lines.where(~is_blank("line")),
        "line",
        layout,
        require_all_fields=True,
        reject_unknown_fields=False,
        keep=[*key_cols, "line"],
    )


def accepted_lines(
    decoded: DataFrame, layout: RecordLayout, key_cols: tuple[str, ...] = ("path", "line_no")
) -> DataFrame:
    """Typed rows of the accepted lines of :func:`decode_lines`."""
    return decoded.where(F.col("reason").isNull()).select(*key_cols, *layout.names, "rowtime")


def rejected_lines(decoded: DataFrame, key_cols: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Quarantine rows (key columns, ``line``, ``reason``) of :func:`decode_lines`."""
    return decoded.where(F.col("reason").isNotNull()).select(*key_cols, "line", "reason")


def ingest_json_lines(
    lines: DataFrame, layout: RecordLayout, key_cols: tuple[str, ...] = ("path", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine of landed lines.

    Returns ``(accepted, rejected)``. ``accepted`` has the key columns, the declared fields and
    ``rowtime``; ``rejected`` has the key columns, ``line`` and ``reason``. Both are lazy views
    of one decode; a job writing both should persist :func:`decode_lines` instead.
    """
    decoded = decode_lines(lines, layout, key_cols)
    return accepted_lines(decoded, layout, key_cols), rejected_lines(decoded, key_cols)


def ingest_action_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ingest_json_lines(lines, ACTION)


def ingest_status_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ingest_json_lines(lines, STATUS)


def strict_load(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Typed rows of landed lines, failing the job at the first invalid line.

    The result has the declared fields and ``rowtime`` only. Evaluating it raises an error
    naming the path and line number of an invalid line if there is one, so a write of this
    DataFrame aborts and commits no rows.
    """
    decoded = decode_lines(lines, layout)
    message = F.concat(
        F.lit(f"invalid {layout.name} line at "),
        F.col("path"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message))
    return decoded.where(guard.isNull()).select(*layout.names, "rowtime")


def user_rows(accepted: DataFrame, key_cols: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Accepted user lines with ``timeValue`` as the wall-clock time that it states."""
    wall_clock = from_micros(to_micros("rowtime"), zoneless=True)
    return accepted.select(*key_cols, "nameid", "name", wall_clock.alias("timeValue"))


def strict_action_load(lines: DataFrame) -> DataFrame:
    return strict_load(lines, ACTION)


def strict_status_load(lines: DataFrame) -> DataFrame:
    return strict_load(lines, STATUS)


def read_json_table(
    spark: SparkSession,
    path: str,
    layout: RecordLayout,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Read landed JSON-lines text files under ``path`` into typed rows of ``layout``.

    Returns ``(rows, quarantine)``. With ``strict`` the rows fail the job at the first invalid
    line and there is no quarantine; otherwise rejected lines come back with a reason.
    """
    lines = read_json_lines(spark, path)
    if strict:
        return strict_load(lines, layout), None
    return ingest_json_lines(lines, layout)

