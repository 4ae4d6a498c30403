"""Run one of the fourteen named device queries from a chosen source.

Source modes: ``testing`` reads the landed JSON-lines files (``action_lines``,
``status_lines``), ingests them with a quarantine and runs the query on the typed rows;
``live`` reads the broker's message log as a stream with the live source's decoding rules.
Query names match case-insensitively (``tumblingWindow``, ``TOPNFILTER``, ...).

Command line::

    python -m plantflow.plans.runner testing tumblingWindow --data /path/to/tables
    python -m plantflow.plans.runner live topNFilter --data /path/to/tables --follow 30

With ``--follow`` the live query keeps its checkpoint and state in one job folder and, every
given number of seconds, takes in what has landed in the log since and prints the current
result, until it is interrupted.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession

from plantflow.plans import catalog
from plantflow.plans.file_queries import run_file_query
from plantflow.plans.live_queries import run_live_query
from plantflow.plans.stream_queries import Job

MODES = ("testing", "live")


def run_query(spark: SparkSession, data_dir: str, mode: str, name: str, strict: bool = False) -> DataFrame:
    """The result of named query ``name`` over the ``mode`` source in ``data_dir``.

    ``strict`` (testing mode) fails the job on the first invalid landed line instead of
    quarantining it."""
    if mode not in MODES:
        raise ValueError(f"unknown source mode {mode!r}; choose 'testing' or 'live'")
    if name.lower() not in catalog.ACTION_QUERIES and name.lower() not in catalog.JOIN_QUERIES:
        names = sorted(catalog.ACTION_QUERIES) + sorted(catalog.JOIN_QUERIES)
        raise ValueError(f"unknown query {name!r}; choose one of {', '.join(names)}")
    if mode == "testing":
        return run_file_query(spark, data_dir, name, strict=strict)
    return run_live_query(spark, data_dir, name)


def named_query_runner(
    spark: SparkSession, data_dir: str, mode: str = "testing", name: str = "tumblingWindow"
) -> DataFrame:
    """Entry point: pick a source mode and one of the fourteen named queries, then run it."""
    return run_query(spark, data_dir, mode, name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("mode", choices=MODES)
    parser.add_argument("query")
    parser.add_argument("--data", required=True, help="folder holding the source tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--strict", action="store_true", help="testing mode: fail on any invalid line")
    parser.add_argument("--follow", type=float, help="live mode: seconds between passes")
    parser.add_argument("--job-dir", help="live mode with --follow: folder of the resumable job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"plantflow {args.mode} {args.query}").getOrCreate()
    if args.follow is None:
        run_query(spark, args.data, args.mode, args.query, args.strict).show(args.rows, truncate=False)
        return
    if args.mode != "live":
        parser.error("--follow applies to live mode")
    job = Job(spark, f"follow_{args.query.lower()}", root=args.job_dir)
    while True:
        run_live_query(spark, args.data, args.query, job).show(args.rows, truncate=False)
        time.sleep(args.follow)


if __name__ == "__main__":
    main()
