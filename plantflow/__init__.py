"""plantflow: event-time analytics over IoT device actions and device status on Spark.

The package reads device actions, device-status history and user records from typed tables,
landed JSON-lines files or a broker message log, and answers the same questions on bounded
tables and on Structured Streaming: projections and filters, grouped and running counts,
tumbling, hopping and cumulating windows, regular, interval and window joins, Top-N,
row-sequence pattern matching, late-row reports and changelog output.

Layout:

* ``functions``  column expressions (event-time parsing, JSON field checks)
* ``sources``    typed tables, JSON-lines ingest with quarantine, message-log decoding
* ``operators``  DataFrame -> DataFrame operators (windows, joins, ordered operators, lateness)
* ``streaming``  Structured Streaming jobs with checkpointed, exactly-once outputs
* ``plans``      the named queries over a folder of tables, and the query runner
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
