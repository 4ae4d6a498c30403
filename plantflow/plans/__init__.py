"""Named queries over a folder of tables, each a function of ``(spark, data_dir)``.

* ``catalog``        the fourteen named device queries over action and status views
* ``table_queries``  the queries over the typed tables, with DuckDB statements beside them
* ``file_queries``   ingest of landed JSON lines, strict loads, and the named queries on them
* ``log_queries``    topic selection and payload decoding of the broker's message log
* ``user_queries``   user-record window counts, projection, grouped count, processing time
* ``stream_queries`` the typed tables as streams: exact-watermark windows, running count,
  pattern, joins, upserts, Top-N, changelogs and late-row reports
* ``live_queries``   the named queries on the message log read as a stream
* ``ingest_queries`` continuous ingest of landed files and of the log
* ``runner``         pick a source mode and a named query, from Python or the command line
* ``json_rules_sql``  the JSON acceptance rules as a DuckDB statement, for independent checks
"""
