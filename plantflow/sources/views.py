"""Named views over the action and status tables, so that queries can also be written in SQL.

The views have the live layout (actions: ``actionid, userid, deviceid, event_name, rowtime``;
status: ``deviceid, name, status, rowtime``) whatever the source: typed tables, ingested files
or decoded messages, bounded or streaming. A declared key changes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.schemas import ACTION_COLUMNS, STATUS_COLUMNS

ACTIONS_VIEW = "device_actions_view"
STATUS_VIEW = "device_status_view"


def status_view(df: DataFrame) -> DataFrame:
    """Status columns in the live layout."""
    return df.select(
        F.col("deviceid").cast("bigint").alias("deviceid"), "name", "status", "rowtime"
    )


def register_event_views(
    spark: SparkSession,
    actions: DataFrame,
    status: DataFrame | None = None,
    actions_name: str = ACTIONS_VIEW,
    status_name: str = STATUS_VIEW,
) -> None:
    """Expose the actions (and status) as temporary views for ``spark.sql``."""
    from plantflow.sources.tables import action_view

    action_view(actions).select(*ACTION_COLUMNS).createOrReplaceTempView(actions_name)
    if status is not None:
        status_view(status).select(*STATUS_COLUMNS).createOrReplaceTempView(status_name)
