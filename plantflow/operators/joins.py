"""Regular, interval and window joins of device actions with the device-status history.

The status table is a history, not a dimension: a device has many status rows, so every join
here is many-to-many on ``deviceid`` and a device with ``m`` actions and ``n`` status rows gives
``m * n`` pairs. Null keys never match. No strategy is forced: Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks the size at
run time) and otherwise shuffles both sides on the key; AQE's skew-join handling splits a hot
device's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.windows import tag_tumbling

JOIN_COLUMNS = ["deviceid", "event_name", "action_time", "name", "status", "device_status_time"]


def _sides(actions: DataFrame, status: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    a = actions.select(
        F.col(key).alias("_ak"), "event_name", F.col("rowtime").alias("action_time")
    )
    d = status.select(
        F.col(key).alias("_dk"), "name", "status", F.col("rowtime").alias("device_status_time")
    )
    return a, d


def regular_join(actions: DataFrame, status: DataFrame, key: str = "deviceid") -> DataFrame:
    """Every action paired with every status row of its device, earlier or later."""
    a, d = _sides(actions, status, key)
    joined = a.join(d, F.col("_ak") == F.col("_dk"), "inner")
    return joined.select(F.col("_ak").alias(key), *JOIN_COLUMNS[1:])


def interval_join(actions: DataFrame, status: DataFrame, key: str = "deviceid") -> DataFrame:
    """Every action paired with each status row of its device at or before the action's time.

    All earlier status rows pair, not only the latest one, so this is not an as-of join. The
    time test stays a residual condition of the equi-join on the key.
    """
    a, d = _sides(actions, status, key)
    cond = (F.col("_ak") == F.col("_dk")) & (F.col("action_time") >= F.col("device_status_time"))
    return a.join(d, cond, "inner").select(F.col("_ak").alias(key), *JOIN_COLUMNS[1:])


def window_join(
    actions: DataFrame, status: DataFrame, size: str = "10 minutes", key: str = "deviceid"
) -> DataFrame:
    """Actions and status rows of one device that fall in the same tumbling window.

    Both sides are tagged with their window and joined on ``(key, window_start)``, so the window
    is part of the equi-join key and no range condition is needed.
    Output: ``event_name, name, deviceid, window_start, window_end``.
    """
    a = tag_tumbling(actions.select(key, "event_name", "rowtime"), "rowtime", size).select(
        F.col(key).alias("_ak"), "event_name", F.col("window_start").alias("_aw"), "window_end"
    )
    d = tag_tumbling(status.select(key, "name", "rowtime"), "rowtime", size).select(
        F.col(key).alias("_dk"), "name", F.col("window_start").alias("_dw")
    )
    cond = (F.col("_ak") == F.col("_dk")) & (F.col("_aw") == F.col("_dw"))
    return a.join(d, cond, "inner").select(
        "event_name",
        "name",
        F.col("_dk").alias(key),
        F.col("_aw").alias("window_start"),
        "window_end",
    )
