"""Where jobs put their outputs, and how a result table is written and read back.

Outputs go under the cluster's shared ``spark.checkpoint.dir``, which every executor can reach;
each run takes a fresh sub-folder, so runs never overwrite each other and nothing is removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. A session that runs on one machine gets a new
    temporary one if it has none; on a cluster, jobs refuse to run without one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plantflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "plantflow", name, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the written table.

    The write commits atomically per job: if evaluating ``df`` fails, no rows are committed.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
