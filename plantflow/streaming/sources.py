"""Streaming reads of landed tables and folders.

A landing folder is watched with Spark's file source: every new file is read once, and the
files already taken are recorded in the query's checkpoint, so a restarted query continues
where it stopped. A single landed file (one Parquet table) is watched through a glob of its
name, as the file source requires a folder as its base path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing under ``path`` (a folder, or one file).

    ``schema`` defaults to the schema of the files already there; a streaming file source
    never infers it on its own.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        # A one-character class turns the file name into a glob that matches only itself.
        pattern = os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)
