"""Versioned snapshots: a full result written per micro-batch, read back as
the newest complete version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.news_csv import path_exists
from feedlens.sources.results import write_batch_partition


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the full result of one micro-batch as version ``batch_id``; a
    replayed batch overwrites its own version."""
    write_batch_partition(df, path, batch_id)


def latest_version(spark: SparkSession, path: str) -> int | None:
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            versions.append(int(name.split("=", 1)[1]))
    return max(versions) if versions else None


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest snapshot below ``path`` (empty when none was written)."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={version}")
