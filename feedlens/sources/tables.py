"""Input tables stored as Parquet, one table per file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet gives column pruning and
    filter push-down for free."""
    return spark.read.parquet(table_path(data_dir, name))
