"""JSON records, as the serving layer hands them out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_records(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write every row as one JSON object per line, null fields included;
    existing output is replaced only when ``replace`` is set."""
    df.write.mode("overwrite" if replace else "errorifexists").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, schema: StructType, array_per_file: bool = False) -> DataFrame:
    """Read JSON records back with an explicit schema.  ``array_per_file``
    reads files that each hold one JSON array of records."""
    return spark.read.schema(schema).json(path, multiLine=array_per_file)
