"""The headline archive and the processed headline file, both CSV.

The dialect doubles quotes inside quoted fields, writes null as an empty
field and the empty string as ``""``, and keeps leading and trailing spaces,
so a write followed by a read gives back every character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas

_DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}
_WRITE = {**_DIALECT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "emptyValue": '""', "nullValue": ""}
# On read, an unquoted empty field is null and a quoted one ("") is the empty
# string.  Spark compares every field with ``nullValue``; a marker that never
# occurs in text keeps the two apart, since the parser itself already gives
# unquoted empty fields the null marker.
_NULL_MARK = "\u0000null\u0000"
_READ = {**_DIALECT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "mode": "PERMISSIVE", "nullValue": _NULL_MARK, "emptyValue": ""}


def read_raw_news(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the headerless archive as ``title, url, time``; empty fields are null.

    ``multi_line`` allows quoted newlines, at the price of reading each file
    in one task.
    """
    return spark.read.schema(schemas.RAW_NEWS).options(**_READ).csv(
        path, header=False, multiLine=multi_line
    )


def append_raw_news(df: DataFrame, path: str) -> None:
    """Append ``title, url, time`` lines to the headerless archive."""
    (df.select("title", "url", "time").write.mode("append").options(**_WRITE)
       .csv(path, header=False))


def write_processed_news(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write processed headlines as CSV with a header.  Earlier output at
    ``path`` is replaced only when ``replace`` is set; otherwise an existing
    path is an error."""
    df.write.mode("overwrite" if replace else "errorifexists").options(**_WRITE).csv(path, header=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_processed_news(spark: SparkSession, path: str, missing_ok: bool = False,
                        schema=schemas.PROCESSED_NEWS) -> DataFrame:
    """Read processed headlines written by :func:`write_processed_news`.

    A missing path is an error unless ``missing_ok``, which gives an empty
    table.  Text such as ``NA`` or ``null`` is kept as written.
    """
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(path)
    return spark.read.schema(schema).options(**_READ).csv(path, header=True, multiLine=True)


def fill_blanks(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Show every missing value as an empty string; other columns become text."""
    cols = columns or df.columns
    return df.select(*[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])
