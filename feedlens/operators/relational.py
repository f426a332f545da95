"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (or in total when ``by`` is empty) as ``count``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def only_unseen(df: DataFrame, seen: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``seen`` (already sent or
    stored)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(seen.select(*keys).where(F.col(keys[0]).isNotNull()), keys, "left_anti")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stamp_rows(df: DataFrame, keys: Sequence[str], now: dt.datetime | None = None,
               id_col: str = "id", time_col: str = "processed_at") -> DataFrame:
    """Add a row id derived from ``keys`` (stable across replays) and the
    processing time (the current time, or ``now`` for reproducible runs)."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(id_col, F.xxhash64(*keys)).withColumn(time_col, stamp)
