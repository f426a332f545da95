"""Numbering and running totals over a whole table in a global order, without
gathering the table in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import stored


def running_totals(df: DataFrame, order: list, value: str | None = None) -> DataFrame:
    """``df`` with ``row_no`` (0, 1, ... without gaps in the given order) and, for a
    long column ``value``, ``value_before``: its sum over all earlier rows.

    The table is range-partitioned and stored once; each partition counts within
    itself, and the driver adds up one total per partition.  Rows that tie in
    ``order`` are spread over partitions, so a key that many rows share makes no
    large partition; their order among themselves is fixed when stored.
    """
    spark = df.sparkSession
    tie = "_tie"
    added = [T.StructField("_part", T.IntegerType()), T.StructField("_row", T.LongType()),
             T.StructField("_sum", T.LongType())]
    schema = T.StructType([*df.schema.fields, *added])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            n = batch.num_rows
            sizes = batch.column(value).fill_null(0).to_numpy(zero_copy_only=False) if value else np.zeros(n, np.int64)
            ends = total + np.cumsum(sizes, dtype=np.int64)
            keep = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != tie]
            yield pa.RecordBatch.from_arrays(
                [*keep, pa.array(np.full(n, part, np.int32)), pa.array(np.arange(rows, rows + n)), pa.array(ends - sizes)],
                names=schema.names)
            rows, total = rows + n, int(ends[-1]) if n else total

    spread = df.withColumn(tie, F.monotonically_increasing_id())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = spread.repartitionByRange(parts, *order, tie).sortWithinPartitions(*order, tie)
    kept = stored(ordered.mapInArrow(count, schema), "ordered")
    size = F.coalesce(F.col(value), F.lit(0)) if value else F.lit(0)
    totals = sorted(kept.groupBy("_part").agg(F.count("*"), F.sum(size).cast("long")).collect())
    starts, rows, total = [], 0, 0
    for part, n, amount in totals:
        starts.append((part, rows, total))
        rows, total = rows + n, total + amount
    offsets = spark.createDataFrame(starts, "_part int, _rows_before long, _sum_before long")
    out = kept.join(F.broadcast(offsets), "_part").withColumn("row_no", F.col("_rows_before") + F.col("_row"))
    if value:
        out = out.withColumn(f"{value}_before", F.col("_sum_before") + F.col("_sum"))
    return out.drop("_part", "_row", "_sum", "_rows_before", "_sum_before")
