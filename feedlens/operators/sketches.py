"""Bounded-memory summaries: a count-min sketch as a ``(row, bucket) -> count``
table of fixed size, whose estimates never fall below the true count, and heavy
hitters by Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_min_estimates(items: DataFrame, col: str, eps: float = 0.001, delta: float = 0.01,
                        scale: Column | None = None) -> DataFrame:
    """Estimated occurrences of every distinct value of ``col``.

    The sketch has ``d = ceil(ln(1/delta))`` rows.  Its width is chosen so
    that the error bound is ``eps * scale`` (``scale`` defaults to the
    number of items): ``w = ceil(e * items / (eps * scale))``.  Estimates
    are capped at ``scale``, which no true count can exceed when ``scale``
    is an upper bound of every count.
    """
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    total = items.select(F.count(F.lit(1))).scalar()
    bound = total if scale is None else scale
    width = F.greatest(F.lit(1), F.ceil(F.lit(math.e) * total / (F.lit(eps) * F.greatest(bound, F.lit(1)))))

    def cells(df: DataFrame) -> DataFrame:
        rows = df.withColumn("_row", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))))
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(col), F.col("_row")), width))

    sketch = cells(items.select(col)).groupBy("_row", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    keys = cells(items.select(col).distinct())
    est = (keys.join(sketch, ["_row", "_bucket"], "inner")
               .groupBy(col).agg(F.min("_c").alias("estimate")))
    return est.select(col, F.least(F.col("estimate"), bound.cast("bigint")).alias("estimate"))


def heavy_hitters(items: DataFrame, col: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values whose estimated share of all non-null items is at least ``support``.

    Spark's frequent-items sketch holds enough counters for estimates to be within
    ``error`` of the total, so every value with a true share of ``support + error``
    or more is reported.
    """
    counters = math.ceil(4 / error)
    known = items.where(F.col(col).isNotNull())
    top = known.agg(F.count("*").alias("total"),
                    F.expr(f"approx_top_k(`{col}`, {math.ceil(1 / support)}, {counters})").alias("top"))
    return (top.select("total", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("total"))
               .select(F.col("item").alias(col), F.col("count").alias("estimate")))
