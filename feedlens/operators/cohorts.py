"""The count gate: consecutive micro-batches grouped into cohorts that close
once they hold at least ``min_posts`` posts.

Walking batches in order, a cohort takes whole batches until its total
reaches ``min_posts``; the batch that gets there closes it and the next
batch opens a new one (overshoot is not carried over).  That walk is
sequential, so it is computed here without a single-task scan:

1. every batch gets a dense index and a running post total, from per-day
   chunks (a chunk holds at most one day of 30-second windows);
2. every batch finds the batch that would close a cohort starting at it.
   Each batch holds at least one post, so that batch lies at most
   ``min_posts - 1`` places ahead, and the search is a join between
   neighbouring index buckets;
3. pointer doubling (``next``, ``next∘next``, ...) finds the chain of cohort
   starts from the first batch in ``log2(cohorts)`` joins, each level
   written to the checkpoint folder;
4. every start expands to the at most ``min_posts`` batches of its cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.topics import stored

DAY_WINDOWS = 2880


def dense_prefix(batches: DataFrame, order_col: str = "batch_id", value_col: str = "posts",
                 chunk: int = DAY_WINDOWS) -> DataFrame:
    """Add ``i`` (0-based rank by ``order_col``, which must be unique) and
    ``cum`` (running sum of ``value_col`` up to and including the row)."""
    c = batches.withColumn("_chunk", F.floor(F.col(order_col) / chunk))
    w = Window.partitionBy("_chunk").orderBy(order_col)
    local = (c.withColumn("_li", F.row_number().over(w) - 1)
              .withColumn("_lc", F.sum(value_col).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    totals = c.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_s"))
    # One row per chunk (a day of windows): the running offsets are small.
    wt = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", F.coalesce(F.sum("_n").over(wt), F.lit(0)).alias("_io"),
                            F.coalesce(F.sum("_s").over(wt), F.lit(0)).alias("_co"))
    return (local.join(F.broadcast(offsets), "_chunk")
                 .select(*batches.columns, (F.col("_li") + F.col("_io")).cast("bigint").alias("i"),
                         (F.col("_lc") + F.col("_co")).cast("bigint").alias("cum")))


def _closing_index(idx: DataFrame, min_posts: int) -> DataFrame:
    """``i, e``: the index of the batch that closes a cohort opened at ``i``
    (null when the rest of the batches stay below ``min_posts``)."""
    span = min_posts
    opener = idx.select("i", (F.col("cum") - F.col("posts")).alias("base"),
                        F.explode(F.array(F.floor(F.col("i") / span), F.floor(F.col("i") / span) + 1)).alias("bk"))
    closer = idx.select(F.col("i").alias("j"), F.col("cum").alias("cj"), F.floor(F.col("i") / span).alias("bk"))
    hits = (opener.join(closer, "bk")
                  .where((F.col("j") >= F.col("i")) & (F.col("j") < F.col("i") + span)
                         & (F.col("cj") - F.col("base") >= min_posts))
                  .groupBy("i").agg(F.min("j").alias("e")))
    return idx.select("i").join(hits, "i", "left")


def cohorts(batches: DataFrame, min_posts: int = 50) -> DataFrame:
    """``batch_id, posts, cohort_id, cohort_posts`` for every batch.

    ``batches`` has one row per batch with ``batch_id`` (unique, ordered)
    and ``posts`` (at least 1).  ``cohort_id`` is the batch id of the
    closing batch, null for the batches of a final cohort still below
    ``min_posts``; ``cohort_posts`` totals the batch's cohort.
    """
    spark = batches.sparkSession
    idx = stored(dense_prefix(batches.select("batch_id", "posts")))
    n, total = idx.agg(F.count(F.lit(1)), F.max("cum")).first()
    if n == 0:
        return spark.createDataFrame([], "batch_id bigint, posts bigint, cohort_id bigint, cohort_posts bigint")
    close = stored(_closing_index(idx, min_posts))
    # next start: e + 1 for a closed cohort; n (the end) otherwise.
    level = close.select("i", F.when(F.col("e").isNotNull(), F.col("e") + 1).otherwise(F.lit(n)).alias("to"))
    levels = [stored(level.unionByName(spark.createDataFrame([(n, n)], "i bigint, to bigint")))]
    # The chain from the first batch has at most total // min_posts + 1 starts,
    # so that many doubling levels reach its end.  Each level is written out:
    # it joins the previous one with itself, and an uncut lineage would double.
    steps = total // min_posts + 1
    while 2 ** len(levels) <= steps:
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        levels.append(stored(a.join(b, F.col("a.to") == F.col("b.i")).select(F.col("a.i"), F.col("b.to"))))
    # Each round reads the previous set twice, so it is written out too: a
    # cached frame would still carry a plan that doubles every round.
    starts = spark.createDataFrame([(0,)], "i bigint")
    for lv in reversed(levels):
        step = starts.join(lv, "i").select(F.col("to").alias("i"))
        starts = stored(starts.unionByName(step).where(F.col("i") < n).distinct())
    # Expand every start to the batches of its cohort.
    spans = (starts.join(close, "i")
                   .select(F.col("i").alias("s"), "e",
                           F.sequence("i", F.coalesce("e", F.lit(n - 1))).alias("members")))
    member = spans.select("s", "e", F.explode("members").alias("i"))
    ends = idx.select(F.col("i").alias("e"), F.col("batch_id").alias("cohort_id"), F.col("cum").alias("end_cum"))
    first = idx.select(F.col("i").alias("s"), (F.col("cum") - F.col("posts")).alias("start_base"))
    tail_cum = idx.where(F.col("i") == n - 1).select("cum").scalar()
    out = (member.join(idx, "i").join(ends, "e", "left").join(first, "s")
                 .select("batch_id", "posts", F.col("cohort_id"),
                         (F.coalesce(F.col("end_cum"), tail_cum) - F.col("start_base")).alias("cohort_posts")))
    return out
