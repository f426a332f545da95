"""Post reports: validation, first versions, edit history, per-subreddit
counts and micro-batch sizes.

Counts of distinct values are computed in two aggregation levels (first by
the group and the value, then by the group), so a subreddit or post id that
holds a large share of the rows is pre-aggregated on every executor instead
of arriving whole at one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.schemas import ENTITY_LABEL_MAX, POST_ID_MAX, SUBREDDIT_MAX

ARRIVAL = ["msg_ts", "msg_partition", "msg_offset"]


def reject_reason(id_col: str = "id", subreddit_col: str = "subreddit",
                  id_max: int = POST_ID_MAX, subreddit_max: int = SUBREDDIT_MAX) -> Column:
    """The first result-table constraint a post breaks, or null."""
    pid, sub = F.col(id_col), F.col(subreddit_col)
    return (F.when(pid.isNull(), F.lit("post_id null"))
             .when(F.char_length(pid) > id_max, F.lit("post_id too long"))
             .when(F.char_length(sub) > subreddit_max, F.lit("subreddit too long")))


def require_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop posts without text; the empty string is kept."""
    return posts.where(F.col(text_col).isNotNull())


def entity_reject_reason(post_id_col: str = "post_id", label_col: str = "entity_label",
                         id_max: int = POST_ID_MAX, label_max: int = ENTITY_LABEL_MAX) -> Column:
    """The first entity-table constraint a mention row breaks, or null."""
    pid, label = F.col(post_id_col), F.col(label_col)
    return (F.when(pid.isNull(), F.lit("post_id null"))
             .when(F.char_length(pid) > id_max, F.lit("post_id too long"))
             .when(F.char_length(label) > label_max, F.lit("entity_label too long")))


def validate_rows(posts: DataFrame) -> DataFrame:
    """Add ``reject_reason``; null means the row fits the result tables."""
    return posts.withColumn("reject_reason", reject_reason())


def accepted(posts: DataFrame) -> DataFrame:
    """Posts that fit the result tables."""
    return validate_rows(posts).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(posts: DataFrame) -> DataFrame:
    """Posts set aside, each with its reason."""
    return validate_rows(posts).where(F.col("reject_reason").isNotNull())


def edit_history(posts: DataFrame) -> DataFrame:
    """Per post id: messages, distinct texts, first and last arrival and the
    score of the last arrival."""
    last = F.struct(*[F.col(c) for c in ARRIVAL], F.col("score"))
    per_text = (posts.where(F.col("id").isNotNull())
                     .groupBy("id", "text")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first_ts"),
                          F.max("msg_ts").alias("last_ts"), F.max(last).alias("last")))
    return (per_text.groupBy("id")
                    .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("versions"),
                         F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                         F.max("last").alias("last"))
                    .select("id", "messages", "versions", "first_ts", "last_ts",
                            F.col("last.score").alias("last_score")))


def subreddit_counts(posts: DataFrame) -> DataFrame:
    """Per subreddit (null a group of its own): rows and distinct non-null ids."""
    per_id = posts.groupBy("subreddit", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("subreddit").agg(F.sum("n").alias("messages"), F.count("id").alias("posts"))


def approx_subreddit_counts(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per subreddit: exact rows and a HyperLogLog++ estimate of distinct ids,
    in one pass with fixed memory per group."""
    return posts.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("id", rsd).alias("approx_posts"),
    )


def batch_id(ts: Column | str = "msg_ts", seconds: int = 30) -> Column:
    """The micro-batch window of a timestamp: floor(epoch seconds / seconds)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def batch_sizes(messages: DataFrame, seconds: int = 30) -> DataFrame:
    """Per non-empty window: distinct landed messages and the decoded posts
    among them.  ``messages`` is ``decode_posts(..., keep_rejected=True)``,
    one row per distinct message with a ``readable`` flag, so the landed
    table is de-duplicated and parsed once for both counts."""
    return (messages.groupBy(batch_id("msg_ts", seconds).alias("batch_id"))
                    .agg(F.count(F.lit(1)).alias("messages"), F.count_if("readable").alias("posts"))
                    .select("batch_id", F.timestamp_seconds(F.col("batch_id") * seconds).alias("window_start"),
                            "messages", "posts"))
