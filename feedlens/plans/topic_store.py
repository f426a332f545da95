"""Jobs over the stored topic table: what it holds per subreddit, and which
accepted posts it still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import messages as msg
from feedlens.operators import posts as post_ops
from feedlens.plans.posts import decoded_posts
from feedlens.sources.tables import read_table


def topic_counts_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored assignments per (subreddit, topic id)."""
    stored = read_table(spark, data_dir, "stored_topics")
    return stored.groupBy("subreddit", "topic_id").agg(F.count(F.lit(1)).alias("posts"))


def posts_without_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted post ids with no stored topic row, from their first version."""
    accepted = post_ops.accepted(decoded_posts(spark, data_dir))
    first = msg.first_by_key(accepted, "id", post_ops.ARRIVAL, ["subreddit", "msg_partition", "msg_offset"])
    stored = read_table(spark, data_dir, "stored_topics").select(F.col("post_id").alias("id"))
    return first.join(stored, "id", "left_anti")
