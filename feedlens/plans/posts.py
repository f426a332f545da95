"""Post jobs: decoding the post topic, validation, first versions, edit
history, per-subreddit counts and micro-batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import messages as msg
from feedlens.operators import posts as ops
from feedlens.session import stored, work_folder
from feedlens.sources.results import write_quarantine
from feedlens.sources.tables import read_table


def decoded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_posts(read_table(spark, data_dir, "post_messages")).select(*msg.POST_COLUMNS)


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts: every distinct message holding a JSON object with text."""
    return decoded_posts(spark, data_dir)


def checked_posts(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every decoded post with its ``reject_reason``, after setting rejected posts
    aside whole, with their reason, in a quarantine table."""
    checked = stored(ops.validate_rows(decoded_posts(spark, data_dir)), "checked-posts")
    write_quarantine(checked.where(F.col("reject_reason").isNotNull()), quarantine_path or work_folder(spark, "quarantine"), 0)
    return checked


def validate_post_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every decoded post with the first constraint it breaks, if any.  Rejected
    posts are set aside whole, with their reason, in a quarantine table."""
    checked = checked_posts(spark, data_dir, quarantine_path)
    return checked.select("msg_partition", "msg_offset", "id", "subreddit", "reject_reason")


def first_post_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received version of every post id."""
    cols = ["subreddit", "title", "selftext", "score", "text", "ingested_at", "msg_partition", "msg_offset"]
    return msg.first_by_key(decoded_posts(spark, data_dir), "id", ops.ARRIVAL, cols)


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, distinct texts, first and last arrival per post id."""
    return ops.edit_history(decoded_posts(spark, data_dir))


def subreddit_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct posts per subreddit."""
    return ops.subreddit_counts(decoded_posts(spark, data_dir))


def approx_distinct_posts_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact messages and estimated distinct posts per subreddit, one pass."""
    return ops.approx_subreddit_counts(decoded_posts(spark, data_dir))


def post_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages and kept posts of every non-empty 30-second batch."""
    all_messages = msg.decode_posts(read_table(spark, data_dir, "post_messages"), keep_rejected=True)
    return ops.batch_sizes(all_messages.select("msg_ts", "readable"))
