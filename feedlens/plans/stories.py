"""Story feed jobs: poll heads, ingestion of unique story messages,
decoding the story topic and fetch monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import messages as msg
from feedlens.operators import stories as ops
from feedlens.operators.entities import gazetteer_entities
from feedlens.operators.nearby import count_around
from feedlens.plans.entities import post_entities
from feedlens.session import stored, work_folder
from feedlens.sources.news_csv import append_raw_news, path_exists
from feedlens.sources.results import write_quarantine
from feedlens.sources.tables import read_table
from feedlens.streaming.sources import message_values, write_messages
from feedlens.streaming.stories import to_raw_news


def poll_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten story ids of every feed snapshot."""
    return ops.poll_heads(read_table(spark, data_dir, "feed_polls"))


def ingest_story_feed(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """One story message per story from its earliest qualifying fetch, published as
    JSON text below ``topic_path`` (a new folder by default).  The messages there tell
    which stories were sent before, so a later run publishes only the others."""
    stories = stored(ops.ingest_stories(read_table(spark, data_dir, "feed_polls"),
                                        read_table(spark, data_dir, "story_fetches")), "story-messages")
    topic_path = topic_path or f"{work_folder(spark, 'story-topic')}/messages"
    new = stories
    if path_exists(spark, topic_path):
        sent = spark.read.text(topic_path).select(F.get_json_object("value", "$.id").cast("long").alias("id"))
        new = stories.join(sent, "id", "left_anti")
    write_messages(message_values(new, ops.STORY_MESSAGE_COLUMNS), topic_path)
    return stories


def decode_story_messages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed story messages, flagging values that are not JSON objects.  Those are also set
    aside as they landed, in a quarantine table."""
    messages = read_table(spark, data_dir, "story_messages")
    decoded = stored(msg.decode_story_messages(messages), "decoded-stories")
    unreadable = messages.join(decoded.where(~F.col("parsed")), msg.POSITION, "left_semi")
    write_quarantine(unreadable.withColumn("reject_reason", F.lit("no JSON object")), quarantine_path or work_folder(spark, "quarantine"), 0)
    return decoded


def unique_story_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first message of every story id."""
    decoded = msg.decode_story_messages(read_table(spark, data_dir, "story_messages"))
    cols = ["title", "url", "score", "timestamp", "text", "msg_partition", "msg_offset"]
    return msg.first_by_key(decoded.where("parsed"), "id", ["msg_ts", "msg_partition", "msg_offset"], cols)


def story_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing, listing count and top-ten reach of every listed story."""
    return ops.story_first_seen(read_table(spark, data_dir, "feed_polls"))


def latest_story_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successfully fetched state of every story."""
    return ops.latest_story_state(read_table(spark, data_dir, "story_fetches"))


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and successful fetch attempts per story."""
    return ops.fetch_retry_outcomes(read_table(spark, data_dir, "story_fetches"))


def approx_story_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per item type."""
    return ops.score_quantiles(read_table(spark, data_dir, "story_fetches"))


def story_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every story with its polls, fetches, failed fetches and messages, and the step at which it was lost."""
    messages = msg.decode_story_messages(read_table(spark, data_dir, "story_messages"))
    return ops.delivery_audit(read_table(spark, data_dir, "feed_polls"), read_table(spark, data_dir, "story_fetches"), messages)


def story_echo_in_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every name in a story's title, the posts that first mention it in the day before and
    the day after the story."""
    stories = ops.ingest_stories(read_table(spark, data_dir, "feed_polls"), read_table(spark, data_dir, "story_fetches"))
    titled = stories.where("timestamp is not null").select(F.col("id").alias("story_id"), "timestamp", "title")
    named = gazetteer_entities(titled, read_table(spark, data_dir, "gazetteer"), "title", ["story_id", "timestamp"]).dropDuplicates(
        ["story_id", "entity_text"])
    mentions = (post_entities(spark, data_dir, ("id", "msg_ts")).where("id is not null")
                .groupBy("id", "entity_text").agg(F.min("msg_ts").alias("at")))
    return count_around(named, mentions, "entity_text").select(
        "story_id", "entity_text", "entity_label", "timestamp", F.col("before").alias("posts_before"), F.col("after").alias("posts_after"))


def restore_headline_times(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Archive lines that lost their time, with that of the fetched story of the same title and
    url.  A line stays without a time if no story matches or if their times differ.  The
    repaired lines also go to the CSV archive ``archive_path`` (a new one by default)."""
    messages = msg.decode_story_messages(read_table(spark, data_dir, "story_messages"))
    lines = to_raw_news(messages.where("parsed")).drop("time")
    restored = stored(ops.restore_times(lines, read_table(spark, data_dir, "story_fetches")), "restored-headlines")
    append_raw_news(restored, archive_path or f"{work_folder(spark, 'restored-archive')}/archive")
    return restored
