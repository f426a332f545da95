"""The headline flow from end to end: feed, story topic, headline archive, enrichment and
served records.  Each stage reads what the one before wrote, and goes on where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.plans.headlines import process_archive
from feedlens.plans.stories import ingest_story_feed
from feedlens.session import work_folder
from feedlens.sources.ledger import Run
from feedlens.sources.news_csv import _WRITE, fill_blanks, read_processed_news
from feedlens.sources.records import read_records, write_records
from feedlens.streaming.runner import run_until_done, start

SERVED = StructType([f for f in schemas.PROCESSED_NEWS.fields if f.name != "line_no"])


def archive_topic(spark: SparkSession, topic_path: str, archive_path: str, checkpoint: str) -> StreamingQuery:
    """Append title, url and time of every story message below ``topic_path`` to the headerless
    CSV archive, missing values as ``""``.  Each message is archived once, also across restarts."""
    stories = spark.readStream.text(topic_path).select(F.from_json("value", schemas.STORY_MESSAGE).alias("story"))
    lines = fill_blanks(stories.select("story.title", "story.url", F.col("story.timestamp").alias("time")))
    return start(lines.writeStream.format("csv").options(**_WRITE).option("path", archive_path), checkpoint)


def feed_to_served_headlines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every story of the feed as the API serves it: title, url, time, cleaned title and sentiment.

    ``folder`` keeps the topic, the archive, and the processed and served headlines of each run.
    A later run in the same folder publishes and archives only new stories, and leaves what
    earlier runs served as it is until its own records are complete."""
    folder = folder or work_folder(spark, "headline-flow")
    ingest_story_feed(spark, data_dir, f"{folder}/topic")
    run_until_done(archive_topic(spark, f"{folder}/topic", f"{folder}/archive", f"{folder}/archive-checkpoint"))
    run = Run(spark, folder)
    process_archive(spark, f"{folder}/archive", run.path("processed"), replace=False, multi_line=True)
    write_records(fill_blanks(read_processed_news(spark, run.path("processed"), schema=SERVED)), run.path("served"))
    served = read_records(spark, run.path("served"), SERVED)
    run.enter("served", served.count())
    return served
