"""Jobs that run from landed tables to served results, again after more has landed, and after a failure."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.plans import  posts, stories
from feedlens.streaming import headline_flow

# Made up for the test.
ODD_TITLES = [' two  spaces ', 'a "quoted", comma', 'line\nbreak', 'carriage\r\nreturn', 'Größe – 10', 'back\\slash', '""', '\\"', '', None, "null", "NA"]


def rows(df):
    return Counter(map(tuple, df.collect()))


def feed(spark, folder, titles, first=0):
    """A feed with one story for each title."""
    ids = list(range(first, first + len(titles)))
    now = F.lit("2026-03-01").cast("timestamp")
    spark.createDataFrame([(i, [i]) for i in ids], "poll_id long, story_ids array<long>").withColumn("polled_at", now).write.mode(
        "append").parquet(f"{folder}/feed_polls.parquet")
    item = "struct<id: long, type: string, by: string, title: string, url: string, score: int, time: long, descendants: int, dead: boolean>"
    fetches = [(i, i, i, (i, "story", None, t, None if i % 2 else f"http://a/{i}", 1, None if i % 3 else i, 0, None)) for i, t in zip(ids, titles)]
    spark.createDataFrame(fetches, f"fetch_id long, poll_id long, story_id long, item {item}").withColumn("fetched_at", now).write.mode(
        "append").parquet(f"{folder}/story_fetches.parquet")


def test_headline_flow_keeps_text_and_publishes_once(spark, tmp_folder):
    data, job = f"{tmp_folder}/data", f"{tmp_folder}/job"
    want = lambda titles: Counter((t or "", "" if i % 2 else f"http://a/{i}", "" if i % 3 else str(i)) for i, t in enumerate(titles))
    feed(spark, data, ODD_TITLES)
    once = headline_flow.feed_to_served_headlines(spark, data, job)
    assert rows(once.select("title", "url", "time")) == want(ODD_TITLES)
    assert rows(headline_flow.feed_to_served_headlines(spark, data, job)) == rows(once)
    assert spark.read.text(f"{job}/topic").count() == len(ODD_TITLES)

    feed(spark, data, ["A great win", "a great win"], len(ODD_TITLES))
    later = headline_flow.feed_to_served_headlines(spark, data, job)
    assert rows(later.select("title", "url", "time")) == want([*ODD_TITLES, "A great win", "a great win"])
    assert later.where("clean_title = 'a great win' and sentiment = 'positive'").count() == 2
    assert spark.read.text(f"{job}/topic").count() == len(ODD_TITLES) + 2


def test_headline_flow_without_stories(spark, tmp_folder):
    feed(spark, tmp_folder, [])
    assert headline_flow.feed_to_served_headlines(spark, tmp_folder).count() == 0
