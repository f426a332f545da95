"""Stories traced through the feed, and names counted around them."""

import datetime as dt

from feedlens.operators import stories as story_ops
from feedlens.plans import stories


def test_unpublished_stories_are_those_that_no_message_carries(spark, small_dir):
    audit = {r.story_id: r.state for r in stories.story_delivery_audit(spark, small_dir).collect()}
    ingested = {r.id for r in stories.ingest_story_feed(spark, small_dir).collect()}
    sent = {r.id for r in stories.decode_story_messages(spark, small_dir).collect()}
    assert {s for s, state in audit.items() if state == "not published"} == ingested - sent


def test_unreadable_story_messages_are_set_aside(spark, data_root, tmp_folder):
    decoded = stories.decode_story_messages(spark, f"{data_root}/sf0.01", f"{tmp_folder}/aside").collect()
    aside = spark.read.parquet(f"{tmp_folder}/aside").select("msg_partition", "msg_offset", "value").distinct().collect()
    assert {r[:2] for r in aside} == {(r.msg_partition, r.msg_offset) for r in decoded if not r.parsed} != set()


def test_headline_times_by_title_and_url(spark):
    # Made up for the test.
    items = [("a", "u", 5), ("a", "u", 5), ("b", None, 1), ("b", "", 2), ("c", "u", None), (None, None, 3), (None, "v", 4)]
    fetches = spark.createDataFrame([(i,) for i in [*items, None]], "item struct<title: string, url: string, time: long>")
    lines = spark.createDataFrame([(t, u) for t in ("a", "A", "b", "c", "") for u in ("u", "v", "")], "title string, url string")
    got = {(r.title, r.url): (r.time, r.status) for r in story_ops.restore_times(lines, fetches).collect()}
    found = {("a", "u"): ("5", "restored"), ("b", ""): ("", "ambiguous"), ("", "v"): ("4", "restored")}
    assert len(got) == 15 and all(value == found.get(line, ("", "unmatched")) for line, value in got.items())
