"""Story feed operators: feed snapshots, item fetches and story messages.

A feed snapshot (``feed_polls``) lists story ids newest first; the fetcher
looks only at the first ten of each list and fetches items it has not sent
yet.  These operators rebuild that flow and its monitoring reports with
joins and partial aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.messages import first_by_key

HEAD = 10


def poll_heads(polls: DataFrame, n: int = HEAD) -> DataFrame:
    """The first ``n`` story ids of every snapshot, before de-duplication;
    ``pos`` is 1-based."""
    return (polls.where(F.col("story_ids").isNotNull())
                 .select("poll_id", "polled_at",
                         F.posexplode(F.slice("story_ids", 1, n)).alias("pos", "story_id"))
                 .select("poll_id", "polled_at", (F.col("pos") + 1).cast("int").alias("pos"), "story_id"))


def qualifying_fetches(polls: DataFrame, fetches: DataFrame, n: int = HEAD) -> DataFrame:
    """Fetches that returned an item for a story listed in the first ``n``
    places of the poll that led to them."""
    heads = polls.where(F.col("story_ids").isNotNull()).select(
        "poll_id", F.slice("story_ids", 1, n).alias("head"))
    ok = fetches.where(F.col("item").isNotNull())
    return (ok.join(heads, "poll_id", "inner")
              .where(F.array_contains("head", F.col("story_id")))
              .drop("head"))


STORY_MESSAGE_COLUMNS = ["id", "title", "url", "score", "timestamp", "text"]


def to_story_messages(fetches: DataFrame) -> DataFrame:
    """Story message fields from fetched items: ``timestamp`` is the item's
    creation time and ``text`` a copy of the title."""
    item = F.col("item")
    return fetches.select(
        F.col("story_id").alias("id"), item.title.alias("title"), item.url.alias("url"),
        item.score.alias("score"), item.time.alias("timestamp"), item.title.alias("text"), "fetch_id")


def ingest_stories(polls: DataFrame, fetches: DataFrame, n: int = HEAD) -> DataFrame:
    """One message per story from its earliest qualifying fetch, by
    ``(fetched_at, fetch_id)``.  Failed fetches emit nothing and do not block
    a later fetch of the same story."""
    first = first_by_key(qualifying_fetches(polls, fetches, n), "story_id", ["fetched_at", "fetch_id"],
                         ["fetch_id", "item"])
    return to_story_messages(first)


def story_first_seen(polls: DataFrame, n: int = HEAD) -> DataFrame:
    """Per listed story: first listing poll and position, number of polls and
    whether it ever reached the first ``n`` places."""
    listed = (polls.where(F.col("story_ids").isNotNull())
                   .select("poll_id", "polled_at", F.posexplode("story_ids").alias("pos", "story_id"))
                   .where(F.col("story_id").isNotNull()))
    per_poll = (listed.groupBy("story_id", "poll_id")
                      .agg(F.min("polled_at").alias("polled_at"), (F.min("pos") + 1).alias("pos")))
    return (per_poll.groupBy("story_id")
                    .agg(F.min(F.struct("polled_at", "poll_id", "pos")).alias("first"),
                         F.count(F.lit(1)).alias("polls"),
                         F.min("pos").alias("best_pos"))
                    .select("story_id", F.col("first.poll_id").alias("first_poll_id"),
                            F.col("first.polled_at").alias("first_polled_at"),
                            F.col("first.pos").cast("int").alias("first_pos"), "polls",
                            (F.col("best_pos") <= n).alias("in_head")))


def latest_story_state(fetches: DataFrame) -> DataFrame:
    """Per story with a successful fetch: the item of its latest successful
    fetch and the number of attempts."""
    ok = F.col("item").isNotNull()
    agg = fetches.groupBy("story_id").agg(
        F.max(F.when(ok, F.struct("fetched_at", "fetch_id", "item"))).alias("last"),
        F.count(F.lit(1)).alias("fetches"))
    it = F.col("last.item")
    return (agg.where(F.col("last").isNotNull())
               .select("story_id", it.title.alias("title"), it.url.alias("url"), it.score.alias("score"),
                       it["by"].alias("by"), it.type.alias("type"), it.dead.alias("dead"),
                       F.col("last.fetched_at").alias("last_fetched_at"), "fetches"))


def fetch_retry_outcomes(fetches: DataFrame) -> DataFrame:
    """Per story: attempts, failures, successes, first attempt and first success."""
    failed = F.col("item").isNull()
    return (fetches.groupBy("story_id")
                   .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failures"),
                        F.min("fetched_at").alias("first_attempt_at"),
                        F.min(F.when(~failed, F.col("fetched_at"))).alias("first_success_at"))
                   .select("story_id", "attempts", "failures",
                           (F.col("attempts") - F.col("failures")).alias("successes"),
                           "first_attempt_at", "first_success_at"))


def score_quantiles(fetches: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per item type: number of scores and approximate quantiles, each an
    actual score within ``1/accuracy`` of the requested rank."""
    scored = fetches.where(F.col("item").isNotNull() & F.col("item.score").isNotNull()) \
                    .select(F.col("item.type").alias("type"), F.col("item.score").alias("score"))
    q = scored.groupBy("type").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("score", list(quantiles), accuracy).alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("type", "n", *[F.col("q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


def delivery_audit(polls: DataFrame, fetches: DataFrame, messages: DataFrame, n: int = HEAD) -> DataFrame:
    """Where every story got to on its way from the feed to the topic.

    ``messages`` are decoded story messages.  Each step is counted per story on its own, and
    the counts are added up, so a story missing from any step keeps its row.  ``state``
    names the last step that it reached."""
    listed = poll_heads(polls, n).groupBy("story_id", "poll_id").agg(F.min("polled_at").alias("first_listed_at"))
    one, steps = F.lit(1).alias, ["polls", "fetches", "failures", "messages"]
    found = [
        listed.select("story_id", one("polls"), "first_listed_at"),
        qualifying_fetches(polls, fetches, n).select("story_id", one("fetches")),
        fetches.select("story_id", F.col("item").isNull().cast("int").alias("failures")),
        messages.select(F.col("id").alias("story_id"), one("messages"), F.col("msg_ts").alias("first_message_at")),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).where(F.col("story_id").isNotNull())
    counts = events.groupBy("story_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in steps],
        F.min("first_listed_at").alias("first_listed_at"), F.min("first_message_at").alias("first_message_at"))
    state = (F.when(F.col("messages") > 0, "published").when(F.col("fetches") > 0, "not published")
             .when(F.col("polls") > 0, "not fetched").otherwise("not listed"))
    return counts.withColumn("state", state)


def restore_times(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """``lines`` (with ``title`` and ``url``) with the creation ``time`` of the fetched items of
    exactly that title and url, missing ones read as ``''``, and a ``status``: ``restored``,
    ``ambiguous`` if their times differ, or ``unmatched``.  A line without title and url matches nothing."""
    text = lambda name: F.coalesce(F.col("item")[name], F.lit("")).alias(name)
    known = (fetches.where("item.time is not null").select(text("title"), text("url"), F.col("item.time").alias("at"))
             .where("title <> '' or url <> ''").groupBy("title", "url").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    status = F.when(F.col("first").isNull(), "unmatched").when(F.col("first") < F.col("last"), "ambiguous").otherwise("restored")
    return (lines.join(known, ["title", "url"], "left").withColumn("status", status)
            .select(*lines.columns, F.when(F.col("status") == "restored", F.col("first").cast("string")).otherwise("").alias("time"), "status"))
