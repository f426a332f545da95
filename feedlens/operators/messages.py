"""Landed topic messages: de-duplication and decoding.

A message is identified by ``(msg_partition, msg_offset)``; rows sharing that
pair are copies landed twice.  Removing copies hash-partitions the raw text
by its position, which spreads evenly whatever the payload, and parsing runs
once per message afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.codec import (
    is_json_object,
    json_integer,
    json_string,
    json_string_or_number,
    parse_json,
)

POSITION = ["msg_partition", "msg_offset"]
TASK_MESSAGES = 25_000   # messages that one task decodes and counts


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(msg_partition, msg_offset)``.

    Rows sharing a position are whole copies, so any one of them stands for
    the message.  Grouping by the position alone leaves the messages
    hash-partitioned by it, so later per-message work (word offsets, the
    per-post grouping of entity candidates, first-version picks keyed by
    position) reuses this shuffle instead of starting another.

    The number of partitions follows the number of messages, so that what a task
    holds in memory doesn't grow with the table."""
    if not messages.isStreaming:
        usual = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        messages = messages.repartition(max(usual, -(-messages.count() // TASK_MESSAGES)), *POSITION)
    return (messages.groupBy(*POSITION)
                    .agg(F.first("msg_ts").alias("msg_ts"), F.first("value").alias("value")))


def with_parsed(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_json`` (the parsed VARIANT) and ``parsed`` (one complete JSON
    object).  Of a key that an object repeats, the last value counts; the session's
    JSON parser is set to allow that."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = parse_json(value_col)
    return (messages.withColumn("_json", parsed)
                    .withColumn("parsed", is_json_object(value_col, F.col("_json"))))


def _decoded(messages: DataFrame, fields: list, dedupe: bool = True) -> DataFrame:
    """Parse every distinct message once and add the typed ``fields``.

    The fields are produced by a generator over a one-element array, which
    Catalyst cannot push filters through, so a later filter on a field never
    re-parses the message text.  ``dedupe=False`` leaves removing landed
    copies to the caller (streams do it with checkpointed state)."""
    p = with_parsed(distinct_messages(messages) if dedupe else messages)
    typed = F.inline(F.array(F.struct(*fields)))
    return p.select("msg_partition", "msg_offset", "msg_ts", typed)


def decode_posts(messages: DataFrame, keep_rejected: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed posts from landed post messages.

    Keeps messages that are one JSON object with a non-null string ``text``
    (empty text included).  ``id`` is a JSON string as is or a JSON number
    as its decimal text; ``score`` is a JSON integer within 32 bits; other
    fields are JSON strings.  A field of another type becomes null and the
    rest of the message is kept.
    """
    j = F.col("_json")
    out = _decoded(messages, [
        F.col("parsed"),
        json_string_or_number("value", j, "id").alias("id"),
        json_string(j, "subreddit").alias("subreddit"),
        json_string(j, "title").alias("title"),
        json_string(j, "selftext").alias("selftext"),
        json_integer(j, "score", "int").alias("score"),
        json_string(j, "text").alias("text"),
        json_string(j, "ingested_at").alias("ingested_at"),
    ], dedupe)
    if keep_rejected:
        return out.withColumn("readable", F.col("parsed") & F.col("text").isNotNull()).drop("parsed")
    return out.where(F.col("parsed") & F.col("text").isNotNull()).drop("parsed")


POST_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "id", "subreddit", "title", "selftext",
                "score", "text", "ingested_at"]


def decode_story_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed story messages with a ``parsed`` flag.

    Every distinct message gives a row; ``parsed`` is false, and every field
    null, when the value is not one complete JSON object.  ``id``, ``score``
    (32-bit) and ``timestamp`` are JSON integers, the rest JSON strings.
    """
    j = F.when(F.col("parsed"), F.col("_json"))
    return _decoded(messages, [
        F.col("parsed"),
        json_integer(j, "id", "bigint").alias("id"),
        json_string(j, "title").alias("title"),
        json_string(j, "url").alias("url"),
        json_integer(j, "score", "int").alias("score"),
        json_integer(j, "timestamp", "bigint").alias("timestamp"),
        json_string(j, "text").alias("text"),
    ], dedupe)


def first_by_key(df: DataFrame, key: str | list[str], order_by: list[str], columns: list[str] | None = None) -> DataFrame:
    """The first row of every non-null key by ``order_by``.

    ``min_by`` is aggregated partially on the map side, so a key repeated in
    a large share of the rows is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = columns or [c for c in df.columns if c not in keys]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    picked = (df.where(cond).groupBy(*keys)
                .agg(F.min_by(F.struct(*cols), F.struct(*order_by)).alias("_first")))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])
