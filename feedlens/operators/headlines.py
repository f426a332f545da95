"""Headline enrichment and the dashboard's reports.

A headline row carries ``title, url, time`` and, once enriched,
``clean_title`` and ``sentiment``.  Every report here aggregates with
partial (map-side) aggregation first, so a label or keyword that holds a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.numeric import percent
from feedlens.functions.text import (
    KEYWORD_STOP_WORDS,
    NEGATIVE_CUES,
    POSITIVE_CUES,
    clean_title,
    epoch_seconds_day,
    is_keyword,
    rule_sentiment,
    split_words,
)

SENTIMENTS = ("positive", "negative", "neutral")


def enrich_news(raw: DataFrame, whole_words: bool = False,
                positive: Iterable[str] = POSITIVE_CUES, negative: Iterable[str] = NEGATIVE_CUES) -> DataFrame:
    """Add ``clean_title`` and the rule-based ``sentiment``, row for row."""
    return (raw.withColumn("clean_title", clean_title("title"))
               .withColumn("sentiment", rule_sentiment("clean_title", positive, negative, whole_words)))


def sentiment_counts(news: DataFrame) -> DataFrame:
    """Lines per label, largest first; labels that never occur get no row."""
    return (news.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
                .orderBy(F.desc("count"), F.asc("sentiment")))


def sentiment_kpis(news: DataFrame) -> DataFrame:
    """One row: total, per-label counts and whole-number positive and
    negative shares (0 when there are no lines)."""
    counts = news.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
    )
    return counts.select(
        "total", "positive", "negative", "neutral",
        percent("positive", "total").alias("positive_pct"),
        percent("negative", "total").alias("negative_pct"),
    )


def keyword_occurrences(news: DataFrame, text_col: str = "clean_title", order_col: str | None = "line_no",
                        stop_words: Iterable[str] = KEYWORD_STOP_WORDS, min_len: int = 5) -> DataFrame:
    """One row per keyword occurrence: ``keyword``, ``pos`` (word position)
    and the ordering column when given."""
    keep = [order_col] if order_col else []
    words = news.select(*keep, F.posexplode_outer(split_words(text_col)).alias("pos", "keyword"))
    return words.where(F.col("keyword").isNotNull() & is_keyword("keyword", stop_words, min_len))


def keyword_counts(news: DataFrame, text_col: str = "clean_title", order_col: str | None = "line_no",
                   stop_words: Iterable[str] = KEYWORD_STOP_WORDS, min_len: int = 5,
                   by: Iterable[str] = ()) -> DataFrame:
    """Occurrences of every keyword, and its first appearance ``first``
    (a struct of the ordering column and word position) when ordered."""
    by = list(by)
    # explode_outer: a plain explode makes Catalyst re-run the word split in
    # an inferred non-empty filter below this projection.
    occ = (news.select(*by, *([order_col] if order_col else []),
                       F.posexplode_outer(split_words(text_col)).alias("pos", "keyword"))
               .where(F.col("keyword").isNotNull() & is_keyword("keyword", stop_words, min_len)))
    aggs = [F.count(F.lit(1)).alias("count")]
    if order_col:
        aggs.append(F.min(F.struct(F.col(order_col).alias("line"), F.col("pos"))).alias("first"))
    return occ.groupBy(*by, "keyword").agg(*aggs)


def _tie_break(order_col: str | None):
    return [F.asc("first")] if order_col else [F.asc("keyword")]


def top_keywords(news: DataFrame, k: int = 10, text_col: str = "clean_title",
                 order_col: str | None = "line_no", **kw) -> DataFrame:
    """The ``k`` commonest keywords with ``rank`` 1..k; ties go to the first
    appearance when ``order_col`` is given, else to the word itself."""
    counts = keyword_counts(news, text_col, order_col, **kw)
    order = [F.desc("count"), *_tie_break(order_col)]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "keyword", "count",
    )


def top_keywords_per(news: DataFrame, by: str, k: int, text_col: str = "clean_title",
                     order_col: str | None = "line_no", **kw) -> DataFrame:
    """The ``k`` commonest keywords of every ``by`` group.  The rank filter
    lets Spark keep only the top rows of each group before the shuffle."""
    counts = keyword_counts(news, text_col, order_col, by=[by], **kw)
    w = Window.partitionBy(by).orderBy(F.desc("count"), *_tie_break(order_col))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select(by, "rank", "keyword", "count"))


def search_titles(news: DataFrame, pattern: str | None, literal: bool = False, col: str = "title") -> DataFrame:
    """Keep rows whose raw title contains a match of ``pattern``, ignoring
    case (Unicode-aware).  An empty pattern keeps everything; a null title
    never matches.  Patterns use Java regular expression syntax."""
    if not pattern:
        return news
    if literal:
        return news.where(F.lower(F.col(col)).contains(pattern.lower()))
    return news.where(F.col(col).rlike("(?iu)" + pattern))


def filter_sentiment(news: DataFrame, label: str = "All") -> DataFrame:
    """Keep one sentiment label; ``All`` keeps everything."""
    if label == "All":
        return news
    return news.where(F.col("sentiment") == label)


def article_feed(news: DataFrame, pattern: str | None = None, label: str = "All", literal: bool = False) -> DataFrame:
    """Both optional feed filters combined with AND, all columns kept."""
    return filter_sentiment(search_titles(news, pattern, literal), label)


def preview(df: DataFrame, n: int = 10, order_by: Iterable[str] = ("line_no",)) -> DataFrame:
    """The first ``n`` rows in the given order."""
    order = list(order_by)
    return df.orderBy(*order).limit(n)


def with_day(news: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``day``, the UTC date of the epoch-seconds text in ``time_col``."""
    return news.withColumn("day", epoch_seconds_day(time_col))


def sentiment_by_day(news: DataFrame, time_col: str = "time") -> DataFrame:
    """Lines per (UTC day, sentiment); a null day is a group of its own."""
    return (with_day(news, time_col).groupBy("day", "sentiment")
            .agg(F.count(F.lit(1)).alias("count")))


def keyword_trend_by_day(news: DataFrame, k: int = 5, time_col: str = "time") -> DataFrame:
    """The ``k`` commonest keywords of each dated day."""
    dated = with_day(news, time_col).where(F.col("day").isNotNull())
    return top_keywords_per(dated, "day", k)


# Host of a link: the authority after the scheme, without user info or port.
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def link_host(url_col: str = "url"):
    """Lower-cased host of a link; null when the link is null or has none."""
    host = F.lower(F.regexp_extract(F.col(url_col), _HOST, 1))
    return F.when(host != "", host)


def domain_counts(news: DataFrame) -> DataFrame:
    """Lines and sentiment mix per link host (null host a group of its own)."""
    return (news.groupBy(link_host().alias("host"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("sentiment") == "positive").alias("positive"),
                     F.count_if(F.col("sentiment") == "negative").alias("negative"),
                     F.count_if(F.col("sentiment") == "neutral").alias("neutral")))
