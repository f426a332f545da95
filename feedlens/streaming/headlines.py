"""Streaming headline jobs: enrichment as lines arrive, and running label
and keyword counts kept in checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens import schemas
from feedlens.operators import headlines as ops
from feedlens.session import work_folder
from feedlens.streaming.runner import run_batches, run_until_done, start
from feedlens.streaming.snapshots import read_latest, write_snapshot
from feedlens.streaming.sources import table_stream

PROCESSED = [f.name for f in schemas.PROCESSED_NEWS.fields]


def enrich_stream(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                  trigger: str | None = None) -> StreamingQuery:
    """Append processed headlines to a Parquet folder, exactly once per line."""
    enriched = ops.enrich_news(lines.select("line_no", "title", "url", "time")).select(*PROCESSED)
    writer = enriched.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start(writer, checkpoint, trigger, available_now)


def enrich_headlines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed headlines built by the streaming job, read back."""
    folder = work_folder(spark, "enrich-headlines")
    run_until_done(enrich_stream(table_stream(spark, data_dir, "headlines"), f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.schema(schemas.PROCESSED_NEWS).parquet(f"{folder}/out")


SENTIMENT_COUNTS = "sentiment string, count bigint"
KEYWORD_COUNTS = "keyword string, count bigint"


def running_counts(counts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                   trigger: str | None = None) -> StreamingQuery:
    """Keep a streaming aggregation in checkpointed state and publish the
    full updated counts after every micro-batch as a new snapshot."""
    return run_batches(counts, lambda batch, bid: write_snapshot(batch, out_path, bid), checkpoint,
                       trigger=trigger, available_now=available_now, output_mode="complete")


def sentiment_counts_stream(lines: DataFrame) -> DataFrame:
    return ops.enrich_news(lines).groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def keyword_counts_stream(lines: DataFrame) -> DataFrame:
    words = ops.keyword_occurrences(ops.enrich_news(lines), order_col=None)
    return words.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def running_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label headline counts, kept current as headlines stream in."""
    folder = work_folder(spark, "sentiment-counts")
    lines = table_stream(spark, data_dir, "headlines")
    run_until_done(running_counts(sentiment_counts_stream(lines), f"{folder}/out", f"{folder}/checkpoint"))
    return read_latest(spark, f"{folder}/out", SENTIMENT_COUNTS)


def running_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword occurrence counts, kept current as headlines stream in."""
    folder = work_folder(spark, "keyword-counts")
    lines = table_stream(spark, data_dir, "headlines")
    run_until_done(running_counts(keyword_counts_stream(lines), f"{folder}/out", f"{folder}/checkpoint"))
    return read_latest(spark, f"{folder}/out", KEYWORD_COUNTS)
