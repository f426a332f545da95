"""Headline jobs: enrichment, the summary endpoint, dashboard figures,
keyword rankings, the article feed and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.operators import headlines as ops
from feedlens.session import work_folder
from feedlens.sources.news_csv import append_raw_news, fill_blanks, read_processed_news, read_raw_news, write_processed_news
from feedlens.sources.records import read_records, write_records
from feedlens.sources.tables import read_table

PROCESSED_COLUMNS = [f.name for f in schemas.PROCESSED_NEWS.fields]
RAW_COLUMNS = [f.name for f in schemas.RAW_NEWS.fields]


def processed_headlines(spark: SparkSession, data_dir: str, whole_words: bool = False) -> DataFrame:
    raw = read_table(spark, data_dir, "headlines").select("line_no", "title", "url", "time")
    return ops.enrich_news(raw, whole_words=whole_words).select(*PROCESSED_COLUMNS)


def process_archive(spark: SparkSession, archive_path: str, processed_path: str, replace: bool = True,
                    multi_line: bool = False) -> None:
    """The headline job: read the headerless CSV archive, clean and label every
    line, and write processed headlines as CSV with a header, replacing earlier
    output unless told not to.  ``multi_line`` allows line breaks in quoted fields."""
    columns = [c for c in PROCESSED_COLUMNS if c != "line_no"]
    write_processed_news(ops.enrich_news(read_raw_news(spark, archive_path, multi_line)).select(*columns), processed_path, replace)


def enrich_headlines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every archive line with its cleaned title and sentiment label.

    The lines go through the CSV ``archive`` and ``processed`` files of the new
    ``folder``.  These have no line numbers; as equal lines get equal labels, each
    line finds its own by its text."""
    folder = folder or work_folder(spark, "headline-job")
    lines = read_table(spark, data_dir, "headlines").select("line_no", *RAW_COLUMNS)
    append_raw_news(lines, f"{folder}/archive")
    process_archive(spark, f"{folder}/archive", f"{folder}/processed", multi_line=True)
    schema = StructType([f for f in schemas.PROCESSED_NEWS.fields if f.name != "line_no"])
    processed = read_processed_news(spark, f"{folder}/processed", schema=schema).distinct()
    same = [lines[c].eqNullSafe(processed[c]) for c in RAW_COLUMNS]
    return lines.join(processed, same, "left").select("line_no", *[lines[c] for c in RAW_COLUMNS], "clean_title", "sentiment")


def headline_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per sentiment label, largest first."""
    return ops.sentiment_counts(processed_headlines(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, per-label counts and positive and negative shares."""
    return ops.sentiment_kpis(processed_headlines(spark, data_dir))


def headline_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest keywords, ties to the first appearance."""
    return ops.top_keywords(processed_headlines(spark, data_dir), k=10)


def headline_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyword with its occurrences and the line it first appears on."""
    counts = ops.keyword_counts(processed_headlines(spark, data_dir))
    return counts.select("keyword", "count", F.col("first.line").alias("first_line_no"))


def headline_article_feed(spark: SparkSession, data_dir: str, pattern: str = "show hn", label: str = "All") -> DataFrame:
    """Lines whose raw title matches ``pattern`` (case ignored) and whose
    label is ``label`` (``All`` for any)."""
    return ops.article_feed(processed_headlines(spark, data_dir), pattern, label)


def headline_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` processed lines in archive order."""
    return ops.preview(processed_headlines(spark, data_dir), n, ["line_no"])


def headline_sentiment_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment with cues matched only as whole words."""
    return processed_headlines(spark, data_dir, whole_words=True).select("line_no", "clean_title", "sentiment")


def headline_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC day of their time field and sentiment label."""
    return ops.sentiment_by_day(processed_headlines(spark, data_dir))


def keyword_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five commonest keywords of each day."""
    return ops.keyword_trend_by_day(processed_headlines(spark, data_dir), k=5)


def headline_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed headlines as headered CSV and read them back."""
    path = work_folder(spark, "processed-news") + "/csv"
    write_processed_news(processed_headlines(spark, data_dir), path)
    return read_processed_news(spark, path)


def serve_headline_records(spark: SparkSession, data_dir: str, records_path: str | None = None) -> DataFrame:
    """Processed headlines as the API serves them: read from the processed
    CSV, every missing value shown as ``""``, and written as JSON lines to the new
    folder ``records_path``."""
    path = work_folder(spark, "processed-news") + "/csv"
    write_processed_news(processed_headlines(spark, data_dir), path)
    served = fill_blanks(read_processed_news(spark, path), PROCESSED_COLUMNS[1:])
    records_path = records_path or work_folder(spark, "headline-records")
    write_records(served, records_path)
    return read_records(spark, records_path, served.schema)


def approx_top_headline_keywords(spark: SparkSession, data_dir: str, support: float = 0.01,
                                 error: float = 0.0005) -> DataFrame:
    """Heavy-hitter keywords of all headlines with approximate counts, from
    bounded per-partition summaries."""
    from feedlens.operators.sketches import heavy_hitters

    words = ops.keyword_occurrences(processed_headlines(spark, data_dir), order_col=None)
    hits = heavy_hitters(words, "keyword", support, error)
    return hits.select("keyword", F.col("estimate").alias("approx_count"))


def headline_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines and their sentiment mix per link host."""
    return ops.domain_counts(processed_headlines(spark, data_dir))
