"""Term jobs over the post corpus: cleaned text, tokens, counts, the
vocabulary, hashed features, IDF, TF-IDF and per-subreddit top terms.

The corpus is every decoded post message (resent and edited copies count
as documents of their own), keyed by ``(msg_partition, msg_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import sketches
from feedlens.operators import terms as ops
from feedlens.plans.posts import decoded_posts
from feedlens.sources.tables import read_table


def tokenized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = read_table(spark, data_dir, "stop_words")
    return ops.tokenize(decoded_posts(spark, data_dir), stop)


def corpus_size(posts: DataFrame):
    """Number of documents, as a scalar subquery column."""
    return posts.select(F.count(F.lit(1))).scalar()


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded post's text normalised for term work."""
    return ops.with_clean_text(decoded_posts(spark, data_dir)).select("msg_partition", "msg_offset", "id", "cleaned_text")


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of every post in order, stop words removed."""
    return tokenized_posts(spark, data_dir).select("msg_partition", "msg_offset", "id", "tokens")


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every term in every post."""
    return ops.term_counts(tokenized_posts(spark, data_dir))


def post_vocabulary(spark: SparkSession, data_dir: str, size: int = 10000) -> DataFrame:
    """The ``size`` commonest terms with occurrences, documents and index."""
    return ops.vocabulary(ops.term_counts(tokenized_posts(spark, data_dir)), size)


def hashed_term_counts(spark: SparkSession, data_dir: str, num_buckets: int = 10000) -> DataFrame:
    """Token counts per post and hash bucket."""
    return ops.hashed_counts(tokenized_posts(spark, data_dir), num_buckets)


def post_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every term."""
    posts = tokenized_posts(spark, data_dir)
    return ops.inverse_document_frequency(ops.term_counts(posts), corpus_size(posts))


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF weight of every term in every post."""
    posts = tokenized_posts(spark, data_dir)
    counts = ops.term_counts(posts)
    idf = ops.inverse_document_frequency(counts, corpus_size(posts))
    return ops.tfidf(counts, idf)


def hashed_post_tfidf(spark: SparkSession, data_dir: str, num_buckets: int = 10000) -> DataFrame:
    """TF-IDF over hash buckets."""
    posts = tokenized_posts(spark, data_dir)
    counts = ops.hashed_counts(posts, num_buckets)
    idf = ops.inverse_document_frequency(counts, corpus_size(posts), term_col="bucket")
    return ops.tfidf(counts, idf, term_col="bucket")


def subreddit_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest terms of every subreddit."""
    return ops.top_terms_per(tokenized_posts(spark, data_dir), "subreddit", k)


def approx_term_doc_freq(spark: SparkSession, data_dir: str, eps: float = 0.001, delta: float = 0.01) -> DataFrame:
    """Document frequency of every term from a count-min sketch: never
    below the exact value, and above it by at most ``eps * N`` with
    probability ``1 - delta`` per term."""
    posts = tokenized_posts(spark, data_dir)
    pairs = posts.select(F.explode_outer(F.array_distinct("tokens")).alias("term")).where(F.col("term").isNotNull())
    return sketches.count_min_estimates(pairs, "term", eps=eps, delta=delta,
                                        scale=corpus_size(posts)).withColumnRenamed("estimate", "approx_doc_freq")
