"""Cohort jobs: the count gate over 30-second post batches, and a fresh
topic model per closed cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.numeric import dominant_topic
from feedlens.operators import cohort_topics
from feedlens.operators import cohorts as ops
from feedlens.operators import posts as post_ops
from feedlens.operators import terms as term_ops
from feedlens.operators import topics as topic_ops
from feedlens.operators.messages import POSITION, first_by_key
from feedlens.operators.posts import batch_id
from feedlens.plans.posts import decoded_posts
from feedlens.session import stored
from feedlens.sources.tables import read_table

MIN_POSTS = 50


def batch_counts(posts: DataFrame, seconds: int = 30) -> DataFrame:
    return posts.groupBy(batch_id("msg_ts", seconds).alias("batch_id")).agg(F.count(F.lit(1)).alias("posts"))


def post_cohorts(spark: SparkSession, data_dir: str, min_posts: int = MIN_POSTS) -> DataFrame:
    """Every 30-second batch of decoded posts with its cohort: the batch id
    that closed it (null while still pending) and the cohort's total."""
    return ops.cohorts(batch_counts(decoded_posts(spark, data_dir)), min_posts)


def closed_cohorts(spark: SparkSession, data_dir: str, min_posts: int = MIN_POSTS) -> tuple[DataFrame, DataFrame]:
    """The batches of every closed cohort, and its accepted posts with their tokens; both are stored."""
    posts = decoded_posts(spark, data_dir)
    gate = stored(ops.cohorts(batch_counts(posts), min_posts).where(F.col("cohort_id").isNotNull()), "cohorts")
    accepted = post_ops.accepted(posts).withColumn("batch_id", batch_id("msg_ts"))
    tokenized = term_ops.tokenize(accepted, read_table(spark, data_dir, "stop_words"))
    return gate, stored(tokenized.join(gate.select("batch_id", "cohort_id"), "batch_id").select(
        "cohort_id", *POSITION, "msg_ts", "id", "subreddit", "tokens"), "cohort-posts")


def topic_fits_per_cohort(spark: SparkSession, data_dir: str, min_posts: int = MIN_POSTS) -> DataFrame:
    """A fresh eight-topic model per closed cohort of posts, and every
    accepted post id's assignment from the earliest cohort holding it.

    The cohorts' tokens are stored once, and all cohorts are fitted together."""
    _, members = closed_cohorts(spark, data_dir, min_posts)
    weights = cohort_topics.corpus_weights(members, "cohort_id", POSITION, topic_ops.VOCAB_SIZE)
    mixtures, terms = cohort_topics.fit_topics_per_corpus(
        weights, "cohort_id", POSITION, topic_ops.K, topic_ops.MAX_ITER, topic_ops.SEED, topic_ops.N_TERMS)
    words = cohort_topics.heaviest_terms(terms, "cohort_id", topic_ops.K, topic_ops.N_TERMS)

    first = first_by_key(members, "id", ["cohort_id", *post_ops.ARRIVAL], ["cohort_id", "subreddit", *POSITION])
    topic = dominant_topic(F.array(*[f"t{t}" for t in range(topic_ops.K)]))
    assigned = first.join(mixtures.select("cohort_id", *POSITION, topic.alias("topic_id")), ["cohort_id", *POSITION], "left")
    return (assigned.withColumn("topic_id", F.coalesce("topic_id", F.lit(0)))
            .join(words, ["cohort_id", "topic_id"], "left")
            .select(F.col("id").alias("post_id"), "cohort_id", "subreddit", "topic_id",
                    F.coalesce("topic_words", F.lit("unknown")).alias("topic_words")))


def cohort_topic_stability(spark: SparkSession, data_dir: str, seeds: tuple[int, int] = (topic_ops.SEED, topic_ops.SEED + 1000),
                           min_posts: int = MIN_POSTS) -> DataFrame:
    """How many posts of each closed cohort keep their dominant topic when the cohort is fitted
    again with another seed.

    Topic numbers mean nothing across fits, so the topics of both fits are paired one to
    one such that the most posts agree.  An id counts once per cohort, by its first
    message there, and only if that message has weighted terms."""
    gate, members = closed_cohorts(spark, data_dir, min_posts)
    weights = stored(cohort_topics.corpus_weights(members, "cohort_id", POSITION, topic_ops.VOCAB_SIZE), "cohort-weights")
    weighted = weights.where("weight > 0").select("cohort_id", *POSITION)
    assigned = first_by_key(members, ["cohort_id", "id"], post_ops.ARRIVAL, POSITION).join(weighted, ["cohort_id", *POSITION], "left_semi")
    topic = dominant_topic(F.array(*[f"t{t}" for t in range(topic_ops.K)]))
    for name, seed in zip(("first", "second"), seeds):
        mixtures, _ = cohort_topics.fit_topics_per_corpus(weights, "cohort_id", POSITION, topic_ops.K, topic_ops.MAX_ITER, seed, 0)
        assigned = assigned.join(mixtures.select("cohort_id", *POSITION, topic.alias(name)), ["cohort_id", *POSITION])
    agreed = cohort_topics.agreement(assigned, "cohort_id", "first", "second", topic_ops.K)
    return (gate.select("cohort_id").distinct().join(agreed, "cohort_id", "left").na.fill(0, ["posts", "kept"])
            .select("cohort_id", "posts", "kept", F.try_divide("kept", "posts").alias("kept_share")))
