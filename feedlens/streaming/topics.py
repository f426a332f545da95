"""Scoring the post topic with a saved model: topics are fitted once, and later posts
get theirs as they arrive, so that a topic number keeps its meaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import terms as term_ops
from feedlens.operators.messages import POSITION, decode_posts
from feedlens.plans.posts import decoded_posts
from feedlens.plans.topics import fit_topics, with_tokens, weigh_terms
from feedlens.session import work_folder
from feedlens.sources.news_csv import path_exists
from feedlens.sources.results import write_batch_partition
from feedlens.sources.tables import read_table
from feedlens.sources.topic_models import has_topics, load_topics, save_topics
from feedlens.streaming.runner import run_batches, run_until_done
from feedlens.streaming.sources import drop_landed_copies, table_stream

SCORES = "msg_partition int, msg_offset bigint, id string, known_terms bigint, topic_id int, topic_words string"
FITTED_UNTIL = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def score_stream(messages: DataFrame, stop_words: DataFrame, model_path: str, folder: str, available_now: bool = True,
                 trigger: str | None = None, within: str | None = None):
    """Topics of the posts in ``messages`` by the model saved at ``model_path``, written to
    ``folder/scores``, one partition per micro-batch.  The stream resumes from its
    checkpoint, and a batch that runs again replaces its own scores."""
    model = load_topics(messages.sparkSession, model_path)
    words = term_ops.stop_word_list(stop_words)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokenized = term_ops.tokenize(decode_posts(batch, dedupe=False), words)
        scored = model.score(tokenized.select(*POSITION, "id", "tokens")).drop("tokens")
        write_batch_partition(scored, f"{folder}/scores", batch_id)

    return run_batches(drop_landed_copies(messages, within), handle, f"{folder}/checkpoint", trigger, available_now)


def score_posts_with_saved_topics(spark: SparkSession, data_dir: str, until: dt.datetime = FITTED_UNTIL,
                                  folder: str | None = None) -> DataFrame:
    """Fit topics on the posts that arrived before ``until``, save them, and score every
    later post as a stream.  A model already saved in ``folder`` is used as it is."""
    folder = folder or work_folder(spark, "saved-topics")
    if not has_topics(spark, f"{folder}/topics"):
        early = decoded_posts(spark, data_dir).where(F.col("msg_ts") < F.lit(until))
        fit = fit_topics(weigh_terms(with_tokens(spark, data_dir, early)))
        save_topics(f"{folder}/topics", fit.corpus.weights, fit.model, fit.words)
    later = table_stream(spark, data_dir, "post_messages").where(F.col("msg_ts") >= F.lit(until))
    run_until_done(score_stream(later, read_table(spark, data_dir, "stop_words"), f"{folder}/topics", folder))
    scores = f"{folder}/scores"
    if not path_exists(spark, scores):
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(scores).drop("batch_id")
