"""Fitted topic models on disk: vocabulary, term weights, topics and their words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.topic_model import TopicModel
from feedlens.operators.topics import label_topics, mixtures
from feedlens.sources.news_csv import path_exists

WORDS = "topic_id int, topic_words string"
TOPICS = "topic_id int, term_weights array<double>"


@dataclass
class SavedTopics:
    """A model as loaded: it scores texts that it was not fitted on."""

    weights: PipelineModel | None   # term counts and weights; none if the model has no topics
    topics: TopicModel | None
    words: DataFrame                # topic_id, topic_words

    def score(self, tokenized: DataFrame) -> DataFrame:
        """``tokenized`` with ``known_terms`` (tokens that the model gives a weight, repeats
        counted), ``topic_id`` (0 if there are none) and ``topic_words``.

        Every row is scored on its own, so equal tokens get equal topics, in a batch
        as well as in a stream."""
        if self.weights is None:
            return tokenized.select("*", F.lit(0).cast("bigint").alias("known_terms"), F.lit(0).alias("topic_id"),
                                    F.lit("unknown").alias("topic_words"))
        weighted = self.weights.transform(tokenized)
        counts, features = (F.unwrap_udt(c)["values"] for c in ("_tf", "features"))
        known = F.aggregate(F.zip_with(counts, features, lambda n, w: F.when(w > 0, n).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
        scored = mixtures(self.topics, weighted.withColumn("known_terms", known.cast("bigint")))
        topic = F.when(F.col("known_terms") > 0, F.col("dominant_topic")).otherwise(0)
        return label_topics(scored.withColumn("topic_id", topic), self.words).select(
            *tokenized.columns, "known_terms", "topic_id", "topic_words")


def save_topics(path: str, weights: PipelineModel | None, topics: TopicModel | None, words: DataFrame) -> None:
    """Write a model to the new folder ``path``.  The words come last and mark it as whole."""
    if topics:
        weights.write().overwrite().save(f"{path}/weights")
        rows = [(t, row) for t, row in enumerate(topics.topics.tolist())]
        words.sparkSession.createDataFrame(rows, TOPICS).coalesce(1).write.parquet(f"{path}/topics")
    words.coalesce(1).write.parquet(f"{path}/words")


def has_topics(spark: SparkSession, path: str) -> bool:
    """Whether a whole model is saved at ``path``."""
    return path_exists(spark, f"{path}/words/_SUCCESS")


def load_topics(spark: SparkSession, path: str) -> SavedTopics:
    words = spark.read.schema(WORDS).parquet(f"{path}/words")
    if not path_exists(spark, f"{path}/topics"):
        return SavedTopics(None, None, words)
    rows = spark.read.schema(TOPICS).parquet(f"{path}/topics").orderBy("topic_id").collect()
    return SavedTopics(PipelineModel.load(f"{path}/weights"), TopicModel(np.array([r.term_weights for r in rows])), words)
