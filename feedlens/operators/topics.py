"""Topic models over post terms: TF-IDF features, LDA fits, topic
descriptions, per-post mixtures and dominant topics.

Features are built with MLlib stages on the JVM (vocabulary or hashing,
then term weights).  The feature table is checkpointed to the shared checkpoint
folder before the iterative fit, so every LDA iteration reads stored
vectors instead of re-running decoding and tokenisation, and a lost
executor does not send the fit back to the raw messages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.numeric import dominant_topic, join_terms
from feedlens.operators import topic_model
from feedlens.operators.topic_model import TopicModel
from feedlens.session import ensure_checkpoint_dir

K = 8
MAX_ITER = 10
N_TERMS = 6
SEED = 7
VOCAB_SIZE = 10000
NUM_BUCKETS = 10000


def term_weights(vocab: Sequence[str], docs: Sequence[int], documents: int, tokens_col: str = "tokens",
                 min_doc_freq: int = 2) -> PipelineModel:
    """Adds ``_tf``, the counts of the vocabulary's terms, and ``features``: TF-IDF
    (``ln((N+1)/(df+1))``, 0 below ``min_doc_freq`` documents) for terms that occur in
    ``docs`` of ``documents``."""
    cv = CountVectorizerModel.from_vocabulary(list(vocab), inputCol=tokens_col, outputCol="_tf")
    idf = [math.log((documents + 1) / (n + 1)) if n >= min_doc_freq else 0.0 for n in docs]
    return PipelineModel(stages=[cv, ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="features")])


def hashed_features(tokenized: DataFrame, num_buckets: int = NUM_BUCKETS, tokens_col: str = "tokens",
                    min_doc_freq: int = 2) -> DataFrame:
    """Add ``features``: TF-IDF over MurmurHash3 buckets of the terms."""
    tf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_buckets).transform(tokenized)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=min_doc_freq).fit(tf)
    return idf.transform(tf).drop("_tf")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_lda(features: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> TopicModel:
    """Fit LDA on the ``features`` column (TF-IDF weights, not counts) of a table that is
    not empty; every iteration uses all documents."""
    return topic_model.fit(features, features.select("features").first()[0].size, k, max_iter, seed)


def describe(model: TopicModel, n_terms: int = N_TERMS) -> DataFrame:
    """``topic_id, term_rank, term_index, term_weight``: the heaviest terms
    of every topic."""
    heaviest = (-model.topics).argsort(1, kind="stable")[:, :n_terms]
    rows = [(topic, rank + 1, int(term), float(model.topics[topic, term]))
            for topic, terms in enumerate(heaviest) for rank, term in enumerate(terms)]
    return SparkSession.active().createDataFrame(rows, "topic_id int, term_rank int, term_index int, term_weight double")


def topic_words(described: DataFrame, term_col: str = "term") -> DataFrame:
    """``topic_id, topic_words``: a topic's terms joined by commas in rank order."""
    return described.groupBy("topic_id").agg(
        join_terms(F.transform(F.array_sort(F.collect_list(F.struct("term_rank", term_col))),
                               lambda s: s[term_col])).alias("topic_words"))


def mixtures(model: TopicModel | None, features: DataFrame) -> DataFrame:
    """Add ``mixture`` (array of topic weights) and ``dominant_topic``.  Without a
    model, all weights are 0."""
    if model is None:
        zeros = F.array_repeat(F.lit(0.0), K)
        return features.withColumn("mixture", zeros).withColumn("dominant_topic", F.lit(0))
    return features.withColumn("mixture", model.mixture("features")).withColumn("dominant_topic", dominant_topic("mixture"))


def label_topics(assignments: DataFrame, words: DataFrame, topic_col: str = "topic_id") -> DataFrame:
    """Attach each topic's words; ``unknown`` when the topic has none.  The
    words table has one row per topic, so it is broadcast."""
    return (assignments.join(F.broadcast(words.withColumnRenamed("topic_id", topic_col)), topic_col, "left")
                       .withColumn("topic_words", F.coalesce("topic_words", F.lit("unknown"))))
