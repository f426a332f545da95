"""Topic jobs: fit the eight-topic LDA model on post TF-IDF weights,
describe topics, give every post its mixture and dominant topic, and build
the rows of the topic result table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import messages as msg
from feedlens.operators import posts as post_ops
from feedlens.operators import terms as term_ops
from feedlens.operators import topics as ops
from feedlens.operators.topic_model import TopicModel
from feedlens.plans.posts import checked_posts, decoded_posts
from feedlens.session import work_folder
from feedlens.sources.results import TOPIC_COLUMNS, read_topics, write_topics
from feedlens.sources.tables import read_table

DOC = ["msg_partition", "msg_offset"]
TERMS = "topic_id int, term_rank int, term string, term_weight double"
WORDS = "topic_id int, topic_words string"


@dataclass
class Corpus:
    features: DataFrame              # document keys, features (stored copy)
    terms: list[str]                 # the vocabulary; empty if no term has a positive weight
    weights: PipelineModel | None    # from tokens to features


@dataclass
class TopicFit:
    corpus: Corpus
    model: TopicModel | None  # None if the corpus has no weighted terms
    terms: DataFrame         # topic_id, term_rank, term, term_weight
    words: DataFrame         # topic_id, topic_words


def weigh_terms(tokenized: DataFrame, keys=DOC, vocab_size: int = ops.VOCAB_SIZE, stored: bool = False) -> Corpus:
    """Vocabulary and TF-IDF features of a corpus.

    The tokenized corpus is written to the checkpoint folder once (unless
    ``stored`` says it already is), so the vocabulary pass and the feature
    pass do not both decode and tokenise the messages.  Only the vocabulary
    (at most ``vocab_size`` terms) reaches the driver."""
    keys = list(keys)
    if not stored:
        tokenized = ops.stored(tokenized.select(*keys, "tokens"))
    tokenized = tokenized.select(*keys, "tokens")
    vocab = term_ops.commonest_terms(term_ops.term_frequency(tokenized), vocab_size).orderBy("term_index").collect()
    documents = tokenized.count()
    if not any(2 <= r["docs"] < documents for r in vocab):
        return Corpus(tokenized.drop("tokens"), [], None)
    terms = [r["term"] for r in vocab]
    weights = ops.term_weights(terms, [r["docs"] for r in vocab], documents)
    return Corpus(ops.stored(weights.transform(tokenized).drop("_tf", "tokens")), terms, weights)


def fit_topics(corpus: Corpus, k: int = ops.K, n_terms: int = ops.N_TERMS, seed: int = ops.SEED) -> TopicFit:
    """LDA and topic descriptions for one corpus.  A corpus without weighted terms,
    such as an empty one, has no topics."""
    spark = corpus.features.sparkSession
    if corpus.weights is None:
        return TopicFit(corpus, None, spark.createDataFrame([], TERMS), spark.createDataFrame([], WORDS))
    model = ops.fit_lda(corpus.features, k=k, seed=seed)
    index = spark.createDataFrame(list(enumerate(corpus.terms)), "term_index int, term string")
    described = (ops.describe(model, n_terms).join(F.broadcast(index), "term_index")
                    .select("topic_id", "term_rank", "term", "term_weight"))
    return TopicFit(corpus, model, described, ops.topic_words(described))


def with_tokens(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    return term_ops.tokenize(posts, read_table(spark, data_dir, "stop_words"))


def fit_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight topics of the post corpus, each described by its six heaviest terms."""
    fit = fit_topics(weigh_terms(with_tokens(spark, data_dir, decoded_posts(spark, data_dir))))
    return fit.terms


def post_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's topic mixture and dominant topic."""
    fit = fit_topics(weigh_terms(with_tokens(spark, data_dir, decoded_posts(spark, data_dir))))
    return ops.mixtures(fit.model, fit.corpus.features).select(*DOC, "mixture", "dominant_topic")


def assign_topics(tokenized: DataFrame, fit: TopicFit | None = None) -> DataFrame:
    """Topic table rows for accepted posts: one per post id, from its first
    version, with the dominant topic and that topic's words."""
    if fit is None:
        tokenized = ops.stored(tokenized.select(*DOC, "id", "subreddit", "msg_ts", "tokens"))
        fit = fit_topics(weigh_terms(tokenized, stored=True))
    first = msg.first_by_key(tokenized.select("id", "subreddit", *DOC, "msg_ts"), "id",
                             post_ops.ARRIVAL, ["subreddit", *DOC])
    firsts = fit.corpus.features.join(first, DOC, "inner")
    assigned = ops.mixtures(fit.model, firsts).select(
        F.col("id").alias("post_id"), "subreddit", F.col("dominant_topic").alias("topic_id"))
    return ops.label_topics(assigned, fit.words).select("post_id", "subreddit", "topic_id", "topic_words")


def assign_post_topics(spark: SparkSession, data_dir: str, topics_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Dominant topic and topic words of every accepted post id, inserted into the
    topic table at ``topics_path`` (a new one by default) for ids that it lacks.
    Returns that table's rows; rejected posts go to the quarantine with their reason."""
    accepted = checked_posts(spark, data_dir, quarantine_path).where("reject_reason is null")
    topics_path = topics_path or f"{work_folder(spark, 'post-topics')}/topics"
    write_topics(spark, assign_topics(with_tokens(spark, data_dir, accepted)), topics_path)
    return read_topics(spark, topics_path).select(*TOPIC_COLUMNS)


def fit_hashed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight topics over hashed TF-IDF features; topic words are the six
    heaviest bucket numbers.  Posts without any terms have no topics."""
    tokenized = ops.stored(with_tokens(spark, data_dir, decoded_posts(spark, data_dir)).select(*DOC, "tokens"))
    if tokenized.where(F.size("tokens") > 0).isEmpty():
        return spark.createDataFrame([], WORDS)
    features = ops.stored(ops.hashed_features(tokenized).select("features"))
    model = ops.fit_lda(features)
    described = ops.describe(model).withColumn("term", F.col("term_index").cast("string"))
    return ops.topic_words(described)


def choose_topic_count(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (4, 8, 12, 16)) -> DataFrame:
    """The topics of one fit for each number in ``counts``, with their posts and coherence.

    ``chosen`` marks the number whose topics are the most coherent on average, the
    smallest on ties.  Posts without weighted terms have no topics to compare."""
    tokenized = ops.stored(with_tokens(spark, data_dir, decoded_posts(spark, data_dir)).select(*DOC, "tokens"))
    corpus = weigh_terms(tokenized, stored=True)
    described, posts = [], []
    for k in counts:
        fit = fit_topics(corpus, k)
        described.append(fit.terms.withColumn("topics", F.lit(k)))
        dominant = ops.mixtures(fit.model, corpus.features).groupBy(F.col("dominant_topic").alias("topic_id"))
        posts.append(dominant.agg(F.count("*").alias("posts")).withColumn("topics", F.lit(k)))
    # At most six terms for each topic of each fit.
    terms = reduce(DataFrame.unionByName, described).checkpoint()
    scored = coherence(terms, tokenized, ["topics", "topic_id"]).checkpoint()
    best = scored.groupBy("topics").agg(F.avg("coherence").alias("mean")).orderBy(F.desc("mean"), "topics").first()
    words = terms.groupBy("topics", "topic_id").agg(F.array_sort(F.collect_list(F.struct("term_rank", "term")))["term"].alias("words"))
    return (words.join(reduce(DataFrame.unionByName, posts), ["topics", "topic_id"], "left").join(scored, ["topics", "topic_id"], "left")
            .select("topics", "topic_id", F.array_join("words", ",").alias("topic_words"), F.coalesce("posts", F.lit(0)).alias("posts"),
                    "coherence", (F.col("topics") == (best["topics"] if best else None)).alias("chosen")))


def coherence(described: DataFrame, tokenized: DataFrame, topic: list[str]) -> DataFrame:
    """How well the terms of each topic go together: the mean over all pairs of its terms of
    ln((documents with both + 1) / documents with the heavier)."""
    terms = sorted(r[0] for r in described.select("term").distinct().collect())
    together = term_ops.documents_with_both(tokenized, terms)
    a = described.select(*topic, F.col("term").alias("heavier"), F.col("term_rank").alias("_a"))
    b = described.select(*topic, F.col("term").alias("lighter"), F.col("term_rank").alias("_b"))
    both = together.select(F.col("term").alias("heavier"), F.col("other").alias("lighter"), F.col("docs").alias("both"))
    alone = together.where("term = other").select(F.col("term").alias("heavier"), F.col("docs").alias("alone"))
    pairs = a.join(b, topic).where("_a < _b").join(both, ["heavier", "lighter"], "left").join(alone, "heavier")
    return pairs.groupBy(*topic).agg(F.avg(F.log((F.coalesce("both", F.lit(0)) + 1) / F.col("alone"))).alias("coherence"))
