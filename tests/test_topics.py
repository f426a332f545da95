"""Topic models: laws of the fits, exact helper behaviour, planted topics."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from feedlens.operators import cohort_topics
from feedlens.operators import terms as term_ops
from feedlens.operators.topics import describe, fit_lda, label_topics, mixtures
from feedlens.plans import cohorts, terms, topics


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return topics.fit_post_topics(spark, small_dir).collect()


def test_fit_has_six_ranked_terms_per_topic(spark, small_dir, fitted):
    vocab = {r.term for r in terms.post_vocabulary(spark, small_dir).collect()}
    stop = {r.word for r in spark.read.parquet(small_dir + "/stop_words.parquet").collect()}
    assert len(fitted) == 48
    by = {}
    for r in fitted:
        by.setdefault(r.topic_id, []).append(r)
    assert sorted(by) == list(range(8))
    for rows in by.values():
        rows.sort(key=lambda r: r.term_rank)
        weights = [r.term_weight for r in rows]
        assert [r.term_rank for r in rows] == [1, 2, 3, 4, 5, 6]
        assert len({r.term for r in rows}) == 6
        assert all(r.term in vocab and r.term not in stop for r in rows)
        assert all(0 < w <= 1 for w in weights) and weights == sorted(weights, reverse=True) and sum(weights) <= 1


def test_mixtures_sum_to_one_and_agree_with_dominant(spark, small_dir):
    for r in topics.post_topic_mixtures(spark, small_dir).collect():
        assert len(r.mixture) == 8 and min(r.mixture) >= 0
        total = sum(r.mixture)
        assert abs(total - 1) < 1e-6 or total == 0
        assert r.dominant_topic == (r.mixture.index(max(r.mixture)) if total else 0)


def test_assignments_one_per_post_with_consistent_words(spark, small_dir):
    rows = topics.assign_post_topics(spark, small_dir).collect()
    assert len({r.post_id for r in rows}) == len(rows)
    words = {}
    for r in rows:
        assert 0 <= r.topic_id < 8
        words.setdefault(r.topic_id, set()).add(r.topic_words)
    assert all(len(v) == 1 for v in words.values())


def test_hashed_topics_name_buckets(spark, small_dir):
    rows = topics.fit_hashed_topics(spark, small_dir).collect()
    assert sorted(r.topic_id for r in rows) == list(range(8))
    for r in rows:
        buckets = [int(b) for b in r.topic_words.split(",")]
        assert len(set(buckets)) == 6 and all(0 <= b < 10000 for b in buckets)


def test_unknown_topic_words(spark):
    a = spark.createDataFrame([(1, "p1"), (9, "p2")], "topic_id int, post_id string")
    w = spark.createDataFrame([(1, "a,b")], "topic_id int, topic_words string")
    got = {r.post_id: r.topic_words for r in label_topics(a, w).collect()}
    assert got == {"p1": "a,b", "p2": "unknown"}


def test_cohort_models_separate_planted_topics(spark):
    # Two corpora of invented words; in each, a document uses one of two vocabularies.
    rng = np.random.default_rng(3)
    rows = [(c, d, [f"c{c}w{i}" for i in rng.integers(10 * (d % 2), 10 * (d % 2) + 10, 60)]) for c in (1, 2) for d in range(30)]
    docs = spark.createDataFrame(rows, "corpus int, doc int, tokens array<string>")
    weights = cohort_topics.corpus_weights(docs, "corpus", ["doc"], 100)
    mixtures, terms = cohort_topics.fit_topics_per_corpus(weights, "corpus", ["doc"], 2, 15, 7)
    side = {(r.corpus, r.doc): r.t0 > r.t1 for r in mixtures.collect()}
    for c in (1, 2):
        assert len({side[c, d] for d in range(0, 30, 2)}) == len({side[c, d] for d in range(1, 30, 2)}) == 1
        assert side[c, 0] != side[c, 1]
    words = cohort_topics.heaviest_terms(terms, "corpus", 2, 5).collect()
    assert len(words) == 4 and all(len({int(w.split("w")[1]) // 10 for w in r.topic_words.split(",")}) == 1 for r in words)


def test_cohort_fits(spark, small_dir):
    rows = cohorts.topic_fits_per_cohort(spark, small_dir).collect()
    assert len({r.post_id for r in rows}) == len(rows)
    words = {}
    for r in rows:
        words.setdefault((r.cohort_id, r.topic_id), set()).add(r.topic_words)
    for v in words.values():
        assert len(v) == 1
        w = next(iter(v))
        assert w == "unknown" or len(w.split(",")) == 6


def test_topics_of_sparse_weights(spark):
    # Made up for the test: each document uses one half of 40 terms; every fifth has none.
    rng = np.random.default_rng(5)
    rows = [(d, Vectors.sparse(40, [] if d % 5 == 4 else sorted((int(t) + 20 * (d % 2), 2.5) for t in rng.choice(20, 8, False)))) for d in range(200)]
    docs = spark.createDataFrame(rows, ["doc", "features"]).repartition(7)
    model = fit_lda(docs, k=2)
    halves = {frozenset(r.term_index // 20 for r in describe(model).collect() if r.topic_id == t) for t in (0, 1)}
    assert halves == {frozenset([0]), frozenset([1])}
    found = {r.doc: r for r in mixtures(model, docs).collect()}
    assert all(r.mixture == [0, 0] if d % 5 == 4 else sum(r.mixture) == pytest.approx(1) for d, r in found.items())
    side = {d % 2: r.dominant_topic for d, r in found.items() if d % 5 < 4}
    assert side[0] != side[1] and all(r.dominant_topic == side[d % 2] for d, r in found.items() if d % 5 < 4)
    # Another split into tasks changes nothing but the last digits.
    assert fit_lda(docs.coalesce(1), k=2).topics == pytest.approx(model.topics, rel=1e-3)


def test_small_and_large_corpora_get_the_same_topics(spark, monkeypatch):
    # Two corpora of invented words, one of them beyond what a task fits by itself.
    rng = np.random.default_rng(4)
    rows = [(c, d, f"w{t}", float(rng.random() + 0.1)) for c, n in ((1, 10), (2, 40)) for d in range(n) for t in rng.choice(30, 8, False)]
    weights = spark.createDataFrame(rows, "corpus int, doc int, term string, weight double")
    fits = []
    for small in (10**6, 100, 0):
        monkeypatch.setattr(cohort_topics, "SMALL", small)
        fits.append([{tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}
                     for df in cohort_topics.fit_topics_per_corpus(weights, "corpus", ["doc"], 3, 4, 7)])
    for fit in fits[1:]:
        for found, first in zip(fit, fits[0]):
            assert found.keys() == first.keys() and all(found[key] == pytest.approx(first[key]) for key in first)
    monkeypatch.setattr(cohort_topics, "SMALL", 10**6)
    heavy = cohort_topics.fit_topics_per_corpus(weights, "corpus", ["doc"], 3, 4, 7, 2)[1]
    words = [sorted(map(tuple, cohort_topics.heaviest_terms(t, "corpus", 3, 2).collect())) for t in
             (heavy, cohort_topics.fit_topics_per_corpus(weights, "corpus", ["doc"], 3, 4, 7)[1])]
    assert heavy.count() < len(fits[0][1]) and words[0] == words[1]


def test_stored_features_hold_no_texts(spark):
    posts = spark.createDataFrame([(0, n, ["a", "b"] if n else ["a", "c"]) for n in range(4)],
                                  "msg_partition int, msg_offset long, tokens array<string>")
    corpus = topics.weigh_terms(posts)
    assert corpus.terms and corpus.features.columns == ["msg_partition", "msg_offset", "features"]


def test_term_weights_shuffle_no_documents(spark):
    tokenized = spark.createDataFrame([(0, 1, ["a", "b", "a"]), (0, 2, ["b", "c"]), (0, 3, []), (0, 4, ["a", "d"])],
                                      "msg_partition int, msg_offset bigint, tokens array<string>")
    freq = term_ops.term_frequency(tokenized)
    assert sorted(map(tuple, freq.collect())) == sorted(map(tuple, term_ops.document_frequency(term_ops.term_counts(tokenized)).collect()))
    assert "hashpartitioning(msg_partition" not in freq._jdf.queryExecution().executedPlan().toString()
    corpus = topics.weigh_terms(tokenized)
    weights = {r.msg_offset: r.features.toArray() for r in corpus.features.collect()}
    assert corpus.terms == ["a", "b", "c", "d"]
    assert np.allclose(weights[1], [2 * np.log(5 / 3), np.log(5 / 3), 0, 0]) and not weights[3].any()
