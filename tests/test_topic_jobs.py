"""Topic models kept on disk, compared by size and by seed, and corpora without terms."""

import datetime as dt
import itertools
import math
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import cohort_topics
from feedlens.plans import cohorts, terms, topics
from feedlens.sources.topic_models import load_topics
from feedlens.streaming import topics as scoring

MESSAGE = "msg_partition int, msg_offset long, msg_ts timestamp, value string"


def split_by_time(spark, small_dir, folder):
    """A folder whose post table has two files, and the time between them."""
    messages = spark.read.parquet(f"{small_dir}/post_messages.parquet")
    shutil.copy(f"{small_dir}/stop_words.parquet", folder)
    until, middle = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc), F.lit("2026-03-22").cast("timestamp")
    return messages.where(F.col("msg_ts") < middle), messages.where(F.col("msg_ts") >= middle), until


def test_saved_topics_score_each_post_once_across_a_restart(spark, small_dir, tmp_folder, monkeypatch):
    first, second, until = split_by_time(spark, small_dir, tmp_folder)
    table, job = f"{tmp_folder}/post_messages.parquet", f"{tmp_folder}/job"
    first.coalesce(1).write.parquet(table)
    before = scoring.score_posts_with_saved_topics(spark, tmp_folder, until, job).collect()
    # Copies of landed messages come again with the new ones.
    second.unionByName(first.limit(50)).coalesce(1).write.mode("append").parquet(table)
    monkeypatch.setattr(scoring, "fit_topics", None)
    after = scoring.score_posts_with_saved_topics(spark, tmp_folder, until, job).collect()

    late = terms.tokenized_posts(spark, tmp_folder).where(F.col("msg_ts") >= F.lit(until)).select("msg_partition", "msg_offset", "id", "tokens")
    scored = load_topics(spark, f"{job}/topics").score(late).collect()
    assert 0 < len(before) < len(after) and Counter(map(tuple, before)) <= Counter(map(tuple, after))
    assert Counter(map(tuple, after)) == Counter((r.msg_partition, r.msg_offset, r.id, *r[4:]) for r in scored)

    early = terms.tokenized_posts(spark, tmp_folder).where(F.col("msg_ts") < F.lit(until)).select("tokens").collect()
    docs = Counter(t for r in early for t in set(r.tokens))
    weighted = {t for t, n in docs.items() if 2 <= n < len(early)}
    assert all(r.known_terms == sum(t in weighted for t in r.tokens) for r in scored)
    assert all(r.topic_id == 0 for r in scored if r.known_terms == 0)
    words = {r.topic_id: r.topic_words for r in scored}
    assert all(r.topic_words == words[r.topic_id] and len(r.topic_words.split(",")) == 6 for r in scored)


@pytest.mark.parametrize("values", [[], ['{"id": "a", "text": "alone"}', '{"id": "b", "text": ""}']])
def test_posts_without_weighted_terms(spark, small_dir, tmp_folder, values):
    shutil.copy(f"{small_dir}/stop_words.parquet", tmp_folder)
    rows = [(0, i, dt.datetime(2026, 3, 1 + 20 * i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{tmp_folder}/post_messages.parquet")
    assert topics.fit_post_topics(spark, tmp_folder).count() == topics.choose_topic_count(spark, tmp_folder).count() == 0
    assert [r.mixture for r in topics.post_topic_mixtures(spark, tmp_folder).collect()] == [[0.0] * 8] * len(values)
    assigned = topics.assign_post_topics(spark, tmp_folder).collect()
    assert sorted((r.post_id, r.topic_id, r.topic_words) for r in assigned) == [("a", 0, "unknown"), ("b", 0, "unknown")][:len(values)]
    assert topics.fit_hashed_topics(spark, tmp_folder).count() == (8 if values else 0)
    scored = scoring.score_posts_with_saved_topics(spark, tmp_folder).collect()
    assert [tuple(r)[2:] for r in scored] == [("b", 0, 0, "unknown")][:len(values)]


def test_topic_counts_are_compared_by_coherence(spark, small_dir):
    rows = topics.choose_topic_count(spark, small_dir, (2, 4)).collect()
    tokens = [set(r.tokens) for r in terms.post_tokens(spark, small_dir).collect()]
    means = {}
    for r in rows:
        words = r.topic_words.split(",")
        pairs = [math.log((sum({a, b} <= t for t in tokens) + 1) / sum(a in t for t in tokens)) for a, b in itertools.combinations(words, 2)]
        assert len(pairs) == 15 and r.coherence == pytest.approx(sum(pairs) / 15)
        means.setdefault(r.topics, []).append(r.coherence)
    assert {k: len(v) for k, v in means.items()} == {2: 2, 4: 4}
    best = max(means, key=lambda k: (sum(means[k]) / k, -k))
    assert all(r.chosen == (r.topics == best) for r in rows)
    assert all(sum(r.posts for r in rows if r.topics == k) == len(tokens) for k in means)


def test_most_agreement_equals_trying_all_pairings():
    counts = np.random.default_rng(1).integers(0, 9, (30, 5, 5))
    tried = [max(sum(t[i, p[i]] for i in range(5)) for p in itertools.permutations(range(5))) for t in counts]
    assert cohort_topics.most_agreement(counts).tolist() == tried
    assert cohort_topics.most_agreement(counts[:, [3, 1, 0, 2, 4]][:, :, ::-1]).tolist() == tried


def test_agreement_of_posts(spark):
    # Made up for the test: all topics renumbered, but for one post of corpus 1.
    rows = [(c, i % 8, (i % 8 + 3) % 8) for c in (1, 2) for i in range(16)] + [(1, 0, 0)]
    got = cohort_topics.agreement(spark.createDataFrame(rows, "corpus int, a int, b int"), "corpus", "a", "b", 8).collect()
    assert {tuple(r) for r in got} == {(1, 17, 16), (2, 16, 16)}


def test_cohort_stability(spark, small_dir):
    rows = cohorts.cohort_topic_stability(spark, small_dir).collect()
    closed = {r.cohort_id for r in cohorts.post_cohorts(spark, small_dir).collect() if r.cohort_id is not None}
    assert sorted(r.cohort_id for r in rows) == sorted(closed)
    assert all(r.posts / 8 <= r.kept <= r.posts and r.kept_share == r.kept / r.posts for r in rows)
    same = cohorts.cohort_topic_stability(spark, small_dir, (7, 7)).collect()
    assert all(r.kept == r.posts for r in same)
