"""Bounded-memory summaries keep their guarantees."""

import random

from feedlens.operators.sketches import count_min_estimates, heavy_hitters


def items(spark, n=20000, seed=5):
    rnd = random.Random(seed)
    words = [f"w{int(rnd.paretovariate(1.2))}" for _ in range(n)]
    return spark.createDataFrame([(w,) for w in words], "w string"), words


def test_count_min_never_underestimates(spark):
    df, words = items(spark)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    got = {r.w: r.estimate for r in count_min_estimates(df, "w", eps=0.001, delta=0.01).collect()}
    assert set(got) == set(exact)
    assert all(got[w] >= exact[w] for w in exact)
    assert sum(got[w] > exact[w] + 0.001 * len(words) for w in exact) <= 0.01 * len(exact) + 1


def test_heavy_hitters_support(spark):
    df, words = items(spark)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    n = len(words)
    got = {r.w: r.estimate for r in heavy_hitters(df, "w", support=0.01, error=0.0005).collect()}
    assert {w for w, c in exact.items() if c >= 0.02 * n} <= set(got)
    assert all(exact[w] >= 0.005 * n for w in got)
    assert all(abs(exact[w] - e) <= 0.001 * n for w, e in got.items())
