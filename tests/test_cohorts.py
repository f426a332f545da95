"""The count gate against a plain sequential walk."""

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.operators.cohorts import cohorts


def walk(counts, min_posts=50):
    out, group, total = [], [], 0
    for b, n in sorted(counts):
        group.append((b, n))
        total += n
        if total >= min_posts:
            out += [(bb, nn, b, total) for bb, nn in group]
            group, total = [], 0
    out += [(bb, nn, None, total) for bb, nn in group]
    return sorted(out)


def run(spark, counts, min_posts=50):
    df = spark.createDataFrame(counts, "batch_id long, posts long")
    return sorted(tuple(r) for r in cohorts(df, min_posts).collect())


def test_worked_example(spark):
    counts = list(zip([3, 5, 9, 10, 40, 41, 5000], [20, 20, 15, 60, 49, 1, 10]))
    got = run(spark, counts)
    assert got == walk(counts)
    assert {r[3] for r in got} == {55, 60, 50, 10}


def test_empty(spark):
    assert run(spark, []) == []


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=70), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5000))
def test_matches_sequential_walk(spark, sizes, gap):
    counts = [(i * gap + (i % 3), n) for i, n in enumerate(sizes)]
    assert run(spark, counts) == walk(counts)
