"""Rule-based quality filter with robust outlier detection.

Fixed rules reject texts that are too short or repeat themselves.  Beyond them,
each language and source has its own idea of a normal text: the minimum
covariance determinant gives the centre and spread of its most typical three
quarters, and a text whose statistics lie too far out is rejected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.text_arrays import SPACE, Chunk, chunks, in_small_batches, mix, shingle_hashes
from feedlens.session import stored
from feedlens.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stutters"]
WINDOW = 5
TYPICAL = 0.75
STEPS = 4
SMALL_GROUP = 200
FEWEST = 30
#: Squared distance; one normal text in 5,000 lies beyond it.
LIMIT = 22.0

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))


def _copies(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    flags = np.zeros(len(keys), bool)
    flags[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return flags


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur twice or more."""
    ranked = np.sort(keys)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _count(chunk: Chunk) -> list[np.ndarray]:
    data, rows = chunk.data, chunk.rows
    start, end, row = chunk.words()
    prefix = chunk.prefix
    salt = mix(np.arange(rows, dtype=np.uint64))
    inside = ~SPACE[data]

    # Lines of a text: between its edges and every line feed.
    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([chunk.edges[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, chunk.edges[1:]]))
    total = np.concatenate([[0], np.cumsum(inside)])
    full = total[line_end] > total[line_start]
    line_start, line_end = line_start[full], line_end[full]
    line_row = chunk.row_of(line_start)
    twice = _copies(mix(chunk.span_hash(prefix, line_start, line_end) ^ salt[line_row]))

    # Words covered by a window that the text holds more than once.
    words = chunk.span_hash(prefix, start, end)
    windows, first = shingle_hashes(words, row, WINDOW)
    again = first[_repeated(mix(windows ^ salt[row[first]]))]
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0

    stutters = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]

    return [np.bincount(row, minlength=rows), chunk.per_row(inside & ((data & 0xC0) != 0x80)),
            chunk.per_row(SYMBOLS[data]), np.bincount(line_row[twice], minlength=rows),
            np.bincount(row[covered], minlength=rows), chunk.per_row(UPPER[data]),
            np.bincount(stutters, minlength=rows)]


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    parts = [_count(c) for c in chunks(text)]
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], names=COUNTS)


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def statistics() -> list[Column]:
    """The vector that is compared: the logarithm of the mean word length, and
    square roots of rates, which have about the same spread at every rate."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_upper") / words), F.sqrt(F.col("n_stutters") / words)]


SIZE = 4
#: The least spread of each statistic, so that a rate which is nearly always 0 does not make one character an outlier.
FLOOR = np.array([0.05, 0.1, 0.1, 0.1])


def chi2_share(x: float, degrees: int) -> float:
    """Share of a chi-squared distribution (even degrees) below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _scale_for(share: float) -> float:
    """By how much the covariance of the innermost ``share`` of normal data is too small."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_share(middle, SIZE) < share else (low, middle)
    return share / chi2_share(low, SIZE + 2)


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance from ``center`` under ``precision``."""
    d = [x[i] - F.col("center")[i] for i in range(SIZE)]
    return sum(F.col("precision")[i * SIZE + j] * d[i] * d[j] for i in range(SIZE) for j in range(SIZE))


def _moments(rows: DataFrame, x: list[Column]) -> DataFrame:
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    return rows.groupBy("group").agg(F.count("*").cast("double").alias("n"), F.array(*sums).alias("sums"))


def _solve(moments: DataFrame, share: float) -> DataFrame:
    scale = _scale_for(share)

    @F.pandas_udf("struct<center:array<double>,precision:array<double>>")
    def solve(n: pd.Series, sums: pd.Series) -> pd.DataFrame:
        out = []
        for count, s in zip(n, sums):
            mean = np.asarray(s[:SIZE]) / count
            spread = np.zeros((SIZE, SIZE))
            spread[np.triu_indices(SIZE)] = np.asarray(s[SIZE:]) / count
            spread = spread + np.triu(spread, 1).T - np.outer(mean, mean)
            out.append((mean, np.linalg.inv(spread * scale + np.diag(FLOOR**2)).ravel()))
        return pd.DataFrame(out, columns=["center", "precision"])

    return moments.select("group", solve("n", "sums").alias("s")).select("group", "s.*")


def fit_normal_texts(counts: DataFrame) -> DataFrame:
    """``center`` and ``precision`` of normal texts for every ``lang`` and ``source``.

    ``counts`` has lang, source and the counts of every text.  A source with fewer
    than ``SMALL_GROUP`` texts in a language goes by the estimate of the whole language,
    and a language with fewer by that of the whole table; fewer than ``FEWEST`` in all
    give no estimate, and only the fixed rules apply.  Starting from medians, each step keeps the
    innermost three quarters of a group and estimates anew from them, which never
    raises the covariance determinant; a last step adds all rows that then look
    normal.  All of it is grouped sums and quantile sketches, so no group has to
    fit in one task.
    """
    rows = counts.where(~base_failed())
    sizes = counts.groupBy("lang", "source").agg(F.count_if(~base_failed()).alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("all"), F.min("n").alias("least"))
    by_source, whole = F.to_json(F.struct("a.lang", "source")), F.to_json(F.struct("a.lang"))
    large, common = F.col("n") >= SMALL_GROUP, F.col("all") >= SMALL_GROUP
    named = (sizes.alias("a").join(by_lang.alias("b"), F.expr("a.lang <=> b.lang"))
             .select("a.lang", "source", F.when(large, by_source).when(common, whole).otherwise("").alias("group"),
                     F.array_compact(F.array(F.when(large, by_source), F.when(common & (F.col("least") < SMALL_GROUP), whole))).alias("member_of")))
    groups = stored(named, "text-groups")
    # Every text also counts for the whole table, if some language needs that estimate.
    table = [] if groups.where(F.col("group") == "").isEmpty() else [F.array(F.lit(""))]
    member_of = F.concat("member_of", *table)
    x = [F.col(f"x{i}") for i in range(SIZE)]
    rows = (rows.alias("r").join(groups.alias("g"), F.expr("r.lang <=> g.lang and r.source <=> g.source"))
            .select(F.explode(member_of).alias("group"), *[v.alias(f"x{i}") for i, v in enumerate(statistics())]))
    rows = stored(rows, "text-statistics")
    enough = rows.groupBy("group").count().where(F.col("count") >= FEWEST)

    rows = rows.join(stored(enough.select("group"), "text-groups"), "group", "left_semi")
    middle = rows.groupBy("group").agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("center"))
    off = [F.abs(v - F.col("center")[i]) for i, v in enumerate(x)]
    spread = rows.join(middle, "group").groupBy("group").agg(
        F.first("center").alias("center"), F.array(*[F.percentile_approx(v, 0.5, 1000) for v in off]).alias("mad"))
    width = [F.pow(1.4826 * F.col("mad")[i], 2) + float(FLOOR[i]) ** 2 for i in range(SIZE)]
    shape = spread.select("group", "center", F.array(*[1 / width[i] if i == j else F.lit(0.0)
                                                       for i in range(SIZE) for j in range(SIZE)]).alias("precision"))
    for _ in range(STEPS):
        shape = stored(shape, "text-shape")
        far = rows.join(shape, "group").withColumn("far", _distance(x))
        edge = far.groupBy("group").agg(F.percentile_approx("far", TYPICAL, 1000).alias("edge"))
        shape = _solve(_moments(far.join(edge, "group").where("far <= edge"), x), TYPICAL)
    normal = 0.975
    edge = next(e / 100 for e in range(10_000) if chi2_share(e / 100, SIZE) >= normal)
    far = rows.join(stored(shape, "text-shape"), "group").withColumn("far", _distance(x))
    shape = _solve(_moments(far.where(F.col("far") <= edge), x), normal)
    return stored(groups.join(shape, "group", "left").drop("group", "member_of"), "text-norms")


def judge(counts: DataFrame, norms: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``counts`` with ``base_failed``, ``distance`` and ``kept``.  Rates of short texts
    scatter more, so their distance counts less."""
    known = norms.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counts.join(known, counts["lang"].eqNullSafe(known["_lang"]) & counts["source"].eqNullSafe(known["_source"]), "left")
    distance = _distance(statistics()) * F.col("n_words") / (F.col("n_words") + 50)
    return (joined.withColumn("base_failed", base_failed()).withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True)))
            .drop("_lang", "_source", "center", "precision"))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Null, empty and very short texts fail the fixed rules.  Null languages and
    sources form groups like any other.  Equal rows share their verdict.
    """
    key = ["text_key", "lang", "source"]
    texts = in_small_batches(docs).select(F.md5("text").alias("text_key"), "lang", "source", text_counts("text").alias("c"))
    counts = stored(texts.select(*key, "c.*"), "text-counts")
    bad = judge(counts, fit_normal_texts(counts)).where("not kept").select(key).distinct().alias("b")
    # Rejected texts grow with the corpus, so they are never broadcast.
    rows = docs.select(F.struct("*").alias("row"), F.md5("text").alias("text_key"), "lang", "source").alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key]
    return rows.join(bad.hint("merge"), same, "left_anti").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    counts = stored(docs.select("doc_id", "lang", "source", text_counts("text").alias("c")).select("doc_id", "lang", "source", "c.*"),
                    "text-counts")
    return judge(counts, fit_normal_texts(counts)).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "distance", "n_upper", "n_stutters")
