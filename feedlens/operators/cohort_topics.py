"""Topic models of many corpora at once.

Expectation maximisation for latent Dirichlet allocation: every (document, term) pair
has a weight for each topic, and one step recomputes the weights from the sums over its
document, its term and its corpus.  Corpora are spread over tasks, which take all
steps of a small corpus at once; very large ones are fitted by all tasks together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.terms import idf_weight, term_counts
from feedlens.session import stored

TERM_PRIOR = 0.1
SMALL = 500_000   # term weights of a corpus that one task can fit


def corpus_weights(tokenized: DataFrame, corpus: str, keys: list[str], vocab_size: int) -> DataFrame:
    """``weight`` (TF-IDF within the corpus) of every term of every document, for the
    ``vocab_size`` commonest terms of each corpus."""
    counts = stored(term_counts(tokenized, [corpus, *keys]), "corpus-terms")
    documents = tokenized.groupBy(corpus).agg(F.count("*").alias("_docs"))
    terms = counts.groupBy(corpus, "term").agg(F.sum("count").alias("_n"), F.count("*").alias("_df"))
    common = Window.partitionBy(corpus).orderBy(F.desc("_n"), "term")
    known = (terms.withColumn("_rank", F.row_number().over(common)).where(F.col("_rank") <= vocab_size)
             .join(documents, corpus).select(corpus, "term", idf_weight(F.col("_df"), F.col("_docs")).alias("_idf")))
    return counts.join(known, [corpus, "term"]).select(corpus, *keys, "term", (F.col("count") * F.col("_idf")).alias("weight"))


def fit_topics_per_corpus(weights: DataFrame, corpus: str, keys: list[str], k: int, max_iter: int,
                          seed: int, n_terms: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``k`` topics for each corpus: the topic weights ``t0``, ``t1``, ... of every document,
    and of every term, or only of those that are among the ``n_terms`` heaviest of a topic.
    Priors are those of MLlib's EM optimizer.

    A corpus of up to ``SMALL`` weights is fitted within one task, so that nothing is
    written between its steps.  The steps of larger ones are grouped sums over all tasks."""
    names = [f"t{t}" for t in range(k)]
    large = stored(weights.groupBy(corpus).count().where(F.col("count") > SMALL).select(corpus), "large-corpora")
    some_large = not large.isEmpty()
    small = weights.join(large, corpus, "left_anti") if some_large else weights
    # The first shares are cheap to compute and wide, so they are added after the shuffle.
    dealt = small.repartition(corpus).select("*", *first_shares(keys, k, seed))
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in weights.select(corpus, *keys, "term").schema],
                           *[T.StructField(n, T.DoubleType()) for n in names]])

    def fit(rows: pa.Table) -> pa.Table:
        document, term = number(rows, keys), number(rows, ["term"])
        by_document, by_term = fit_small(rows["weight"].to_numpy(), np.array([rows[f"g{t}"].to_numpy() for t in range(k)], float),
                                         document[1], term[1], max_iter)
        heavy = np.ones(len(term[0]), bool)
        if n_terms is not None and n_terms < len(heavy):
            least = -np.partition(-by_term, n_terms - 1, axis=1)[:, n_terms - 1:n_terms] if n_terms else np.inf
            heavy = (by_term >= least).any(0)
        parts = [(rows.select([corpus, *keys]).take(document[0]), by_document),
                 (rows.select([corpus, "term"]).take(term[0][heavy]), by_term[:, heavy])]
        tables = [pa.table([*part.columns, *map(pa.array, w)], [*part.column_names, *names]) for part, w in parts]
        return pa.concat_tables(tables, promote_options="default").select(schema.names)

    fitted = stored(dealt.groupBy(corpus).applyInArrow(fit, schema), "topic-weights")
    mixtures = fitted.where("term is null").select(corpus, *keys, *names)
    terms = fitted.where("term is not null").select(corpus, "term", *names)
    if some_large:
        more = fit_large(weights.join(large, corpus, "left_semi"), corpus, keys, k, max_iter, seed)
        return mixtures.unionByName(more[0]), terms.unionByName(more[1])
    return mixtures, terms


def first_shares(keys: list[str], k: int, seed: int) -> list[Column]:
    """``g0``, ``g1``, ...: in what proportion each topic takes a term of a document at first."""
    return [(F.abs(F.xxhash64(*keys, "term", F.lit(seed + t)) % 1000) + 1).cast("double").alias(f"g{t}") for t in range(k)]


def number(rows: pa.Table, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers the distinct values of ``columns``: a row that holds each, and the number for every row."""
    code = np.zeros(len(rows), np.int64)
    for name in columns:
        column = rows[name].combine_chunks().dictionary_encode("encode")
        code = np.unique(code * len(column.dictionary) + column.indices.to_numpy(), return_inverse=True)[1]
    return np.unique(code, return_index=True)[1], code


def fit_small(weight: np.ndarray, g: np.ndarray, document: np.ndarray, term: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """The topics' sums (topics by documents, topics by terms) after ``max_iter`` steps from the shares ``g``."""
    def sums() -> tuple[np.ndarray, np.ndarray]:
        taken = g * (weight / g.sum(0))
        return tuple(np.array([np.bincount(by, row) for row in taken]) for by in (document, term))

    for _ in range(max_iter):
        d, w = sums()
        g = ((w + TERM_PRIOR) / (w + TERM_PRIOR).sum(1, keepdims=True))[:, term] * (d + 50.0 / len(g))[:, document]
    return sums()


def fit_large(weights: DataFrame, corpus: str, keys: list[str], k: int, max_iter: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The fit of :func:`fit_topics_per_corpus` in grouped sums, so that no corpus has to fit in a task."""
    topics = range(k)
    doc_prior, term_prior = 50.0 / k, TERM_PRIOR
    pairs = weights.select("*", *first_shares(keys, k, seed))

    def sums(by: list[str], name: str) -> DataFrame:
        total = sum(F.col(f"g{t}") for t in topics)
        return pairs.groupBy(*by).agg(*[F.sum(F.col("weight") * F.col(f"g{t}") / total).alias(f"{name}{t}") for t in topics])

    for _ in range(max_iter):
        pairs = stored(pairs, "topic-weights")
        terms = stored(sums([corpus, "term"], "w"), "topic-terms")
        whole = terms.groupBy(corpus).agg(F.count("*").alias("_terms"), *[F.sum(f"w{t}").alias(f"n{t}") for t in topics])
        joined = pairs.join(terms.join(whole, corpus), [corpus, "term"]).join(sums([corpus, *keys], "d"), [corpus, *keys])
        pairs = joined.select(corpus, *keys, "term", "weight", *[
            ((F.col(f"w{t}") + term_prior) * (F.col(f"d{t}") + doc_prior) / (F.col(f"n{t}") + F.col("_terms") * term_prior)).alias(f"g{t}")
            for t in topics])
    pairs = stored(pairs, "topic-weights")
    return sums([corpus, *keys], "t"), sums([corpus, "term"], "t")


def heaviest_terms(terms: DataFrame, corpus: str, k: int, n_terms: int) -> DataFrame:
    """``topic_words`` of every topic: its heaviest terms, joined by commas."""
    each = terms.select(corpus, "term", F.posexplode(F.array(*[f"t{t}" for t in range(k)])).alias("topic_id", "_w"))
    order = Window.partitionBy(corpus, "topic_id").orderBy(F.desc("_w"), "term")
    top = each.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n_terms)
    words = F.transform(F.array_sort(F.collect_list(F.struct("_rank", "term"))), lambda s: s["term"])
    return top.groupBy(corpus, "topic_id").agg(F.array_join(words, ",").alias("topic_words"))


def most_agreement(counts: np.ndarray) -> np.ndarray:
    """For each k by k table of ``counts``, the largest sum of k entries of which no two
    share a row or column.

    Rows are taken one after the other; ``best[:, used]`` is the largest sum that fills the
    columns in the bit set ``used``."""
    k = counts.shape[1]
    best = np.zeros((len(counts), 1 << k), counts.dtype)
    for used in range(1, 1 << k):
        row = used.bit_count() - 1
        best[:, used] = np.max([best[:, used ^ 1 << c] + counts[:, row, c] for c in range(k) if used >> c & 1], axis=0)
    return best[:, -1]


def agreement(assigned: DataFrame, corpus: str, first: str, second: str, k: int) -> DataFrame:
    """Per corpus: ``posts`` and ``kept``, how many of them have paired topics in ``first`` and ``second``
    when the topics are paired one to one such that the most agree."""
    cell = (F.col(first) * k + F.col(second)).alias("cell")
    cells = assigned.groupBy(corpus, cell).agg(F.count("*").alias("n"))
    tables = cells.groupBy(corpus).agg(F.sum("n").alias("posts"), F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("_n"))
    table = F.transform(F.sequence(F.lit(0), F.lit(k * k - 1)), lambda c: F.coalesce(F.try_element_at("_n", c), F.lit(0)))

    @F.pandas_udf("long")
    def kept(tables: pd.Series) -> pd.Series:
        return pd.Series(most_agreement(np.array(tables.tolist(), np.int64).reshape(-1, k, k)))

    return tables.select(corpus, "posts", kept(table).alias("kept"))
