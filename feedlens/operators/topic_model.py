"""Latent Dirichlet allocation over sparse term weights.

In each iteration every task finds the topic mixtures of its own documents under the
current topics, with numpy on whole Arrow batches, and adds up the weight that each topic
takes of each term.  Spark sums these by term, so only a table of terms by topics
reaches the driver, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 10        # refinements of a document's mixture
CHUNK = 1 << 14   # weights handled at a time, so that they stay in the processor's cache


@dataclass
class TopicModel:
    topics: np.ndarray   # topics by terms, each row sums to 1

    def mixture(self, features: Column | str) -> Column:
        """The topic weights of each document; all 0 if it has no weighted terms."""
        topics = self.topics.astype(np.float32)

        @F.arrow_udf("array<double>")
        def mixture(terms: pa.Array, weights: pa.Array) -> pa.Array:
            mixed = np.zeros((len(terms), len(topics)))
            for rows, lengths, term, weight in documents(terms, weights):
                found, _ = shares(topics, lengths, term, weight)
                mixed[rows] = found.T
            mixed /= np.maximum(mixed.sum(1, keepdims=True), 1e-300)
            ends = np.arange(len(terms) + 1, dtype=np.int32) * len(topics)
            return pa.ListArray.from_arrays(ends, mixed.ravel())

        return mixture(*sparse(features))


def sparse(features: Column | str) -> tuple[Column, Column]:
    """Indices and values of a column of vectors."""
    vector = F.unwrap_udt(features)
    every = F.transform(vector["values"], lambda _, i: i)
    return F.coalesce(vector["indices"], every), vector["values"]


def documents(terms: pa.Array, weights: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """The documents with positive weights, some at a time: their rows, how many terms each has,
    and all their terms and weights."""
    lengths = np.diff(terms.offsets.to_numpy())
    row = np.repeat(np.arange(len(terms)), lengths)
    weight = weights.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    kept = weight > 0
    row, term, weight = row[kept], terms.flatten().to_numpy(zero_copy_only=False)[kept], weight[kept]
    rows, starts, lengths = np.unique(row, return_index=True, return_counts=True)
    cuts = np.flatnonzero(np.diff(starts // CHUNK, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(rows)]):
        of = slice(starts[a], starts[b - 1] + lengths[b - 1])
        yield rows[a:b], lengths[a:b], term[of], weight[of]


def shares(topics: np.ndarray, lengths: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Topic mixtures (topics by documents) under ``topics``, and the part of each term's weight
    that each topic takes."""
    k = len(topics)
    starts = np.cumsum(lengths) - lengths
    likely = topics[:, term]
    mixed = np.full((k, len(lengths)), 1 / k, np.float32)
    for _ in range(STEPS):
        total = np.einsum("kp,kp->p", np.repeat(mixed, lengths, 1), likely)
        mixed = mixed * np.add.reduceat(likely * (weight / total), starts, 1) + np.float32(1 / k)
        mixed /= mixed.sum(0)
    taken = np.repeat(mixed, lengths, 1) * likely
    return mixed, taken * (weight / taken.sum(0))


def term_sums(features: DataFrame, topics: np.ndarray) -> np.ndarray:
    """The weight that each topic takes of each term over all documents."""
    k, size = topics.shape
    names = [f"t{t}" for t in range(k)]
    topics = topics.astype(np.float32)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size))
        for batch in batches:
            parts = [(term, shares(topics, lengths, term, weight)[1]) for _, lengths, term, weight in documents(*batch.columns)]
            if parts:
                term, taken = (np.concatenate(p, -1) for p in zip(*parts))
                sums += [np.bincount(term, row, size) for row in taken]
        seen = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, sums[:, seen])], ["term", *names])

    indices, values = sparse("features")
    parts = features.select(indices.alias("terms"), values.alias("weights")).mapInArrow(
        add_up, "term int, " + ", ".join(f"{n} double" for n in names))
    summed = parts.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros((k, size))
    sums[:, summed["term"].to_numpy()] = [summed[n].to_numpy() for n in names]
    return sums


def fit(features: DataFrame, size: int, k: int, max_iter: int, seed: int) -> TopicModel:
    """``k`` topics over ``size`` terms from the column ``features``.  Each iteration uses all documents."""
    sums = np.random.default_rng(seed).gamma(1.0, size=(k, size))
    for _ in range(max_iter):
        topics = (sums + 1 / k) / (sums + 1 / k).sum(1, keepdims=True)
        sums = term_sums(features, topics)
    return TopicModel((sums + 1 / k) / (sums + 1 / k).sum(1, keepdims=True))
