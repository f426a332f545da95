"""Text quality by the votes of similar labelled texts.

A bounded sample of labelled texts spans a latent-semantic space.  Every text is
projected into it and compared with all sample vectors, and the labels of the most
similar ones count by their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.text_arrays import LOWER, Chunk, chunks, mix, shared_value
from feedlens.sources.tables import read_table

SAMPLE = 4096
TERMS = 2048
TOPICS = 64
NEIGHBOURS = 15
ROWS = 512

#: Bytes by kind: letters a-z as one, A-Z as one, digits as one, beyond ASCII as one; the others stand for themselves.
SHAPE = np.arange(256)
SHAPE[97:123], SHAPE[65:91], SHAPE[48:58], SHAPE[128:] = 97, 65, 48, 128


def term_counts(chunk: Chunk) -> np.ndarray:
    """Hashed counts of terms per row: words, runs of three byte kinds, and words
    that repeat the one before."""
    start, end, row = chunk.words()
    words = chunk.span_hash(chunk.prefix_hash(LOWER[chunk.data]), start, end)
    half = TERMS // 2
    out = np.bincount(row * TERMS + (words % np.uint64(half)).astype(np.int64), minlength=chunk.rows * TERMS)
    kinds = SHAPE[chunk.data].astype(np.uint64)
    if len(kinds) > 2:
        runs = mix(kinds[:-2] | kinds[1:-1] << np.uint64(8) | kinds[2:] << np.uint64(16)) % np.uint64(half - 1)
        rows = np.repeat(np.arange(chunk.rows), np.diff(chunk.edges))
        whole = rows[:-2] == rows[2:]
        out += np.bincount(rows[:-2][whole] * TERMS + half + runs[whole].astype(np.int64), minlength=len(out))
    again = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]
    out += np.bincount(again * TERMS + TERMS - 1, minlength=len(out)) * 3
    return out.reshape(chunk.rows, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Voters:
    """Labelled texts in a latent-semantic space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.5
        terms = self.terms(counts)
        values, vectors = np.linalg.eigh(terms.T @ terms)
        self.axes = np.ascontiguousarray(vectors[:, np.argsort(-values)[:TOPICS]], np.float32)
        self.vectors, self.labels = _unit(terms @ self.axes), labels.astype(np.float32)

    def terms(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts.astype(np.float32)) * self.weight)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest texts; the share of all for an empty text."""
        near = _unit(self.terms(counts) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0) ** 2
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.maximum(total, 1e-9), self.labels.mean())


def fit_voters(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    """Learn from at most ``sample`` labelled texts, the first by a hash of ``doc_id``.

    ``labels`` has doc_id and quality (0 or 1); rows with a null are left out, and of
    contradicting labels of one document the higher counts.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def count(batches):
        for batch in batches:
            for part in chunks(batch.column("text"), rows=ROWS):
                counts = np.minimum(term_counts(part), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(part.first_row, part.rows), pa.array([r.tobytes() for r in counts], pa.binary())],
                    names=["quality", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).select("quality", "text")
    rows = texts.mapInArrow(count, "quality int, counts binary").collect()
    if not rows:
        raise ValueError("no labelled text to learn from")
    return Voters(np.stack([np.frombuffer(r.counts, np.uint16) for r in rows]), np.array([r.quality for r in rows]))


def quality_score(text: Column, voters: Voters) -> Column:
    """Score from 0 to 1 of whole texts; a null text counts as empty."""
    model = shared_value(SparkSession.active(), voters)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model().score(term_counts(c)) for c in chunks(texts, rows=ROWS)]
        return pa.array(np.concatenate(parts).astype(float) if parts else np.zeros(0))

    return score(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document.  A quarter of the documents, by a checksum of
    the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("quality"))
    voters = fit_voters(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(F.col("text"), voters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
