"""Grouping spelling variants: words of a corpus that are one letter apart.

Words differ by one inserted, deleted or replaced letter only if their letter
counts are at most two apart in squared distance, which one matrix product tells
for whole blocks of words at once.  Such an edit also leaves either the first or
the second half of the word as it was, so only words of neighbouring lengths that
share a half are put in a block together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.ordering import running_totals
from feedlens.llm.text_arrays import LOWER, Chunk, chunks
from feedlens.session import stored

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: Letters in a block of words; blocks are compared with each other.
BLOCK_LETTERS = 4096
CLASSES = 32

LETTER = np.isin(LOWER, np.arange(97, 123))
#: First byte of the letters À to ÿ, which all have two.
ACCENTED = 0xC3
OUTSIDE = np.array([True, False])

ENTRY = "struct<key: bigint, short: int, head: boolean, word: string, n: bigint>"


def letter_runs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every longest run of letters A-Z, a-z and À-ÿ."""
    first = chunk.data == ACCENTED
    inside = LETTER[chunk.data] | first
    inside[1:] |= first[:-1]
    return Chunk(inside.view(np.uint8), chunk.edges, 0).words(OUTSIDE)


def _spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The given spans as texts."""
    edges = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[at]))


def _count_words(least_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0), 1 << 20):
                data = LOWER[chunk.data]
                start, end, _ = letter_runs(chunk)
                second = np.concatenate([[0], np.cumsum(data == ACCENTED)])
                long = end - start - (second[end] - second[start]) >= least_length
                start, end = start[long], end[long]
                _, at, n = np.unique(chunk.span_hash(chunk.prefix_hash(data), start, end), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([_spans(data, start[at], (end - start)[at]), pa.array(n)], names=["word", "n"])

    return count


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the longest runs of letters A-Z, a-z and À-ÿ in the texts, A-Z in lower case."""
    found = docs.select("text").mapInArrow(_count_words(least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Words:
    """Some entries of a block: their letters as a matrix, and how often each letter occurs."""

    def __init__(self, entries: pa.StructArray, width: int):
        self.key, self.short, self.head, self.word, self.n = (entries.field(i) for i in range(5))
        letters = [w.encode("latin-1") for w in self.word.to_pylist()]
        self.size = np.array([len(w) for w in letters])
        self.letters = np.array(letters, dtype=f"S{width}").view(np.uint8).reshape(len(letters), width)
        row, at = np.nonzero(self.letters)
        self.counts = np.bincount(row * CLASSES + self.letters[row, at] % CLASSES, minlength=len(letters) * CLASSES)
        self.counts = self.counts.reshape(len(letters), CLASSES).astype(np.float64)
        self.square = (self.counts**2).sum(1)


def near_pairs(a: Words, b: Words, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which words of ``a`` and ``b``, in blocks of one key, are one letter apart.  ``same``: both are one block."""
    close = a.square[:, None] + b.square - 2 * a.counts @ b.counts.T <= 2
    i, j = np.nonzero(np.triu(close, 1) if same else close)
    short = a.short.to_numpy()[i]
    keep = (a.key.to_numpy()[i] == b.key.to_numpy()[j]) & (np.minimum(a.size[i], b.size[j]) == short)
    i, j, short = i[keep], j[keep], short[keep]
    swap = (a.size[i] > b.size[j])[:, None]
    x, y = a.letters[i], b.letters[j]
    x, y = np.where(swap, y, x), np.where(swap, x, y)
    differ = x != y
    # One letter of y is left out where the words first differ, and the rest is equal.
    later = x[:, :-1] != y[:, 1:]
    first = differ.argmax(1)
    last = np.where(later.any(1), later.shape[1] - 1 - later[:, ::-1].argmax(1), -1)
    near = np.where(a.size[i] == b.size[j], differ.sum(1) == 1, last < first)
    # Words that share both halves are found by the first.
    halves = first >= short // 2
    near &= halves == a.head.to_numpy(zero_copy_only=False)[i]
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*(batch.column(k) for k in range(2))):
            width = max(len(w) for side in (left, right) if side.is_valid for w in side.values.field("word").to_pylist()) + 1
            a = Words(left.values, width)
            b = Words(right.values, width) if right.is_valid else a
            i, j = near_pairs(a, b, a is b)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([a.word.take(pa.array(i)), b.word.take(pa.array(j))]),
                 pa.concat_arrays([b.word.take(pa.array(j)), a.word.take(pa.array(i))]),
                 pa.concat_arrays([b.n.take(pa.array(j)), a.n.take(pa.array(i))])], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (``word``, ``n``) that are one letter apart, in both directions:
    ``word``, ``near`` and ``near_n``."""
    size = F.char_length("word")
    both = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short"))
    half = F.floor(F.col("short") / 2).cast("int")
    sides = both.select("word", "n", "short", F.explode(F.array(F.lit(True), F.lit(False))).alias("head"))
    part = F.when(F.col("head"), F.left("word", half)).otherwise(F.right("word", F.col("short") - half))
    entries = sides.select(F.xxhash64("short", "head", part).alias("key"), "short", "head", "word", "n", size.cast("long").alias("size"))
    ordered = running_totals(entries, [F.col("short"), F.col("key"), F.col("word")], "size")
    # Words of one block have about the same length.
    block = [F.floor(F.col("size_before") / BLOCK_LETTERS).alias("block"), F.floor(F.log2("short")).alias("kind")]
    entry = F.struct("key", "short", "head", "word", "n").cast(ENTRY)
    blocks = stored(ordered.groupBy(*block).agg(F.array_sort(F.collect_list(entry)).alias("entries"),
                                                F.min(F.struct("short", "key")).alias("first"),
                                                F.max(F.struct("short", "key")).alias("last")), "word-blocks")
    within = blocks.select("entries", F.lit(None).cast(f"array<{ENTRY}>").alias("others"))
    # A key that goes on beyond its block also needs comparing with every later one that holds it.
    of_key = lambda key: F.filter("entries", lambda e: (e["key"] == F.col(key)["key"]) & (e["short"] == F.col(key)["short"]))
    ends = blocks.groupBy(F.col("first").alias("last")).agg(F.max("block").alias("end"))
    onward = (blocks.join(ends, "last").where("end > block")
              .select("last", of_key("last").alias("entries"), F.explode(F.sequence(F.col("block") + 1, F.col("end"))).alias("block")))
    others = blocks.select(F.col("first").alias("last"), "block", of_key("first").alias("others"))
    across = onward.join(others, ["last", "block"]).select("entries", "others")
    return within.unionByName(across).mapInArrow(_compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` leads to.  Each step doubles the way
    that a word has gone."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")),
                       "word-roots")
        if moved.where("on").isEmpty():
            return moved.drop("on")
        ways = moved.drop("on")


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: float = 2) -> DataFrame:
    """Every word of at least ``least_length`` letters and ``least_count`` occurrences in the column ``text`` of ``docs``:
    ``word``, ``n``, ``n_near`` (words one letter apart), ``form`` and ``form_n`` (the commonest of these, if it is
    at least ``times`` as common; ties go to the first in code-point order), and ``root``, where following the
    forms ends: the word itself if it has none.

    Null texts have no words; repeated rows count each time; an empty table gives no words.
    """
    words = stored(count_words(docs, least_length, least_count), "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    often = -F.col("best.n") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(
        "word", "form", "root", "n", "n_near", "form_n")
