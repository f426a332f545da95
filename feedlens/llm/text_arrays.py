"""Numpy views of Arrow text columns: word borders and hashes of whole batches
at once, without a Python object per word."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

#: Working arrays take some fifty times this much memory.
CHUNK_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


class Chunk:
    """Some rows of a text column: ``data`` holds their UTF-8 bytes one after the
    other, row ``i`` at ``edges[i]:edges[i + 1]``; a null text is empty."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, first_row: int):
        self.data, self.edges, self.first_row = data, edges, first_row
        self.rows = len(edges) - 1

    @cached_property
    def prefix(self) -> np.ndarray:
        return self.prefix_hash(self.data)

    def prefix_hash(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=out[1:])
        return out

    def span_hash(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal spans hash alike in every chunk."""
        raw = (prefix[end] - prefix[start]) * _powers(_INVERSE, len(prefix))[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def words(self, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, row) of every maximal run of bytes outside ``separator``."""
        inside = ~separator[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edge = self.edges[:-1][self.edges[:-1] < self.edges[1:]]
        opens[edge] = inside[edge]
        last = self.edges[1:][self.edges[:-1] < self.edges[1:]] - 1
        closes[last] = inside[last]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return start, end, self.row_of(start)

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, position, side="right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each row has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.edges[1:]] - total[self.edges[:-1]]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[Chunk]:
    """The column in order, in pieces of whole rows, at most ``rows``, of about
    ``limit`` bytes; a longer text is a piece of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        stop = min(stop, len(column), row + rows)
        yield Chunk(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], row)
        row = stop


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` as it is, in a session that hands texts to Python a few megabytes at a time.
    Spark's own limit counts rows, and texts can be long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def shared_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives tasks ``value``, broadcast together with the code of its class,
    so that executors need no copy of this package."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    kept: list[Any] = []

    def load() -> Any:
        if not kept:
            kept.append(pickle.loads(data.value))
        return kept[0]

    return load


def shingle_hashes(words: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of one row, and the index of
    its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(row[:n] == row[size - 1:])
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9FB21C651E98DF25) + words[k:k + n]
    return mix(out[first]), first
