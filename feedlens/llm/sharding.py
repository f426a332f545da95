"""Reproducible global shuffle into shards of equal row counts.

Every document has a global row number; a keyed Feistel network permutes the
numbers, and the permuted number gives shard and slot by arithmetic.  Any
worker can compute where row n went, or invert it, without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.ordering import running_totals
from feedlens.llm.text_arrays import mix
from feedlens.sources.tables import read_table

ROUNDS = 4


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """A keyed permutation of 0 .. count - 1.

    The network permutes the next even power of two; a value that lands beyond
    ``count`` is permuted again until it falls within (cycle walking), which
    keeps the mapping one to one.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for step in range(ROUNDS):
            key = np.uint64((seed * ROUNDS + step + 1) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, order: list[Column] | None = None, stretches: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0 .. shards - 1) and ``slot`` (its place there, from
    0 without gaps).  Shard sizes differ by one row at most.

    Rows are numbered in the order of a hash of their values, so the same table
    gives the same shards however its files are laid out; fully equal rows are
    interchangeable.  With an ``order``, such as that of a curriculum, rows are only
    shuffled within each of so many equal ``stretches`` of it, and slots follow the
    order.  Nulls count as values; an empty table stays empty.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    values = [F.col(f"`{c}`") for c, kind in docs.dtypes if c in own and not kind.startswith(("map", "variant"))]
    by = [F.xxhash64(*values, *[v.isNull() for v in values])] if order is None else order
    keys = {f"key{i}": c for i, c in enumerate(by)}
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), *[c.alias(k) for k, c in keys.items()])
    numbered = running_totals(rows, [F.col(k) for k in keys])
    count = numbered.count()
    stretch = max(1, -(-count // stretches))

    @F.pandas_udf("long")
    def place(row_no: pd.Series) -> pd.Series:
        number = row_no.to_numpy()
        part, out = number // stretch, np.empty(len(number), np.int64)
        for k in np.unique(part).tolist():
            start = k * stretch
            out[part == k] = start + permute(number[part == k] - start, min(stretch, count - start), seed + k)
        return pd.Series(out)

    placed = numbered.select("row", place("row_no").alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size and text checksum."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
