"""Removing long byte strings that occur earlier in the corpus.

Only the first ``LENGTH`` bytes of each suffix matter here, which bounds the suffix
sort.  A difference cover picks a ninth of all byte positions so that any two equal
strings have some picked position at the same distance from their starts.  Sorting
the short blocks at picked positions names them repeated or unique.  Only suffixes
near a repeated block can repeat as a whole; they are sorted by their first
``LENGTH`` bytes, neighbours are compared, and all but the earliest are removed.

Sorting happens by 64-bit hashes in buckets.  Texts stay in place, in parts of a few
megabytes in document order; what travels are sorted hash lists and the answer bits.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.text_arrays import Chunk, chunks
from feedlens.session import stored, work_folder
from feedlens.sources.tables import read_table

LENGTH = 100
#: Every number from 0 to 72 is the difference of two of these, modulo 73.
COVER = np.array([1, 2, 4, 8, 16, 32, 37, 55, 64])
CYCLE = 73
PART_BYTES = 4 << 20
LISTS = "part int, bucket int, size int, planes binary"
BITS = "part int, bucket int, size int, earlier binary, later binary"


def pack(part: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Sorted distinct keys as one row per bucket: steps between keys, stored byte by
    byte of equal weight, so that the many zero bytes compress well."""
    width = (1 << 64) // buckets + 1
    edges = np.searchsorted(keys, np.array([b * width for b in range(buckets)], np.uint64)).tolist() + [len(keys)]
    rows = []
    for bucket, (low, high) in enumerate(zip(edges, edges[1:])):
        if high > low:
            steps = np.diff(keys[low:high], prepend=np.uint64(bucket * width))
            rows.append((part, bucket, high - low, steps.view(np.uint8).reshape(-1, 8).T.tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    kinds = {"part": pa.int32(), "bucket": pa.int32(), "size": pa.int32(), "planes": pa.binary()}
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})


def find_shared(lists: DataFrame, buckets: int) -> DataFrame:
    """For each key of each list: do earlier parts have it, and later ones?"""
    width = (1 << 64) // buckets + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        bucket = np.uint64(table["bucket"][0].as_py() * width)
        sizes = table["size"].to_numpy()
        keys = np.concatenate([np.cumsum(np.frombuffer(p.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)
                               for p in table["planes"]]) + bucket
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        earlier, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        earlier[order[1:]], later[order[:-1]] = same, same
        ends = np.cumsum(sizes)
        bits = lambda flags: pa.array([np.packbits(flags[e - n:e]).tobytes() for e, n in zip(ends, sizes)], pa.binary())
        return table.select(["part", "bucket", "size"]).append_column("earlier", bits(earlier)).append_column("later", bits(later))

    return lists.groupBy("bucket").applyInArrow(compare, BITS)


def unpack(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The answers for all keys of a part, in key order."""
    answers = answers.sort_by("bucket")
    read = lambda name: np.concatenate([np.zeros(0, bool), *[
        np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n.as_py()).astype(bool)
        for b, n in zip(answers[name], answers["size"])]])
    return read("earlier"), read("later")


def _texts(table: pa.Table) -> Chunk:
    """All texts of a part in document order, as one run of bytes."""
    column = table["text"].combine_chunks()
    return next(chunks(column, limit=1 << 62), Chunk(np.zeros(0, np.uint8), np.zeros(1, np.int64), 0))


def _ordered(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("_hash", "ascending")])


def _string_hashes(chunk: Chunk, start: np.ndarray, length: int) -> np.ndarray:
    return chunk.span_hash(chunk.prefix, start, start + length)


def _sampled(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the blocks at picked positions of every text.  The hash keeps 40
    bits: blocks that collide only add suffixes to compare."""
    block = LENGTH - CYCLE + 1
    picked = np.concatenate([np.zeros(0, np.int64), *[np.arange(c, n, CYCLE) + e for e, n in zip(chunk.edges, np.diff(chunk.edges) - block + 1) for c in COVER if c < n]])
    return picked, _string_hashes(chunk, picked, block) >> np.uint64(24) << np.uint64(24)


def _text_hashes(chunk: Chunk) -> np.ndarray:
    """Hash of each whole text, apart from block hashes by its lowest bit."""
    return chunk.span_hash(chunk.prefix, chunk.edges[:-1], chunk.edges[1:]) | np.uint64(1)


def _seen(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Flags keys that an earlier part has (``earlier`` tells for each distinct key) or
    that stand before in this one."""
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    flags = earlier[place]
    again = np.ones(len(keys), bool)
    again[first] = False
    return flags | again


def _suffixes(chunk: Chunk, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which texts copy an earlier one, and the starts in the others whose string may repeat."""
    picked, blocks = _sampled(chunk)
    whole = _text_hashes(chunk)
    keys, place, count = np.unique(np.concatenate([whole, blocks]), return_inverse=True, return_counts=True)
    earlier, later = unpack(answers)
    copy = _seen(whole, earlier[(keys & np.uint64(1)) == 1])
    again = (earlier | later | (count > 1))[place[len(whole):]]
    near = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(near, np.maximum(picked[again] - CYCLE + 1, 0), 1)
    np.add.at(near, picked[again] + 1, -1)
    start = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    row = chunk.row_of(start)
    return copy, start[(start + LENGTH <= chunk.edges[row + 1]) & ~copy[row]]


def _remove(chunk: Chunk, copy: np.ndarray, start: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Flags the bytes that some repeated string covers."""
    cover = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(cover, start[repeated], 1)
    np.add.at(cover, start[repeated] + LENGTH, -1)
    long = np.diff(chunk.edges) >= LENGTH
    return (np.cumsum(cover)[:-1] > 0) | np.repeat(copy & long, np.diff(chunk.edges))


def _parts(docs: DataFrame, text_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with ``part``: a number that grows with doc_id, for about equal amounts of
    text.  The borders come from a sample, which changes no result; a doc_id that very
    many rows share is divided by text hash."""
    parts = max(1, -(-text_bytes // PART_BYTES))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"))
    share = min(1.0, parts * 200 / max(1, text_bytes / 1000))
    sample = keyed.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("i"), "_hash", F.octet_length("text").alias("n")).sample(share, seed=1)
    rows = sample.where("n > 0").toPandas().sort_values(["i", "_hash"])
    amount = rows["n"].cumsum().to_numpy()
    cut = np.unique(np.searchsorted(amount, np.arange(1, parts) * (amount[-1] / parts))) if len(rows) else []
    ids, hashes = rows["i"].to_numpy()[cut], rows["_hash"].to_numpy()[cut]

    @F.arrow_udf("int")
    def place(doc_id: pa.Array, text_hash: pa.Array) -> pa.Array:
        doc_id, text_hash = doc_id.fill_null(-(1 << 63)).to_numpy(), text_hash.to_numpy()
        low, high = np.searchsorted(ids, doc_id, "left"), np.searchsorted(ids, doc_id, "right")
        for at in np.unique(low[high > low]):
            rows = np.flatnonzero((low == at) & (high > low))
            low[rows] += np.searchsorted(hashes[at:high[rows[0]]], text_hash[rows], "right")
        return pa.array(low.astype(np.int32))

    return keyed.withColumn("part", place("doc_id", "_hash")), len(ids) + 1


def remove_repeated_spans(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts earlier:
    in a document with a smaller ``doc_id`` (an integer) or before it in the same one.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, if asked for, ``kept``: the remaining bytes.  Strings are judged
    on the input and never cross documents.  Null ids come first; of rows with the same
    id, the one with the smaller text hash.  A null text is empty.  Other columns are
    left out.
    """
    spark = docs.sparkSession
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    placed, parts = _parts(docs, total)
    files = min(parts, 10_000)
    name = f"texts_in_order_{uuid.uuid4().hex[:12]}"
    (placed.repartition(files, "part").write.bucketBy(files, "part").option("compression", "zstd")
     .option("path", f"{work_folder(spark, 'texts-in-order')}/rows").saveAsTable(name))
    texts = spark.table(name)
    buckets = max(1, parts // 2)

    def name_blocks(table: pa.Table) -> pa.Table:
        chunk = _texts(_ordered(table))
        return pack(table["part"][0].as_py(), np.unique(np.concatenate([_sampled(chunk)[1], _text_hashes(chunk)])), buckets)

    def sort_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _texts(_ordered(table))
        _, start = _suffixes(chunk, answers)
        return pack(table["part"][0].as_py(), np.unique(_string_hashes(chunk, start, LENGTH)), buckets)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _ordered(table)
        chunk = _texts(table)
        of_blocks = answers.filter(answers["step"].to_numpy() == 0)
        copy, start = _suffixes(chunk, of_blocks)
        earlier, _ = unpack(answers.filter(answers["step"].to_numpy() == 1))
        gone = _remove(chunk, copy, start, _seen(_string_hashes(chunk, start, LENGTH), earlier))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edge = chunk.edges[:-1][chunk.edges[:-1] < chunk.edges[1:]]
        opens[edge] = gone[edge]
        kept = [chunk.data[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.edges, chunk.edges[1:])]
        out = {"doc_id": table["doc_id"].combine_chunks(), "n_bytes": np.diff(chunk.edges), "n_removed": chunk.per_row(gone),
               "n_spans": chunk.per_row(opens), "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
        return pa.table(out | ({"kept": pa.array(kept, pa.binary())} if keep_text else {}))

    blocks = stored(find_shared(texts.groupBy("part").applyInArrow(name_blocks, LISTS), buckets), "repeated-blocks")
    suffixes = texts.groupBy("part").cogroup(blocks.groupBy("part")).applyInArrow(sort_suffixes, LISTS)
    strings = stored(find_shared(suffixes, buckets), "repeated-strings")
    answers = blocks.withColumn("step", F.lit(0)).unionByName(strings.withColumn("step", F.lit(1)))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    result = stored(texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, schema), "kept-texts")
    spark.sql(f"DROP TABLE {name}")
    return result


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier ones."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"), keep_text=False)
