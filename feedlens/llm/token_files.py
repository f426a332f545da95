"""Token files: the ids of a corpus in a compact byte-aligned code.

A file is a table of blocks in document order.  In each block, token ids are
replaced by their frequency rank, so that common tokens need one byte.  Rank
bytes and control bytes lie apart: a control byte tells the lengths (1 to 4
bytes) of four consecutive ranks, and numpy decodes a block by table lookup.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import per_worker, work_folder
from feedlens.sources.tables import read_table

END = 0
BLOCK_IDS = 1 << 20
PIECE_BYTES = 2 << 20
KNOWN_WORDS = 1_200_000
KNOWN_IDS = 16_000_000

#: The four lengths that each control byte stands for: two bits each, lowest first, plus one.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> dict[str, bytes]:
    """``ids`` as ``ranked`` (distinct ids, most frequent first), ``control`` and ``data``."""
    count = np.bincount(ids)
    distinct = np.flatnonzero(count)
    ranked = distinct[np.argsort(-count[distinct], kind="stable")]
    rank = np.empty(len(count), np.uint32)
    rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
    values = rank[ids]
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    fours = np.ones(-len(values) % 4 + len(values), np.uint8)
    fours[:len(values)] = size
    control = ((fours.reshape(-1, 4) - 1) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return {"ranked": ranked.astype("<u4").tobytes(), "control": control.tobytes(), "data": data.tobytes()}


def decode_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(size) - size
    packed = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)]).astype(np.uint32)
    values = packed[start]
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        values[longer] |= packed[start[longer] + k] << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[values]


#: Places where this tokenizer always starts a new piece, so that a text can be cut there and its
#: parts encoded one by one: a space or line feed between other characters, and the end of a word.
CUT = "\0"
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
LINE_FEED = r"([\p{L}\p{N}\p{P}\p{S}])\n([\p{L}\p{N}\p{P}\p{S}])"
WORD_END = r"(\p{L})([^\p{L}\s])"
#: A space that may lie beside white space or an edge of the text.
OTHER_SPACE = r"(^|[\s\p{Z}\x{b}\x{1c}-\x{1f}\x{85}]) | ([\s\p{Z}\x{b}\x{1c}-\x{1f}\x{85}]|$)"


def cut_texts(texts: pa.Array, names: list[str]) -> pa.ListArray:
    """Each text as parts that can be encoded one by one.  A text that holds one of
    ``names``, which have ids of their own, stays whole."""
    careful = pc.match_substring_regex(texts, OTHER_SPACE)
    marked = pc.replace_substring(texts, " ", CUT + " ")
    if pc.any(careful).as_py():
        odd = texts.filter(careful).to_pylist()
        marked = pc.replace_with_mask(marked, careful, pa.array([SAFE_SPACE.sub(CUT + " ", t) for t in odd], marked.type))
    marked = pc.replace_substring_regex(marked, LINE_FEED, rf"\1{CUT}\n{CUT}\2".replace(r"\n", "\n"))
    parts = pc.split_pattern(pc.replace_substring_regex(marked, WORD_END, rf"\1{CUT}\2"), CUT)
    whole = pc.match_substring(texts, CUT)
    for name in names:
        whole = pc.or_(whole, pc.match_substring(texts, name))
    if pc.any(whole).as_py():
        return pa.array([[t] if w else p for t, w, p in zip(texts.to_pylist(), whole.to_pylist(), parts.to_pylist())], parts.type)
    return parts


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct part once.

    Ids of up to ``KNOWN_WORDS`` parts, and about ``KNOWN_IDS`` in all, are kept between
    calls; the memory starts afresh when it is full, which costs time but changes no id.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids: list[np.ndarray] = [np.zeros(0, np.uint32)]
        self.sizes: list[np.ndarray] = [np.zeros(0, np.int64)]

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.place) + len(words) > KNOWN_WORDS or len(self.ids[0]) > KNOWN_IDS:
            self.forget()
        new = [w for w in words if w not in self.place]
        for at in range(0, len(new), 50_000):
            some = new[at:at + 50_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.place.update(zip(some, range(len(self.place), len(self.place) + len(some))))
            self.sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            self.ids.append(np.fromiter((i for ids in found for i in ids), np.uint32))
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        parts = cut_texts(texts, self.names)
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        # As byte strings, the ids of each part are copied in one go.
        edges = np.concatenate([[0], np.cumsum(self.sizes[0])]) * 4
        known = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(self.ids[0])])
        _, ends, ids = known.take(pa.array(place)).buffers()
        per_text = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(counts)])] // 4
        return np.frombuffer(ids, np.uint32, per_text[-1]), np.diff(per_text)


def _pieces(column: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, a few at a time: about ``PIECE_BYTES`` or one longer text."""
    texts = column.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, (ends[row - 1] if row else 0) + PIECE_BYTES, side="right"))
        stop = max(row + 1, stop)
        yield texts.slice(row, stop - row)
        row = stop


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``text`` of all rows and write the ids to the new folder ``path`` in
    ascending order of ``doc_id``, each text followed by ``END``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, in the same
    place on every worker.  Null ids come first; rows with the same id follow each
    other in the order of their text hash.  A null text has just the end id.  Other
    columns are left out.  Only a block at a time is held in memory.
    """
    id_type = docs.schema["doc_id"]
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("ids_before", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type.dataType)), T.StructField("sizes", T.ArrayType(T.LongType())),
        *[T.StructField(c, T.BinaryType()) for c in ("ranked", "control", "data")]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(("word-encoder", tokenizer), lambda: WordEncoder(tokenizer))
        part, before, held, names, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            columns = {"part": part, "ids_before": before, "doc_ids": pa.concat_arrays(names).to_pylist(),
                       "sizes": np.concatenate(sizes), **encode_ids(ids)}
            kinds = [pa.int32(), pa.int64(), pa.list_(names[0].type), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(columns.values(), kinds)], names=list(columns))

        for batch in batches:
            row = 0
            for texts in _pieces(batch.column("text")):
                ids, size = encoder.encode(texts)
                ends = np.cumsum(size)
                held.append(np.insert(ids, ends, END))
                sizes.append(size + 1)
                names.append(batch.column("doc_id").slice(row, len(texts)))
                row += len(texts)
                if sum(map(len, held)) >= BLOCK_IDS:
                    yield block()
                    before += sum(map(len, held))
                    held, names, sizes = [], [], []
        if held:
            yield block()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "_hash", "_tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_tie"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers, with the end id) of every document in the files."""
    blocks = spark.read.parquet(path)
    name = blocks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("doc_id", name),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, names, sizes, ranked, control, data = (batch.column(k)[i] for k in range(7))
                sizes = sizes.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ids = decode_ids(ranked.as_py(), control.as_py(), data.as_py(), int(ends[-1])).astype("<u4")
                packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part.as_py(), np.int32)), names.values,
                     pa.array(before.as_py() + ends[:-1]), packed.cast(pa.binary())], names=schema.names)

    amounts = blocks.groupBy("part").agg(F.max(F.col("ids_before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)))
    starts, total = [], 0
    for part, amount in sorted(amounts.collect()):
        starts.append((part, total))
        total += amount
    offsets = spark.createDataFrame(starts, "part int, _before long")
    return (blocks.select("part", "ids_before", "doc_ids", "sizes", "ranked", "control", "data").mapInArrow(decode, schema)
            .join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "ids"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and tell where each
    document lies and what its ids add up to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{work_folder(spark, 'token-files')}/blocks"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
