"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

Texts whose shingle sets may be similar first meet in clusters, found by MinHash
bands.  Within a cluster, a signature tree finds the links: its nodes hold the
OR-combined token bitmaps and the size range of the sets below them, and two nodes
are only compared further while their bitmaps and sizes allow enough overlap.
Every link is checked on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.ordering import running_totals
from feedlens.llm.text_arrays import LOWER, Chunk, chunks, in_small_batches, mix, shingle_hashes
from feedlens.session import stored
from feedlens.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
#: Two sets of the least similarity miss all bands at most once in 10 ** 9.
MISSED = 1e-9
#: At least so many bands; so many rows in each, or fewer if more than ``HASHES`` were needed in all.
BANDS, ROWS, HASHES = 40, 4, 640
FANOUT = 8
BLOCK = 1000


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, and rows in each, bring sets of that similarity together."""
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    for rows in range(ROWS, 0, -1):
        miss = 1 - (percent / 100) ** rows
        bands = max(BANDS, math.ceil(math.log(MISSED) / math.log(miss))) if miss else BANDS
        if bands * rows <= HASHES:
            break
    return bands, rows


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, sorted, one row after the other, and
    the row edges.  A text of fewer words is one shingle; without words it has none."""
    data = LOWER[chunk.data]
    start, end, row = chunk.words()
    words = chunk.span_hash(chunk.prefix_hash(data), start, end)
    shingles, first = shingle_hashes(words, row, size)
    count = np.bincount(row, minlength=chunk.rows)
    rows, values = [row[first]], [shingles]
    for n in range(1, size):
        few = np.flatnonzero(count == n)
        at = (np.cumsum(count) - count)[few]
        rows.append(few)
        values.append(mix(sum(mix(words[at + k] + np.uint64(n * size + k)) for k in range(n))) if len(few) else np.zeros(0, np.uint64))
    rows, values = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=chunk.rows))])


def _summaries(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` and the ``bands`` of every text."""
    n_bands, n_rows = band_shape(percent)
    seeds = mix(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)) | np.uint64(1)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                values, edges = shingle_sets(chunk, size)
                count = np.diff(edges)
                some = np.flatnonzero(count)
                bands = np.zeros((chunk.rows, n_bands), np.uint64)
                key = np.zeros(chunk.rows, np.uint64)
                if len(some):
                    starts = edges[some]
                    key[some] = mix(np.add.reduceat(mix(values), starts) + count[some].astype(np.uint64))
                    for band in range(n_bands):
                        code = np.full(len(some), band, np.uint64)
                        for seed in seeds[band * n_rows:(band + 1) * n_rows]:
                            code = mix(code + np.minimum.reduceat(values * seed, starts))
                        bands[some, band] = code
                keep = lambda name: batch.column(name).slice(chunk.first_row, chunk.rows)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(chunk.rows + 1) * n_bands, pa.int32()), pa.array(bands.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([keep("doc_id"), keep("text_key"), pa.array(count), pa.array(key.view(np.int64)), lists],
                                                 names=["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(summarize, f"doc_id {kind}, text_key long, n_shingles long, set_key long, bands array<long>")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


class Groups:
    """Union-find over numbered sets."""

    def __init__(self, home: np.ndarray):
        self.home = home.copy()

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.home[a], self.home[b]))
        self.home[self.home == high] = low


def tree_links(sets: list[np.ndarray], home: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similarities of ``percent`` connect, leaving out
    pairs that other links or equal numbers in ``home`` connect already."""
    groups, links = Groups(np.unique(home, return_inverse=True)[1]), []

    def compare(a: int, b: int) -> None:
        if groups.home[a] != groups.home[b] and similar(sets[a], sets[b], percent):
            groups.join(a, b)
            links.append((a, b))

    # Neighbours in the order of the sets are the likeliest links, and spare most others.
    for i in range(len(sets) - 1):
        compare(i, i + 1)
    size = np.array([len(s) for s in sets])
    bits = 1 << int(np.clip(np.ceil(np.log2(4 * size.max())), 9, 16))
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, s in enumerate(sets):
        np.bitwise_or.at(maps[i], (s % np.uint64(bits) >> np.uint64(6)).astype(np.int64), np.uint64(1) << (s & np.uint64(63)))
    # A set overlaps another in at most its common bits plus the tokens that share a bit.
    levels = [(maps, size, size, size - np.bitwise_count(maps).sum(1), groups.home, groups.home)]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        combine = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(f.reduceat(x, starts, axis=0) for f, x in zip(combine, levels[-1])))
    left = right = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        node, low, high, shared, least, most = levels[depth]
        keep = (left <= right) & ~((least[left] == most[left]) & (least[right] == most[right]) & (least[left] == least[right]))
        keep &= (100 * high[left] >= percent * low[right]) & (100 * high[right] >= percent * low[left])
        left, right = left[keep], right[keep]
        common = np.concatenate([np.zeros(0, np.int64), *[
            np.bitwise_count(node[left[i:i + 4096]] & node[right[i:i + 4096]]).sum(1) for i in range(0, len(left), 4096)]])
        most_shared = common + np.minimum(shared[left], shared[right])
        keep = most_shared * (100 + percent) >= percent * (low[left] + low[right])
        left, right = left[keep], right[keep]
        if depth:
            below = len(levels[depth - 1][0])
            one, two = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            left, right = ((left[:, None] * FANOUT + one).ravel(), (right[:, None] * FANOUT + two).ravel())
            inside = (left < below) & (right < below)
            left, right = left[inside], right[inside]
    for a, b in zip(left.tolist(), right.tolist()):
        compare(a, b)
    return links


def _links_within(rows: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Links among the sets that share the values of ``by``; ``rows`` has set_key, place,
    shingles and home (equal where earlier links connect sets)."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("set_key", "ascending")])
        keys = table["set_key"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        found = tree_links(sets, table["home"].to_numpy(), percent)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})

    return rows.select(*by, "set_key", "place", "shingles", "home").groupBy(*by).applyInArrow(find, "a long, b long")


def _with_sets(texts: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """``chosen`` (with set_key and text_key) and the ``shingles`` of each set."""
    rows = texts.join(chosen, "text_key").dropDuplicates(["text_key"])
    rest = [c for c in chosen.columns if c != "text_key"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                values, edges = shingle_sets(chunk, size)
                packed = pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                kept = [batch.column(c).slice(chunk.first_row, chunk.rows) for c in rest]
                yield pa.RecordBatch.from_arrays([*kept, packed], names=[*rest, "shingles"])

    schema = chosen.select(*rest, F.lit(b"").alias("shingles")).schema
    return rows.select("text", *rest).mapInArrow(read, schema)


def _links_across(sets: DataFrame, percent: int) -> DataFrame:
    """Links within clusters of several blocks.

    Blocks that overlap half of two neighbours come first: they connect a large group
    of similar texts along a chain.  Then the blocks are the upper nodes of the tree: a
    pair of blocks is opened only if it holds different groups of compatible sizes.
    """
    inner = _links_within(sets, ["cluster", "block"], percent)
    shifted = sets.withColumn("block", F.floor((F.col("row_no") + BLOCK // 2) / BLOCK))
    links = stored(inner.unionByName(_links_within(shifted, ["cluster", "block"], percent)), "near-links")
    home = connected_components(links)
    known = (sets.drop("home").join(home.withColumnsRenamed({"node": "set_key", "component": "home"}), "set_key", "left")
             .withColumn("home", F.coalesce("home", "set_key")))
    nodes = stored(known.groupBy("cluster", "block").agg(
        F.min("home").alias("least"), F.max("home").alias("most"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high")), "near-nodes")
    pairs = (nodes.alias("l").join(nodes.alias("r"), "cluster").where("l.block < r.block")
             .where("not (l.least = l.most and r.least = r.most and l.least = r.least)")
             .where(f"100 * l.high >= {percent} * r.low and 100 * r.high >= {percent} * l.low")
             .select("cluster", F.col("l.block").alias("one"), F.col("r.block").alias("two"), F.explode(F.array("l.block", "r.block")).alias("block")))
    return links.unionByName(_links_within(known.join(pairs, ["cluster", "block"]), ["cluster", "one", "two"], percent))


def group_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles`` and ``group_key`` of every row.

    Two texts are linked if their sets of ``size``-word shingles (A-Z in lower case) have
    at least ``percent`` per cent in common, and rows that links connect, directly or in
    steps, share a group key.  Equal sets are examined once.  A text without words, or a
    null, has no shingles, and its ``group_key`` is null: it is linked with nothing.
    """
    texts = in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    summary = stored(_summaries(texts, size, percent), "shingle-summaries")
    distinct = summary.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("n_shingles").alias("n_shingles"), F.min(F.struct("text_key", "bands")).alias("t"))
    banded = distinct.select("set_key", F.explode("t.bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("set_key").alias("b")).where("n > 1").select("band", "b")
    clusters = connected_components(banded.join(meeting, "band").where("set_key != b").select(F.col("set_key").alias("a"), "b").distinct())

    members = (distinct.join(clusters.withColumnsRenamed({"node": "set_key", "component": "cluster"}), "set_key")
               .select("set_key", "cluster", "n_shingles", "t.text_key", F.get("t.bands", F.lit(0)).alias("place"), F.col("set_key").alias("home")))
    members = stored(members, "near-members")
    large = members.groupBy("cluster").count().where(F.col("count") > BLOCK).select("cluster")
    small = members.join(large, "cluster", "left_anti")
    links = _links_within(_with_sets(texts.select("text_key", "text"), small, size), ["cluster"], percent)
    large = stored(large, "large-clusters")
    if not large.isEmpty():
        numbered = running_totals(members.join(large, "cluster"), [F.col("cluster"), F.col("place"), F.col("n_shingles")])
        blocks = numbered.withColumn("block", F.floor(F.col("row_no") / BLOCK))
        sets = stored(_with_sets(texts.select("text_key", "text"), blocks, size), "near-sets")
        links = links.unionByName(_links_across(sets, percent))
    groups = stored(connected_components(links).withColumnsRenamed({"node": "set_key", "component": "group_key"}), "near-groups")
    return (summary.join(groups, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("group_key", "set_key")).alias("group_key")))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest ``doc_id``
    stays (null last; then the smaller text hash), with its columns unchanged.  Texts
    without words all stay."""
    groups = stored(group_near_duplicates(docs, percent, size), "near-duplicates")
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(rank).alias("r")).select(
        F.col("r.doc_id").alias("_id"), F.col("r.text_key").alias("_text"))
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("_key"))
    without = groups.where("group_key is null").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    match = F.expr("doc_id <=> _id and _key = _text")
    one = keyed.join(first, match).dropDuplicates(["doc_id", "_key"])
    return one.unionByName(keyed.join(without, match)).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest ``doc_id``."""
    groups = stored(group_near_duplicates(read_table(spark, data_dir, "documents"), PERCENT, SHINGLE), "near-duplicates")
    names = groups.where("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("least"))
    return groups.join(names, "group_key", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
