"""Class-based bigram language model after Brown et al.

Words belong to classes.  The probability of a text is the product of how likely
each class follows the class before and how likely the class utters the word.  The
exchange algorithm finds the classes: it moves one word type at a time to where
the class bigrams explain the corpus best.  It runs on the most frequent words and on
word endings; from there, every word of the corpus moves to the class that suits its own
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.text_arrays import LOWER, Chunk, chunks, in_small_batches, mix, shared_value
from feedlens.session import stored
from feedlens.sources.tables import read_table

CLASSES = 48
SWEEPS = 12
#: Where clustering starts: the most frequent words are word types of their own, the others
#: are grouped by their last two bytes.
OWN_TYPES = 640
ENDINGS = 384
#: How often every word may then move to a better class.
MOVES = 2
#: Word counts and classes held by every task: at most this many, the most frequent ones.
HELD = 1 << 19
UNSEEN = 0.1
LOW = np.uint64(1023)
END = np.int64(ENDINGS)
#: Stands for the class of a word that a task does not hold.
OPEN = 255
#: Neighbours are added up for so many tokens at a time, and for words with about so many tokens in one group.
TOKENS_AT_ONCE = 1_000_000
TOKENS_A_GROUP = 2_000_000


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Word ids in text order, with an end after each text, and their rows.  The low
    ten bits of an id tell the word's ending, the others are its hash."""
    data = LOWER[chunk.data]
    start, end, row = chunk.words()
    last = data[end - 1].astype(np.uint64) << np.uint64(8) | np.where(end - start > 1, data[np.maximum(end - 2, 0)], 0).astype(np.uint64)
    word = (chunk.span_hash(chunk.prefix_hash(data), start, end) & ~LOW | mix(last) % np.uint64(ENDINGS)).view(np.int64)
    ends = np.cumsum(np.bincount(row, minlength=chunk.rows))
    return np.insert(word, ends, END), np.insert(row, ends, np.arange(chunk.rows))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all ``text``; each task adds up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for chunk in chunks(batch.column("text")):
                held.append(tokens(chunk)[0])
                size += len(held[-1])
                if size > 2_000_000:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    return in_small_batches(texts).select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _weighted_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for every word type, given how often each type follows each other.

    Types start in classes by rank, then move in turn to the class that raises the
    likelihood of the class bigrams most, until a sweep moves none.
    """
    log = _weighted_log
    kinds = len(pairs)
    amount = pairs.sum(1) + pairs.sum(0)
    order = np.argsort(-amount, kind="stable")
    home = np.empty(kinds, np.int64)
    home[order] = np.arange(kinds) % classes
    one = np.eye(classes)[home]
    table = one.T @ pairs @ one
    for _ in range(sweeps):
        moved = 0
        for w in order[amount[order] > 0]:
            after = np.bincount(home, pairs[w], classes)
            before = np.bincount(home, pairs[:, w], classes)
            old, self = home[w], pairs[w, w]
            after[old] -= self
            before[old] -= self
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self
            # Gain of joining class k: its row and column grow, and so do its totals.
            rows = log(table + after) - log(table)
            columns = log(table + before[:, None]) - log(table)
            corner = np.diagonal(table)
            gain = rows.sum(1) + columns.sum(0) - np.diagonal(rows) - np.diagonal(columns)
            gain += log(corner + after + before + self) - log(corner)
            for total, more in ((table.sum(1), after.sum() + self), (table.sum(0), before.sum() + self)):
                gain -= log(total + more) - log(total)
            new = int(np.argmax(gain))
            table[new] += after
            table[:, new] += before
            table[new, new] += self
            home[w] = new
            moved += new != old
        if not moved:
            break
    return home


@dataclass
class ClassModel:
    """``word`` (sorted), ``count`` and ``group`` (class) hold the most frequent words, and
    the table ``classes`` has ``word``, ``n`` and ``class`` of all.  ``own`` is a word's own type
    at the start of clustering, or -1 if it goes by its ending; ``unseen`` has the classes of
    endings, for words that the corpus lacks."""

    word: np.ndarray
    count: np.ndarray
    own: np.ndarray
    train_tokens: int
    distinct: int
    group: np.ndarray | None = None
    unseen: np.ndarray | None = None
    follow: np.ndarray | None = None
    utter: np.ndarray | None = None
    classes: DataFrame | None = None

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among those held, and whether it is there."""
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return at, self.word[at] == words

    def types(self, words: np.ndarray, at: np.ndarray, held: np.ndarray) -> np.ndarray:
        own = np.where(held, self.own[at], -1)
        return np.where(own >= 0, own, OWN_TYPES + (words & np.int64(1023)))


def _held_words(vocabulary: DataFrame) -> ClassModel:
    """All words above the least count that at most ``HELD`` words reach."""
    sizes = vocabulary.groupBy("n").count().collect()
    total, words, least = sum(r[0] * r[1] for r in sizes), 0, 1 << 62
    for n, many in sorted(map(tuple, sizes), reverse=True):
        words += many
        if words > HELD:
            break
        least = n
    held = vocabulary.where(F.col("n") >= least).toArrow()
    word, count = (held.column(c).to_numpy().astype(np.int64) for c in ("word", "n"))
    order = np.argsort(word)
    word, count = word[order], count[order]
    own = np.full(len(word), -1)
    top = np.lexsort((word, -count))[:OWN_TYPES]
    own[top] = np.arange(len(top))
    return ClassModel(word, count, own, total, sum(r[1] for r in sizes))


def _links(texts: DataFrame, model: ClassModel) -> DataFrame:
    """What clustering needs to know of the texts at its start.  With ``side`` 0, the pair of
    types ``a`` occurs ``b`` times.  With 1 or 2, the word ``a`` stands once before or after
    ``b``, a word that the model does not hold."""
    shared = shared_value(texts.sparkSession, model)
    kinds = OWN_TYPES + 1024

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(kinds * kinds, np.int64)
        rows = lambda a, b, side: pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(np.full(len(a), side, np.int32))], names=["a", "b", "side"])
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                word = tokens(chunk)[0]
                at, held = shared().find(word)
                kind = shared().types(word, at, held)
                pair, n = np.unique(np.roll(kind, 1) * kinds + kind, return_counts=True)
                pairs[pair] += n
                rare = np.flatnonzero(~held)
                yield rows(word[rare - 1], word[rare], 1)
                yield rows(word[(rare + 1) % len(word)], word[rare], 2)
        pair = np.flatnonzero(pairs)
        yield rows(pair, pairs[pair], 0)

    return texts.select("text").mapInArrow(count, "a long, b long, side int")


def _sums_by_word(word: np.ndarray, kind: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """The columns of ``_neighbours`` for the words of one group.  ``kind`` is the class after a
    word, the class before it, or its own class, in this order.  Only counts above 0 take memory:
    most words stand beside few classes."""
    kinds = 3 * CLASSES
    words, at = np.unique(word, return_inverse=True)
    place, at = np.unique(at * kinds + kind, return_inverse=True)
    n, (at, kind) = np.bincount(at, n).astype(np.int64), np.divmod(place, kinds)
    known, beside, after = kind >= 2 * CLASSES, kind < 2 * CLASSES, kind < CLASSES
    own = np.zeros(len(words), np.uint8)
    own[at[known]] = kind[known] - 2 * CLASSES
    follow = np.bincount(own[at[after]].astype(np.int64) * CLASSES + kind[after], n[after], CLASSES * CLASSES)
    return words, own, (at * 2 * CLASSES + kind)[beside], n[beside], follow


def _neighbours(texts: DataFrame, links: DataFrame, classes: DataFrame, model: ClassModel) -> DataFrame:
    """How often each class stands after and before each word, for a group of words a row:
    ``words``, their classes ``own``, and the counts ``n`` at ``place`` in a table with a row
    for each word.  ``follow`` adds up how often classes follow the group's classes."""
    shared = shared_value(texts.sparkSession, model)
    groups = np.uint64(1 + model.train_tokens // TOKENS_A_GROUP)
    kinds = 3 * CLASSES
    names = ["part", "word", "kind", "n"]

    def packed(word: np.ndarray, kind: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        part = ((word.view(np.uint64) >> np.uint64(20)) % groups).astype(np.min_scalar_type(groups))
        order = np.argsort(part, kind="stable")
        part, first = np.unique(part[order], return_index=True)
        columns = [np.split(x[order], first[1:]) for x in (word, kind.astype(np.uint8), n.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int64)), *[pa.array([x.tobytes() for x in c[:len(part)]], pa.binary()) for c in columns]], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, found, rare, size = shared(), [], [], 0

        def summed() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(found), return_counts=True)
            others, at = np.unique(np.concatenate([w for w, _ in rare]), return_inverse=True)
            more, times = np.unique(at * kinds + np.concatenate([k for _, k in rare]), return_counts=True)
            return packed(np.concatenate([m.word[key // kinds], others[more // kinds]]),
                          np.concatenate([key % kinds, more % kinds]), np.concatenate([n, times]))

        for batch in batches:
            for chunk in chunks(batch.column("text")):
                word = tokens(chunk)[0]
                at, held = m.find(word)
                group = np.where(held, m.group[at], OPEN)
                for beside, first in ((np.roll(group, -1), 0), (np.roll(group, 1), CLASSES)):
                    known = beside != OPEN
                    here, other = known & held, known & ~held
                    found.append(at[here] * kinds + beside[here] + first)
                    rare.append((word[other], beside[other] + first))
                size += len(word)
                if size > TOKENS_AT_ONCE:
                    yield summed()
                    found, rare, size = [], [], 0
        if size:
            yield summed()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(i).to_numpy() for i in range(2)])
            size += batch.num_rows
            if size > TOKENS_AT_ONCE:
                yield packed(*map(np.concatenate, zip(*held)), np.ones(size))
                held, size = [], 0
        if size:
            yield packed(*map(np.concatenate, zip(*held)), np.ones(size))

    def add_up(table: pa.Table) -> pa.Table:
        columns = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in zip(names[1:], (np.int64, np.uint8, np.uint32)))
        *sums, follow = _sums_by_word(*columns)
        return pa.table({**{c: [x.tobytes()] for c, x in zip(("words", "own", "place", "n"), sums)}, "follow": [follow]})

    open_links = (links.where("side > 0").join(classes.select("word", "class"), F.col("b") == F.col("word"))
                  .select(F.col("a").alias("word"), (F.col("class") + F.when(F.col("side") == 2, CLASSES).otherwise(0)).alias("kind")))
    flat = open_links.unionByName(classes.select("word", (F.col("class") + 2 * CLASSES).alias("kind")))
    schema = "part long, word binary, kind binary, n binary"
    rows = texts.select("text").mapInArrow(count, schema).unionByName(flat.mapInArrow(pack, schema))
    return rows.groupBy("part").applyInArrow(add_up, "words binary, own binary, place binary, n binary, follow array<double>")


def _best_classes(neighbours: DataFrame, table: np.ndarray) -> DataFrame:
    """``word``, ``n`` and the ``class`` under which each word's neighbours are likeliest, given
    how often each class follows each other."""
    log = np.log(table + 0.5)
    suits = np.concatenate([log.T - np.log(table.sum(1) + 0.5 * CLASSES), log - np.log(table.sum(0) + 0.5 * CLASSES)])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, place, n = (np.frombuffer(row[c], np.int64) for c in ("words", "place", "n"))
                beside = np.bincount(place, n, len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.array(beside[:, :CLASSES].sum(1).astype(np.int64)),
                     pa.array((beside @ suits).argmax(1).astype(np.int32))], names=["word", "n", "class"])

    return neighbours.select("words", "place", "n").mapInArrow(choose, "word long, n long, class int")


def fit_class_model(texts: DataFrame, vocabulary: DataFrame) -> ClassModel:
    """Fit classes, their bigrams and the size of their vocabularies on all of ``texts``,
    whose words ``vocabulary`` counts.

    Every word moves to its best class at most ``MOVES`` times, all at once, as long as that
    makes the class bigrams likelier.  The driver and each task hold the most frequent words
    (at most ``HELD``) and a table of word types (about a thousand squared), whatever the
    size of the corpus; classes of the other words are joined, and none of them is hot.
    """
    model = _held_words(vocabulary)
    least = int(model.count.min())
    kinds = OWN_TYPES + 1024
    links = stored(_links(texts, model), "word-links")
    counted = links.where("side = 0").groupBy("a").agg(F.sum("b").alias("n")).toArrow()
    pairs = np.zeros(kinds * kinds)
    pairs[counted.column("a").to_numpy()] = counted.column("n").to_numpy()
    home = exchange(pairs.reshape(kinds, kinds))
    model.unseen = home[OWN_TYPES:]
    shared = shared_value(texts.sparkSession, model)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy()
            kind = home[shared().types(word, *shared().find(word))]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(kind.astype(np.int32))], names=["word", "n", "class"])

    classes = stored(vocabulary.select("word", "n").mapInArrow(start, "word long, n long, class int"), "word-classes")
    best = -np.inf
    for move in range(MOVES + 1):
        held = classes.where(F.col("n") >= least).select("word", "class").toArrow()
        group = held.column("class").to_numpy()[np.argsort(held.column("word").to_numpy())].astype(np.int64)
        neighbours = stored(_neighbours(texts, links, classes, replace(model, group=group, classes=None)), "word-neighbours")
        table = np.zeros(CLASSES * CLASSES)
        for pair, n in neighbours.select(F.posexplode("follow")).groupBy("pos").agg(F.sum("col")).collect():
            table[pair] = n
        table = table.reshape(CLASSES, CLASSES)
        likely = _weighted_log(table).sum() - _weighted_log(table.sum(1)).sum() - _weighted_log(table.sum(0)).sum()
        if likely <= best:
            break
        best, model.group, model.classes, follow = likely, group, classes, table + 0.5
        if move < MOVES:
            classes = stored(_best_classes(neighbours, table), "word-classes")
    model.follow = np.log10(follow / follow.sum(1, keepdims=True))
    spoken, known = np.zeros(CLASSES), np.zeros(CLASSES)
    for group, n, many in model.classes.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        spoken[group], known[group] = n, many
    model.utter = -np.log10(spoken + UNSEEN * (known + 1))
    return model


def score_texts(docs: DataFrame, model: ClassModel, vocabulary: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` (log10
    probability under smoothed word counts), ``score`` (under the class model) and
    ``perplexity``.

    Counts and classes of words that the model does not hold are joined from ``vocabulary``
    and the model's table; each of them is rare there, so no key is hot.  A null text has
    just its end.
    """
    shared = shared_value(docs.sparkSession, replace(model, classes=None))
    flat = -float(np.log10(model.train_tokens + UNSEEN * (model.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, place = shared(), TaskContext.get().partitionId() << 40
        for batch in batches:
            others = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            for chunk in chunks(batch.column("text")):
                word, row = tokens(chunk)
                at, seen = m.find(word)
                held = np.where(seen, np.log10(m.count[at] + UNSEEN), 0)
                group = np.where(seen, m.group[at], OPEN).astype(np.uint8)
                sums = [np.bincount(row, x, chunk.rows) for x in (seen, held)]
                size = np.bincount(row, minlength=chunk.rows)
                rare = np.bincount(row[~seen], minlength=chunk.rows)
                edges = pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32))
                ends = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(chunk.first_row, chunk.rows) for c in others],
                     pa.array(np.arange(place, place + chunk.rows)), pa.array(size), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.Array.from_buffers(pa.binary(), chunk.rows, [None, ends, pa.py_buffer(group)]),
                     pa.ListArray.from_arrays(edges, pa.array(word[~seen]))],
                    names=names)
                place += chunk.rows

    rest = docs.drop("text").schema.fields
    kinds = {"_row": "long", "n_tokens": "long", "_known": "long", "_held": "double", "_classes": "binary", "_rare": "array<long>"}
    schema = docs.drop("text").select("*", *[F.lit(None).cast(k).alias(n) for n, k in kinds.items()]).schema
    names = [*[f.name for f in rest], *kinds]
    part = stored(docs.select(*[f.name for f in rest], "text").mapInArrow(score, schema), "scored-texts")
    least = int(model.count.min())
    words = vocabulary.where(F.col("n") < least).join(model.classes.where(F.col("n") < least).select("word", "class"), "word")
    known = F.coalesce(F.col("n"), F.lit(0))
    unseen = F.get(F.array(*[F.lit(int(c)) for c in model.unseen]), (F.col("word").bitwiseAND(1023)).cast("int"))
    found = (part.select("_row", F.posexplode("_rare").alias("at", "word")).join(words, "word", "left").groupBy("_row")
             .agg(F.count_if(known > 0).alias("_more"), F.sum(F.log10(known + UNSEEN)).alias("_log"),
                  F.array_sort(F.collect_list(F.struct("at", F.coalesce("class", unseen).alias("class")))).alias("_found")))

    def add_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared()
        end = m.group[m.find(np.array([END]))[0][0]]
        for batch in batches:
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n in ("_classes", "_found", "n_tokens")}
            size = column["n_tokens"].to_numpy()
            group = np.frombuffer(b"".join(column["_classes"].to_pylist()), np.uint8).copy()
            group[group == OPEN] = column["_found"].flatten().field("class").to_numpy()
            previous = np.roll(group, 1)
            previous[np.cumsum(size) - size] = end
            row = np.repeat(np.arange(len(size)), size)
            total = np.bincount(row, m.follow[previous, group] + m.utter[group], len(size))
            kept = [batch.column(i) for i, n in enumerate(batch.schema.names) if n not in ("_classes", "_found")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(total)], names=[*[n for n in batch.schema.names if n not in ("_classes", "_found")], "_class_score"])

    joined = part.drop("_rare").join(found, "_row", "left")
    scored = joined.mapInArrow(add_classes, joined.drop("_classes", "_found").withColumn("_class_score", F.lit(0.0)).schema)
    counts = F.col("_held") + F.coalesce("_log", F.lit(0.0))
    return (scored.withColumn("n_known", F.col("_known") + F.coalesce("_more", F.lit(0)))
            .withColumn("base_score", counts + F.col("n_tokens") * flat).withColumn("score", counts + F.col("_class_score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
            .drop("_row", "_known", "_held", "_class_score", "_more", "_log"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    learn = docs.where(~held_out)
    vocabulary = stored(count_words(learn), "word-counts")
    model = fit_class_model(learn, vocabulary)
    return score_texts(docs.withColumn("held_out", held_out), model, vocabulary).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
