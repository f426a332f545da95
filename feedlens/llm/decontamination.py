"""Finding benchmark passages in training documents by winnowing.

Every window of ``WINDOW`` words is represented by the smallest hash among the
``GRAM``-word runs inside it.  Two texts that share a whole window therefore
share its fingerprint, while neighbouring windows mostly have the same one, so
few fingerprints per text need joining.  Texts with a common fingerprint are then
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import stored
from feedlens.sources.tables import read_table

WINDOW = 13
GRAM = 5
SHORT_KEYS = 1 << 22   # different short keys of texts, at most some 100 MB in an executor
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters A-Z and a-z, digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body) -> Column:
    """``body`` over ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(WORD), F.lit(0))


def runs(items: Column, size: int, body) -> Column:
    """``body`` of every run of ``size`` consecutive elements."""
    starts = F.when(F.size(items) >= size, F.sequence(F.lit(1), F.size(items) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda i: body(F.slice(items, i, size))), F.array().cast("array<bigint>"))


def window_prints(items: Column) -> Column:
    """The fingerprint of every full window, in order."""
    return let(runs(items, GRAM, F.xxhash64), lambda grams: runs(grams, WINDOW - GRAM + 1, F.array_min))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct window of the items: ``window`` (its words), ``length``,
    ``print`` and ``items`` (ids as strings).  An item of fewer words than a window,
    but not none, is one window, with the hash of all its words as fingerprint."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce(words(F.col("text")), F.array()).alias("w"))
    size = F.least(F.size("w"), F.lit(WINDOW))
    windows = (items.where(F.size("w") > 0).withColumn("length", size)
               .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)))
               .select("item", "length", F.slice("w", F.col("at"), F.col("length")).alias("window")))
    prints = F.when(F.col("length") < WINDOW, F.xxhash64("window")).otherwise(window_prints(F.col("window"))[0])
    return windows.groupBy("length", "window").agg(F.collect_set("item").alias("items")).withColumn("print", prints)


def likely_suspects(text: DataFrame, suspects: DataFrame) -> DataFrame:
    """The rows of ``text`` whose ``text_key`` is among the suspects, and few others.

    Short keys of the suspects fit every executor, however many there are, so a join
    by ``text_key`` afterwards need not shuffle all texts."""
    short = F.pmod(F.xxhash64("text_key"), F.lit(SHORT_KEYS))
    keys = suspects.select(short.alias("short_key")).distinct()
    return text.withColumn("short_key", short).join(F.broadcast(keys), "short_key", "left_semi").drop("short_key")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every distinct text that shares a window with an item: ``text_key``,
    ``n_hit`` (words inside shared windows) and ``item_ids`` (sorted strings)."""
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    short = [r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]

    def prints(items: Column) -> Column:
        """An array of fingerprints for each window length in use."""
        return F.array(window_prints(items), *[runs(items, n, F.xxhash64) for n in short])

    text = docs.select(F.md5("text").alias("text_key"), "text").where("text is not null")
    found = text.select("text_key", F.explode(let(words(F.col("text")), lambda w: F.array_distinct(F.flatten(prints(w))))).alias("print"))
    suspects = stored(found.join(windows.select("print").distinct(), "print", "left_semi")
                      .groupBy("text_key").agg(F.collect_set("print").alias("found")), "suspects")

    again = (likely_suspects(text, suspects).join(suspects, "text_key").dropDuplicates(["text_key"])
             .select("text_key", "found", words(F.col("text")).alias("w")))
    lengths = F.array(*[F.lit(n) for n in [WINDOW, *short]])
    placed = (again.withColumn("p", let(F.col("w"), prints))
              .select("text_key", "found", "w", F.posexplode("p").alias("kind", "p"))
              .select("text_key", "found", "w", F.get(lengths, F.col("kind")).alias("length"), F.posexplode("p").alias("at", "print"))
              .where(F.array_contains("found", F.col("print")))
              .select("text_key", "at", "length", "print", F.slice("w", F.col("at") + 1, F.col("length")).alias("window")))
    # Both sums below need the hits; without a copy, all texts would be shuffled and searched for each.
    hits = stored(placed.join(windows, ["print", "length", "window"]).select("text_key", "at", "length", "items"), "window-hits")
    covered = (hits.select("text_key", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("word"))
               .distinct().groupBy("text_key").agg(F.count("*").alias("n_hit")))
    items = (hits.select("text_key", F.explode("items").alias("item")).distinct()
             .groupBy("text_key").agg(F.array_sort(F.collect_list("item")).alias("item_ids")))
    return covered.join(items, "text_key", "left")


FOUND = ["n_words", "n_hit", "item_ids", "contaminated"]


def _with_hits(docs: DataFrame, benchmark: DataFrame, one_in: int) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, next to the columns ``FOUND``."""
    hits = stored(benchmark_hits(docs, benchmark), "benchmark-hits")
    rows = docs.select(F.struct("*").alias("row"), F.md5("text").alias("text_key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (rows.join(hits, "text_key", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``: whether at
    least one word in ``one_in``, and at least one at all, lies in a shared window.

    A null or empty text has no words and no hits, a null or empty item no
    windows.  Copies of a text are examined once.  Items may repeat; a null
    item id is left out of ``item_ids``.  Columns of these names are replaced.
    """
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in FOUND]
    return _with_hits(docs, benchmark, one_in).select(*own, *FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    return _with_hits(docs, benchmark, one_in).where("not contaminated").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "item_ids")
