"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes linearly over training.  Its integral is
the source's share of all words; its running integral says how many of the
source's words have been asked for at any time.  Inverting that demand gives
every copy of every document a position in training, and sorting by position
yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.ordering import running_totals
from feedlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
MIXED = ["size", "source_size", "target", "positions"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                   tilts: tuple[float, ...] = (-0.5, 0.0, 0.5), max_passes: int = MAX_PASSES) -> DataFrame:
    """``sizes`` (source, source_size: one row per source) with ``target``, the words
    to take from each source, and ``tilt``.

    Sources in code-point order, null last, use ``weights`` and ``tilts`` in turn.
    A source's weight at time t (0 to 1) is weight * (1 + tilt * (2t - 1)).  Targets
    add up to all words; a target stops at ``max_passes`` times its source's size,
    and what it gives up goes to the others by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(every) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn % len(values) + 1).cast("int"))
    ranked = sizes.withColumns({"_weight": pick(weights), "tilt": pick(tilts),
                                "_most": F.col("source_size") * F.lit(float(max_passes))})
    # Sources reach their limit in the order of limit / weight.  The common rate of
    # the rest is what remains when all sources before are at their limit.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
            / F.sum("_weight").over(onward))
    filled = ranked.withColumn("_rate", rate)
    common = F.max(F.when(F.col("_most") > F.col("_rate") * F.col("_weight"), F.col("_rate"))).over(everything)
    target = F.least(F.col("_most"), F.coalesce(common, F.lit(float("inf"))) * F.col("_weight"))
    return filled.withColumn("target", target).select("source", "source_size", "target", "tilt")


def time_of_demand(share: Column, tilt: Column) -> Column:
    """When (0 to 1) a source has been asked for ``share`` of its words: the t with
    t + tilt * (t * t - t) = share."""
    slope = F.lit(1.0) - tilt
    return 2 * share / (slope + F.sqrt(slope * slope + 4 * tilt * share))


def mix_sources(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``positions``: a
    sorted array with one training position (0 to 1) for each copy the mix takes.

    A source is passed over in a random but reproducible order as often as its
    target needs; the last pass stops where the target is reached, to within half
    a document.  Null and wordless texts have size 0 and are not taken.  A null
    source is a source.  Repeated rows count as rows of their own.  Columns of these
    names are replaced.
    """
    mixed = _mixed_rows(docs, seed, **options)
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in MIXED]
    return mixed.select(*own, *MIXED)


def mix_in_order(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in training order, with their columns unchanged."""
    return training_order(_mixed_rows(docs, seed, **options)).select("row.*")


def _mixed_rows(docs: DataFrame, seed: int, **options) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, next to the columns ``MIXED``."""
    keys = [F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return mix_sized(docs.select(F.struct("*").alias("row"), "source", size.alias("size"), F.xxhash64(*keys, F.lit(seed)).alias("key")),
                     F.col("key"), **options)


def mix_sized(sized: DataFrame, order: Column, **options) -> DataFrame:
    """As ``mix_sources``, for rows with a ``size`` and an order within their source."""
    ordered = running_totals(sized.withColumn("_order", order), [F.col("source").asc_nulls_last(), F.col("_order")], "size")
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("size_before").alias("_start"))
    targets = source_targets(sizes.drop("_start"), **options)
    plan = (targets.alias("t").join(sizes.alias("s"), F.expr("t.source <=> s.source"))
            .select(F.col("t.source").alias("_source"), "t.source_size", "target", "tilt", "_start"))
    before = F.col("size_before") - F.col("_start")
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - passes * F.col("source_size")
    copies = F.when(F.col("size") > 0, passes + F.when(before + F.col("size") / 2 <= rest, 1).otherwise(0)).otherwise(0)
    at = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + before + F.col("size") / 2) / F.col("target"))
    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies.cast("int") - 1),
                                               lambda k: time_of_demand(at(k), F.col("tilt"))))
    return (ordered.join(plan, ordered["source"].eqNullSafe(plan["_source"]))
            .withColumn("positions", F.coalesce(positions, F.array().cast("array<double>")))
            .drop("_source", "_start", "_order", "tilt", "row_no", "size_before"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy with its ``position``, range-sorted by it."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and where in training."""
    docs = read_table(spark, data_dir, "documents")
    text = F.col("text")
    narrow = docs.select("doc_id", "source", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                         F.xxhash64("doc_id", text).alias("_order"))
    mixed = mix_sized(narrow, F.col("_order"))
    return (mixed.withColumn("taken", F.size("positions") * F.col("size"))
            .withColumn("position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "position", "positions")
            .orderBy("position", "doc_id"))
