"""Preparing a text corpus for training, from raw documents to shards.

``STAGES`` lists the steps in order.  Each takes the documents that the step before
kept and returns a DataFrame, which is written as Parquet before the next step reads
it.  All but the last return the columns of the input documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import drop_contaminated
from feedlens.llm.mixing import mix_in_order
from feedlens.llm.near_duplicates import keep_one_of_each_group
from feedlens.llm.quality_rules import keep_good_texts
from feedlens.llm.sharding import shuffle_into_shards
from feedlens.session import stored
from feedlens.sources.tables import read_table

SHARDS = 16
#: Training goes through so many steps of the curriculum; rows are shuffled within each.
STRETCHES = 100


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that pass the quality rules."""
    return keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a notable share of benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights, in training order."""
    return mix_in_order(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle into shards of equal row counts that follow the training order.

    ``docs`` is read from the files of the step before, whose names and rows are in that order."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return shuffle_into_shards(docs, SHARDS, order=[part, F.col("_metadata.file_name"), F.col("_metadata.row_index")], stretches=STRETCHES)


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
