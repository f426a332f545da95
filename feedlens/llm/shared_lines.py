"""Removing lines that many documents share, such as menus, notices and licences.

Lines are compared by the hash of their text without outer white space and
capitals.  A line found in many documents stays in the last of them only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import CAPITALS, SMALL, let
from feedlens.session import stored
from feedlens.sources.tables import read_table

LEAST_DOCUMENTS = 5
LEAST_LENGTH = 40
SPACE = " \t\n\x0b\x0c\r"
#: At most so many lines can each hold this part of all lines; they are joined apart from the rest.
HOT = 10_000


def line_hashes(docs: DataFrame, least_length: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``place`` (0, 1, ...) and hash (``a``, ``b``) of every line of
    at least ``least_length`` code points."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    bare = F.btrim("line", F.lit(SPACE))
    key = F.translate(bare, CAPITALS, SMALL)
    return (lines.where(F.char_length(bare) >= least_length)
            .select("doc_id", "text_key", "place", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def shared_places(docs: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """The places of the lines to drop, in order, as ``dropped`` for each ``doc_id`` and
    ``text_key`` that has any."""
    lines = stored(line_hashes(docs, least_length), "line-hashes")
    total = lines.count()
    shared = stored(lines.groupBy("a", "b").agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max("doc_id").alias("last"))
                    .where(F.col("n") >= least_documents), "shared-lines")
    hot = F.broadcast(shared.where(F.col("n") * HOT > total))
    found = lines.join(hot, ["a", "b"]).unionByName(
        lines.join(hot, ["a", "b"], "left_anti").join(shared.where(F.col("n") * HOT <= total), ["a", "b"]))
    return (found.where(~F.col("doc_id").eqNullSafe(F.col("last")))
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("dropped")))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the places ``dropped``, put together from the runs between them."""
    def join(lines, before):
        runs = F.transform(F.concat(dropped, F.array(F.size(lines))),
                           lambda end, i: F.slice(lines, before[i] + 2, end - before[i] - 1))
        return F.array_join(F.flatten(runs), "\n")

    return let(F.split(text, "\n"), lambda lines: let(F.concat(F.array(F.lit(-1)), dropped), lambda before: join(lines, before)))


def mark_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """For every row of ``docs``: the row itself as struct ``row``, ``n_lines``, ``n_dropped``
    and ``kept``, its text without lines that at least ``least_documents`` documents hold.

    Such lines stay, as often as they occur, in the document with the largest
    ``doc_id``.  Lines end at line feeds; white space around a line and the case of
    A-Z make no difference, and lines shorter than ``least_length`` code points always stay.
    Rows with the same ``doc_id`` count as one document, and so do rows without one,
    which come first.  A null text is one empty line and stays null.
    """
    drops = shared_places(docs.select("doc_id", "text"), least_documents, least_length).alias("d")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).alias("r")
    text = F.col("row.text")
    same = F.col("r.row.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("r.text_key") == F.col("d.text_key"))
    return rows.join(drops, same, "left").select(
        "row", (F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), text).otherwise(without_lines(text, F.col("dropped"))).alias("kept"))


def drop_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with its columns as they are but for ``text``, which loses shared lines."""
    columns = [F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return mark_shared_lines(docs, **options).select(columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and a checksum of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
