"""Preference pairs from conversations: a shared prompt and two completions.

Conversations that open alike and then part ways show two answers to the same
prompt.  The longest common run of opening turns is rendered once as the prompt;
what follows in either conversation is a completion, with a mask that marks the
characters to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _content(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _pieces(turns: Column) -> Column:
    """Rendered text in pieces; ``learn`` marks what an assistant said."""
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(_header(t), F.lit(False)),
        piece(_content(t), t["role"].eqNullSafe(F.lit("assistant"))))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One training example per ``pair_id``.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text; other
    columns are ignored.  The result has ``n_shared`` (common opening turns),
    ``prompt`` (those turns, rendered), and ``chosen`` and ``rejected``: the rest of
    either conversation as pieces of text with a flag for what to learn.  Joining
    prompt and pieces gives the whole conversation.

    Turns are ordered by number, null first, then role and text; repeated rows are
    repeated turns.  A null text is empty, a null role 'unknown'.  Equal
    conversations give empty completions, and a missing side has no turns.  An
    example is one row, as a model reads a conversation whole.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text")
    side = lambda name: F.sort_array(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    parted = F.array_position(F.zip_with("chosen", "rejected", _same), F.lit(False))
    shared = F.when(parted > 0, parted - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda name: _pieces(F.slice(name, F.col("n_shared") + 1, F.size(name))).alias(name)
    opening = F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")), lambda t: F.concat(_header(t), _content(t)))
    return pairs.withColumn("n_shared", shared).select(
        "pair_id", "n_shared", F.array_join(opening, "").alias("prompt"), rest("chosen"), rest("rejected"))
