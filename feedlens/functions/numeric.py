"""Small numeric column expressions used by reports and topic assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, total: Column | str) -> Column:
    """Whole-number share ``part / total * 100``, rounded half to even; 0 when
    the total is 0."""
    share = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return F.coalesce(F.bround(share, 0), F.lit(0.0)).cast("int")


def dominant_topic(mixture: Column | str) -> Column:
    """Zero-based index of the largest weight, lowest index on ties, 0 for a
    null or empty mixture."""
    a = _col(mixture)
    return F.coalesce((F.array_position(a, F.array_max(a)) - 1).cast("int"), F.lit(0))


def join_terms(terms: Column | str) -> Column:
    """Join a topic's terms (or bucket numbers) with commas."""
    return F.array_join(_col(terms).cast("array<string>"), ",")
