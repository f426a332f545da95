"""Text column expressions: cleaning, sentiment cues, words and keywords.

All of these are built from Spark's native string functions, so they stay
inside whole-stage code generation and work on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment cue words of the headline rule, positive cues checked first.
POSITIVE_CUES = ("good", "great", "excellent", "success", "win", "growth")
NEGATIVE_CUES = ("bad", "fail", "error", "crash", "issue", "down", "bug")

# Words of five letters or more that are no keywords.
KEYWORD_STOP_WORDS = ("using", "video", "based")

# Characters that end a link in post text: Unicode white space plus the four
# ASCII information separators, which Python also treats as white space.
_LINK = r"(?U)http[^\s\x{1c}-\x{1f}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_title(c: Column | str) -> Column:
    """Delete every character that is neither an ASCII letter nor ASCII white
    space, then lower-case.  Nothing is trimmed or collapsed; null stays null."""
    return F.lower(F.regexp_replace(_col(c), r"[^a-zA-Z\s]", ""))


def clean_text(c: Column | str) -> Column:
    """Normalise post text for term work.

    Null gives ``""``.  The text is lower-cased by Unicode rules, links (a run
    starting with ``http`` up to the next white space) are removed, every
    character other than ``a``-``z`` becomes a space, and runs of spaces
    collapse into one with both ends trimmed.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    no_links = F.regexp_replace(lowered, _LINK, " ")
    return F.trim(F.regexp_replace(no_links, r"[^a-z]+", " "))


def _cue_pattern(cues: Iterable[str]) -> str:
    return "|".join(cues)


def rule_sentiment(
    c: Column | str,
    positive: Iterable[str] = POSITIVE_CUES,
    negative: Iterable[str] = NEGATIVE_CUES,
    whole_words: bool = False,
) -> Column:
    """Label cleaned text ``positive``, ``negative`` or ``neutral``.

    Cues match as substrings (so "window" is positive) unless ``whole_words``
    is set, in which case a cue must equal a whole run of non-white-space.
    Positive cues win; null text is neutral.
    """
    c = _col(c)
    pos, neg = _cue_pattern(positive), _cue_pattern(negative)
    if whole_words:
        pos = rf"(?<!\S)(?:{pos})(?!\S)"
        neg = rf"(?<!\S)(?:{neg})(?!\S)"
    return (
        F.when(c.rlike(pos), F.lit("positive"))
        .when(c.rlike(neg), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def split_words(c: Column | str) -> Column:
    """Maximal runs of non-white-space, in order; null gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(r"(\S+)"), 1), F.array().cast("array<string>"))


def is_keyword(word: Column | str, stop_words: Iterable[str] = KEYWORD_STOP_WORDS, min_len: int = 5) -> Column:
    """A headline keyword: at least ``min_len`` letters, all letters, not a stop word."""
    w = _col(word)
    return (F.length(w) >= min_len) & w.rlike(r"^\p{L}+$") & ~w.isin(list(stop_words))


def split_terms(c: Column | str) -> Column:
    """Terms of cleaned post text: split at single spaces; ``""`` gives no terms."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def cap_text(c: Column | str, n: int = 1000) -> Column:
    """The first ``n`` characters (code points) of a text."""
    return F.substring(_col(c), 1, n)


def epoch_seconds_day(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds written as text.

    Null, empty or non-integer text gives null, and so does a time beyond the
    range of dates.  The date is computed without
    the session time zone, so it is UTC wherever the job runs.
    """
    secs = F.expr(f"try_cast({_sql(c)} AS BIGINT)") if isinstance(c, str) else c.try_cast("bigint")
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).try_cast("int"))


def timestamp_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
