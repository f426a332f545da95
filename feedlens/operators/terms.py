"""Post terms: cleaning, tokens, stop words, counts, vocabulary, hashing,
IDF and TF-IDF, all in long form ``(document keys, term, value)``.

Long form keeps every step a plain explode or aggregation: per-document
counts shuffle only the distinct (document, term) pairs after map-side
pre-aggregation, and corpus-wide statistics (document frequency, the
vocabulary) aggregate partially before the shuffle, so a very common term
never reaches one task with all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import clean_text, split_terms

DOC = ["msg_partition", "msg_offset"]

# A stop-word list is a set inside each task, so its length is bounded.
STOP_WORDS_MAX = 50_000


def stop_word_list(stop_words: DataFrame, col: str = "word", limit: int = STOP_WORDS_MAX) -> list[str]:
    """The stop words as a Python list; more than ``limit`` are an error."""
    rows = stop_words.where(F.col(col).isNotNull()).select(col).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} stop words")
    return sorted(r[0] for r in rows)


def with_clean_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    return posts.withColumn("cleaned_text", clean_text(text_col))


def drop_listed(terms: Column, words: Sequence[str]) -> Column:
    """Remove every element equal to a listed word, keeping order and repeats."""
    if not words:
        return terms
    return F.filter(terms, lambda t: ~t.isin(list(words)))


def tokenize(posts: DataFrame, stop_words: DataFrame | Sequence[str] | None, text_col: str = "text") -> DataFrame:
    """Add ``cleaned_text`` and ``tokens``: cleaned text split at spaces with
    stop words removed.  Empty text gives an empty array."""
    df = with_clean_text(posts, text_col).withColumn("tokens", split_terms("cleaned_text"))
    if stop_words is None:
        return df
    words = stop_words if not isinstance(stop_words, DataFrame) else stop_word_list(stop_words)
    return df.withColumn("tokens", drop_listed(F.col("tokens"), words))


def spark_english_stop_words() -> list[str]:
    """MLlib's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stopwords(df: DataFrame, stopwords: Sequence[str] | None = None, tokens_col: str = "tokens") -> DataFrame:
    """Remove stop words from a token array, keeping order and repeats;
    MLlib's default English list when none is given."""
    words = spark_english_stop_words() if stopwords is None else list(stopwords)
    return df.withColumn(tokens_col, drop_listed(F.col(tokens_col), words))


def term_counts(tokenized: DataFrame, keys: Sequence[str] = DOC, tokens_col: str = "tokens") -> DataFrame:
    """``count`` of every distinct term in every document."""
    keys = list(keys)
    # explode_outer keeps Catalyst from re-running tokenisation in an
    # inferred non-empty filter; the null rows it adds are dropped here.
    return (tokenized.select(*keys, F.explode_outer(tokens_col).alias("term")).where(F.col("term").isNotNull())
                     .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count")))


def hashed_counts(tokenized: DataFrame, num_buckets: int = 10000, keys: Sequence[str] = DOC,
                  tokens_col: str = "tokens") -> DataFrame:
    """``count`` of tokens per document and hash bucket; colliding terms add up."""
    hashed = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_buckets).transform(tokenized)
    vector = F.unwrap_udt("_tf")
    pairs = F.inline(F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("count")))
    return hashed.select(*keys, pairs).select(*keys, "bucket", F.col("count").cast("long").alias("count"))


def document_frequency(counts: DataFrame, term_col: str = "term") -> DataFrame:
    """Per term: ``occurrences`` (total count) and ``docs`` (documents
    containing it), from per-document counts."""
    return counts.groupBy(term_col).agg(F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("docs"))


def term_frequency(tokenized: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """What :func:`document_frequency` gives, for a table with one row per document.

    Terms are told apart within each row, so only sums per term are shuffled, not the
    terms of every document."""
    def each(terms: Column, occurrences: int) -> DataFrame:
        return tokenized.select(F.explode(terms).alias("term"), F.lit(occurrences).alias("_n"))

    both = each(F.col(tokens_col), 1).unionByName(each(F.array_distinct(tokens_col), 0)).where(F.col("term").isNotNull())
    return both.groupBy("term").agg(F.sum("_n").alias("occurrences"), F.count_if(F.col("_n") == 0).alias("docs"))


def vocabulary(counts: DataFrame, size: int = 10000) -> DataFrame:
    """The ``size`` commonest terms by occurrences, ties by term, with a
    0-based ``term_index``."""
    return commonest_terms(document_frequency(counts), size)


def commonest_terms(freq: DataFrame, size: int = 10000) -> DataFrame:
    """:func:`vocabulary` from ``occurrences`` and ``docs`` per term."""
    order = [F.desc("occurrences"), F.asc("term")]
    top = freq.orderBy(*order).limit(size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
                      "term", "occurrences", "docs")


def documents_with_both(tokenized: DataFrame, terms: Sequence[str], tokens_col: str = "tokens") -> DataFrame:
    """``docs``: how many documents hold both ``term`` and ``other``, for all pairs of the given
    terms that occur together, each with itself included.

    The list of terms is short, so pairs are counted on every executor before the shuffle."""
    listed = F.array(*map(F.lit, terms)).cast("array<string>")
    found = tokenized.select(F.array_intersect(F.col(tokens_col), listed).alias("_found"))
    pairs = found.select("_found", F.explode("_found").alias("term")).select("term", F.explode("_found").alias("other"))
    return pairs.groupBy("term", "other").agg(F.count(F.lit(1)).alias("docs"))


def idf_weight(doc_freq: Column, n_docs: Column, min_doc_freq: int = 2) -> Column:
    """``ln((N + 1) / (df + 1))``, and 0 for terms in fewer than
    ``min_doc_freq`` documents."""
    w = F.log((n_docs.cast("double") + 1.0) / (doc_freq.cast("double") + 1.0))
    return F.when(doc_freq >= min_doc_freq, w).otherwise(F.lit(0.0))


def inverse_document_frequency(counts: DataFrame, n_docs: Column, term_col: str = "term",
                               min_doc_freq: int = 2) -> DataFrame:
    """Per term: ``doc_freq`` and ``idf`` over a corpus of ``n_docs`` documents."""
    df = counts.groupBy(term_col).agg(F.count(F.lit(1)).alias("doc_freq"))
    return df.withColumn("idf", idf_weight(F.col("doc_freq"), n_docs, min_doc_freq))


def tfidf(counts: DataFrame, idf: DataFrame, keys: Sequence[str] = DOC, term_col: str = "term") -> DataFrame:
    """``weight = count * idf`` for every document and term of positive weight."""
    keys = list(keys)
    weighted = idf.where(F.col("idf") > 0).select(term_col, "idf")
    return (counts.join(weighted, term_col, "inner")
                  .select(*keys, term_col, (F.col("count") * F.col("idf")).alias("weight")))


def top_terms_per(tokenized: DataFrame, by: str, k: int = 10, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` commonest terms of every ``by`` group (null group left out),
    ties by term; the rank filter is applied before the shuffle."""
    counts = (tokenized.where(F.col(by).isNotNull())
                       .select(by, F.explode_outer(tokens_col).alias("term")).where(F.col("term").isNotNull())
                       .groupBy(by, "term").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy(by).orderBy(F.desc("occurrences"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select(by, "rank", "term", "occurrences"))
