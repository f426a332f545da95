"""All stages in a row: columns stay, decisions hold, and odd tables pass."""

import corpus_pipeline
from plain import documents
from pyspark.sql import functions as F

from feedlens.session import stored


def test_stages_over_documents(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "stage")
        counts.append(docs.count())
        if name != "shards":
            assert docs.columns == first.columns
    assert first.count() > counts[0] > counts[1] >= counts[2] > 0 and counts[3] == counts[4]
    assert docs.select("shard").distinct().count() == corpus_pipeline.SHARDS


def test_input_columns_keep_their_values(spark, small_dir):
    # Named as the operators name columns of their own.
    names = ["size", "source_size", "position", "positions", "target", "tilt", "row_no", "row", "n_words", "n_hit", "contaminated", "text_key",
             "_key", "_id", "_part", "_place", "place", "key0", "n_tokens", "value"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = stored(docs.withColumns({n: F.concat(F.lit(f"{n} of "), "doc_id") for n in names}), "stage")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "stage")
    rows = docs.collect()
    assert rows and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names)


def test_shards_follow_the_training_order(spark, small_dir):
    mixed = stored(corpus_pipeline.mix(spark, documents(spark, [
        (i, "some words", "en", "abc"[i % 3], i) for i in range(3000)]), small_dir), "mix")
    rows = corpus_pipeline.shard(spark, mixed, small_dir).collect()
    most = max(r.slot for r in rows)
    early = lambda source: sum(r.slot < most / 2 for r in rows if r.source == source) / sum(r.source == source for r in rows)
    # Weights 1, 2 and 3 fall, stay and rise by half, so half of all words are reached at the t with t * t + 5 * t = 3.
    t = (37**0.5 - 5) / 2
    assert all(abs(early(source) - (t + tilt * (t * t - t))) < 0.02 for source, tilt in zip("abc", (-0.5, 0, 0.5)))


def test_stages_over_odd_rows(spark, small_dir):
    for docs in (documents(spark), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, small_dir), "stage")
        assert docs.where("doc_id = 3").count() == 0
