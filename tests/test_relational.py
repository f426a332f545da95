"""Small building blocks on invented rows."""

import datetime as dt


from feedlens import schemas
from feedlens.functions.codec import decode_message, pack_entities, unpack_entities
from feedlens.operators.posts import entity_reject_reason, require_text
from feedlens.operators.relational import count_rows, only_unseen, stamp_rows, union_batches
from feedlens.operators.terms import remove_stopwords, spark_english_stop_words


def test_count_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert count_rows(df).first()["count"] == 3
    assert {r.k: r["count"] for r in count_rows(df, ["k"]).collect()} == {"a": 2, "b": 1}


def test_only_unseen_and_union(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    seen = spark.createDataFrame([(2,), (None,)], "id long")
    assert sorted(r.id for r in only_unseen(a, seen, "id").collect()) == [1, 3]
    assert union_batches(a, a, seen).count() == 8


def test_stamp_rows_is_stable(spark):
    df = spark.createDataFrame([("p1", 1), ("p1", 2)], "post_id string, position int")
    now = dt.datetime(2026, 3, 1)
    one = stamp_rows(df, ["post_id", "position"], now).collect()
    two = stamp_rows(df, ["post_id", "position"], now).collect()
    assert one == two and len({r.id for r in one}) == 2 and all(r.processed_at == now for r in one)


def test_decode_message_is_permissive(spark):
    # Invented messages, made up for this test.
    df = spark.createDataFrame([('{"id":7,"score":"oops","text":"x"}',), ("nope",), ('{"id":"a"}',),
                                ('{"id":"a","text":""}',)], "value string")
    posts = require_text(df.select(decode_message("value", schemas.POST).alias("data")).select("data.*"))
    got = sorted((r.id, r.score, r.text) for r in posts.collect())
    assert got == [("7", None, "x"), ("a", None, "")]


def test_pack_and_unpack_arrays(spark):
    df = spark.createDataFrame([([("Acme", "ORG"), ("New York", "GPE")],)],
                               "m array<struct<entity_text:string,entity_label:string>>")
    packed = df.select(pack_entities("m").alias("p"))
    assert packed.first().p == ["Acme::ORG", "New York::GPE"]
    extra = spark.createDataFrame([(["Acme::ORG", "std::vec::PRODUCT", "Acme:::ORG"],)], "p array<string>")
    got = [tuple(x) for x in extra.select(unpack_entities("p").alias("u")).first().u]
    assert got == [("Acme", "ORG"), ("Acme", ":ORG")]


def test_remove_stopwords_default_list(spark):
    assert len(spark_english_stop_words()) == 181
    df = spark.createDataFrame([(["the", "cat", "and", "the", "hat"],)], "tokens array<string>")
    assert remove_stopwords(df).first().tokens == ["cat", "hat"]
    assert remove_stopwords(df, ["cat"]).first().tokens == ["the", "and", "the", "hat"]


def test_entity_reject_reason(spark):
    df = spark.createDataFrame([(None, "ORG"), ("x" * 21, "ORG"), ("p", "L" * 21), ("p", "ORG")],
                               "post_id string, entity_label string")
    got = [r.r for r in df.select(entity_reject_reason().alias("r")).collect()]
    assert got == ["post_id null", "post_id too long", "entity_label too long", None]
