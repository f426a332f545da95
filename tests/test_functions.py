"""Column functions on invented edge cases."""

import pytest

from feedlens.functions.codec import pack_entity, unpack_entity
from feedlens.functions.numeric import dominant_topic, percent
from feedlens.functions.text import clean_text, clean_title, epoch_seconds_day, rule_sentiment


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value, expected", [
    ("Self-made café, 24/7!", "selfmade caf "),
    (None, None),
    ("  Two  spaces ", "  two  spaces "),
])
def test_clean_title(spark, value, expected):
    assert one(spark, clean_title("v"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("Self-made café, 24/7!", "self made caf"),
    ("See HTTPS://x.io/a?b=1 now", "see now"),
    ("httpd and http rock", "and http rock"),
    ("http://x.io next", "next"),
    (None, ""), ("", ""), ("123 !!!", ""),
    ("İstanbul", "i stanbul"),
])
def test_clean_text(spark, value, expected):
    assert one(spark, clean_text("v"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("darwin failing", "positive"), ("download", "negative"), (None, "neutral"), ("window", "positive"),
])
def test_sentiment_substrings(spark, value, expected):
    assert one(spark, rule_sentiment("v"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("window", "neutral"), ("winning", "neutral"), ("download", "neutral"), ("we win", "positive"),
    ("a bug here", "negative"), ("good bug", "positive"),
])
def test_sentiment_whole_words(spark, value, expected):
    assert one(spark, rule_sentiment("v", whole_words=True), value) == expected


@pytest.mark.parametrize("part, total, expected", [(1, 8, 12), (23, 40, 57), (0, 0, 0), (1, 2, 50), (1, 200, 0)])
def test_percent_rounds_half_to_even(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p long, t long")
    assert df.select(percent("p", "t")).first()[0] == expected


@pytest.mark.parametrize("value, expected", [([0.2, 0.4, 0.4], 1), ([0.0, 0.0], 0), (None, 0), ([0.1, 0.7, 0.2], 1)])
def test_dominant_topic(spark, value, expected):
    assert one(spark, dominant_topic("v"), value, "v array<double>") == expected


@pytest.mark.parametrize("value, expected", [
    ("Acme::ORG", ("Acme", "ORG")), ("std::vec::PRODUCT", None), ("Acme:::ORG", ("Acme", ":ORG")),
    ("Foo: Bar::ORG", ("Foo: Bar", "ORG")),
])
def test_unpack_entity(spark, value, expected):
    got = one(spark, unpack_entity("v"), value)
    assert (None if got is None else tuple(got)) == expected


def test_pack_entity(spark):
    df = spark.createDataFrame([("Acme", "ORG")], "t string, l string")
    assert df.select(pack_entity("t", "l")).first()[0] == "Acme::ORG"


@pytest.mark.parametrize("value, expected", [("86399", "1970-01-01"), ("86400", "1970-01-02"), (None, None),
                                             ("", None), ("12.5", None), ("abc", None)])
def test_epoch_day(spark, value, expected):
    got = one(spark, epoch_seconds_day("v"), value)
    assert (None if got is None else str(got)) == expected


def test_hashed_counts_match_mllib_buckets(spark):
    from pyspark.ml.feature import HashingTF

    from feedlens.operators.terms import hashed_counts

    df = spark.createDataFrame([(0, 1, ["a", "b", "a"]), (0, 2, [])], "msg_partition int, msg_offset long, tokens array<string>")
    vector = HashingTF(inputCol="tokens", outputCol="v", numFeatures=100).transform(df).first()["v"]
    got = {(r.msg_offset, r.bucket, r["count"]) for r in hashed_counts(df, 100).collect()}
    assert got == {(1, int(i), int(v)) for i, v in zip(vector.indices, vector.values)}


@pytest.mark.parametrize("value, readable", [
    ('{"id": 1}', True), (' {"id": 1} ', True), ('{"id": 1}{"id": 2}', False), ('{"id": 1} }', False),
    ('{"id": 1}, {"id": 2}', False), ('{"id": 1}, null', False), ("[1]", False), ("", False), (None, False),
])
def test_exactly_one_json_object(spark, value, readable):
    from feedlens.functions.codec import is_json_object, parse_json

    assert one(spark, is_json_object("v", parse_json("v")), value) is readable


def test_day_of_an_odd_time_is_null(spark):
    assert one(spark, epoch_seconds_day("v"), "1772323200000000000") is None


@pytest.mark.parametrize("value, name, text", [
    ('{"id": "a", "text": "first", "text": "last"}', "a", "last"),
    ('{"id": 123456789012345678901234567890123456789012345, "text": ""}', "123456789012345678901234567890123456789012345", ""),
    ('{"id": 1.0, "text": "x"}', "1.0", "x"), ('{"id": 17, "text": "x"}', "17", "x"), ('{"id": true, "text": "x"}', None, "x"),
])
def test_ids_keep_their_digits_and_repeated_keys_their_last_value(spark, value, name, text):
    import datetime as dt

    from feedlens.operators.messages import decode_posts

    row = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 1), value)], "msg_partition int, msg_offset long, msg_ts timestamp, value string")
    assert [(r.id, r.text) for r in decode_posts(row).collect()] == [(name, text)]


def test_partitions_follow_the_number_of_messages(spark, monkeypatch):
    from feedlens.operators import messages

    landed = spark.range(500).selectExpr("cast(id % 3 as int) msg_partition", "id msg_offset", "timestamp_seconds(id) msg_ts",
                                         """concat('{"id": "', id, '", "text": "made up"}') value""")
    monkeypatch.setattr(messages, "TASK_MESSAGES", 20)
    posts = messages.decode_posts(landed.unionByName(landed.limit(100)))
    assert posts.count() == 500 and posts.rdd.getNumPartitions() == 30
