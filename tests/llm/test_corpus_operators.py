"""Corpus operators against plain versions, over small rows that include odd ones."""

import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from plain import ROWS, as_is, benchmark_hits, documents, kept_bytes, lower_words, near_groups, quality_counts

from feedlens.llm import (
    class_model,
    decontamination,
    mixing,
    near_duplicates,
    preference_chat,
    quality_rules,
    quality_votes,
    repeated_spans,
    sharding,
    token_files,
)
from feedlens.llm.text_arrays import chunks

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def test_contamination(spark, docs, none):
    items = [(1, ROWS[0][1]), (1, ROWS[0][1]), (2, "no id"), (3, None), (4, ""), (5, "ha"), (None, "same ID")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.mark_contaminated(docs, bench).collect()
    known = [i for i in items if i[0] is not None]
    for r in got:
        words, hit, _ = benchmark_hits(r.text, items)
        assert (r.n_words, r.n_hit, r.item_ids) == (words, hit, benchmark_hits(r.text, known)[2])
        assert r.contaminated == (hit > 0 and 20 * hit >= words)
    assert len(got) == len(ROWS)
    assert decontamination.mark_contaminated(none, bench).count() == 0
    assert decontamination.mark_contaminated(docs, bench.limit(0)).where("contaminated").count() == 0


def test_shared_windows_are_looked_up_once(docs, tmp_folder):
    docs.write.parquet(f"{tmp_folder}/docs")
    saved = docs.sparkSession.read.parquet(f"{tmp_folder}/docs")
    items = docs.select(docs.doc_id.alias("item_id"), "text").limit(3)
    # Words and items are counted from stored hits, not from the texts again.
    assert not set(saved.inputFiles()) & set(decontamination.benchmark_hits(saved, items).inputFiles())


def test_texts_without_suspect_passages_are_left_out_before_the_shuffle(spark):
    text = spark.range(2000).selectExpr("md5(string(id)) text_key", "string(id) text")
    suspects = text.where("text in ('3', '700', '1999')").select("text_key")
    kept = {r.text for r in decontamination.likely_suspects(text, suspects).collect()}
    assert {"3", "700", "1999"} <= kept and len(kept) < 10


def test_contamination_at_exactly_one_word_in_twenty(spark):
    text = " ".join(["hit"] * 7 + [f"w{i}" for i in range(133)])
    docs = spark.createDataFrame([(1, text), (2, text + " x")], "doc_id long, text string")
    marked = decontamination.mark_contaminated(docs, spark.createDataFrame([(1, "hit")], "item_id long, text string"))
    assert {r.doc_id: r.contaminated for r in marked.collect()} == {1: True, 2: False}


def test_quality_counts_and_rules(spark, docs, none):
    counted = docs.select("text", quality_rules.text_counts("text").alias("c")).select("text", "c.*").collect()
    assert all(tuple(r)[1:6] == quality_counts(r.text) for r in counted)
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns and as_is(kept, docs.columns) <= as_is(docs, docs.columns)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 7, 8}
    assert quality_rules.keep_good_texts(none).count() == 0


def test_outliers_are_rejected_and_normal_texts_stay(spark):
    rng = np.random.default_rng(3)
    text = lambda: " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(120))
    # Made up for the test: four texts in capitals with symbols among three hundred normal ones.
    rows = [(i, text().upper().replace(" ", " ** ") if i % 75 == 0 else text(), "en", "a", 0) for i in range(300)]
    kept = {r.doc_id for r in quality_rules.keep_good_texts(documents(spark, rows)).collect()}
    assert kept == {i for i in range(300) if i % 75}


def test_rare_languages_are_judged_by_the_whole_table(spark):
    rng = np.random.default_rng(3)
    text = lambda: " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(120))
    # Made up for the test: of five texts in a rare language, one is in capitals with symbols.
    rows = [(i, text(), "en", "a", 0) for i in range(300)] + [(i, text(), "xx", None, 0) for i in range(300, 304)]
    rows.append((304, text().upper().replace(" ", " ** "), "xx", "b", 0))
    assert {r.doc_id for r in quality_rules.keep_good_texts(documents(spark, rows)).collect()} == set(range(304))


def test_votes_learn_from_labels(spark, docs):
    # Made up for the test: shouting is labelled bad.
    rows = [(i, f"{'QUIET PLEASE!! NOW!!' if i % 3 == 0 else 'we went home'} {'ABC!!' if i % 3 == 0 else 'and slept'} {i}") for i in range(90)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    voters = quality_votes.fit_voters(known, labels)
    scored = known.where("doc_id >= 60").withColumn("score", quality_votes.quality_score(known["text"], voters)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scored)
    odd = docs.select(quality_votes.quality_score(docs["text"], voters).alias("score")).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)
    with pytest.raises(ValueError):
        quality_votes.fit_voters(known, labels.limit(0))


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one(count):
    assert sorted(sharding.permute(np.arange(count), count, seed=5)) == list(range(count))


def test_shards(docs, none):
    first, again = (sharding.shuffle_into_shards(d, 4) for d in (docs, docs.repartition(3)))
    columns = [*docs.columns, "shard", "slot"]
    assert as_is(first, columns) == as_is(again, columns)
    assert as_is(first, docs.columns) == as_is(docs, docs.columns)
    slots = {s: sorted(r.slot for r in first.collect() if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} <= {len(ROWS) // 4, len(ROWS) // 4 + 1}
    assert sharding.shuffle_into_shards(none, 4).count() == 0


def test_targets_pass_on_what_capped_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 20), ("c", 470)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1; a and null stop at three times their size.
    assert target["a"] == 30 and target[None] == 60
    assert target["b"] == pytest.approx(910 * 2 / 5) and target["c"] == pytest.approx(910 * 3 / 5)


def test_mix(spark, docs, none):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "en", "abc"[min(i % 9, 2)], 0) for i in range(900)]
    mixed = mixing.mix_sources(documents(spark, rows)).collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * len(r.positions) for r in own) - own[0].target) <= 7
        assert all(len(r.positions) <= 3 and r.positions == sorted(r.positions) for r in own)
    order = [r.position for r in mixing.training_order(mixing.mix_sources(documents(spark, rows))).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    odd = mixing.mix_sources(docs).collect()
    assert len(odd) == len(ROWS) and all(r.size == len(lower_words(r.text)) for r in odd)
    assert mixing.training_order(mixing.mix_sources(none)).count() == 0


@pytest.mark.parametrize("block", [1000, 2])
def test_near_duplicates(spark, docs, none, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(1)
    texts = [r[1] for r in ROWS]
    for _ in range(6):
        base = [f"x{n}" for n in rng.integers(0, 999, 200)]
        for edits in (0, 1, 2, 4, 8, 9, 10, 20):
            copy = list(base)
            for at in rng.integers(0, 200, edits):
                copy[at] = "edit"
            texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(table).collect()
    least = {}
    for r in got:
        least[r.group_key] = min(least.get(r.group_key, 1 << 60), r.doc_id)
    home = near_groups(texts, 5, 80)
    assert {r.doc_id: r.doc_id if r.group_key is None else least[r.group_key] for r in got} == dict(enumerate(home))
    assert {r.doc_id for r in near_duplicates.keep_one_of_each_group(table).collect()} == set(home)
    if block > 2:
        kept = near_duplicates.keep_one_of_each_group(docs)
        assert kept.columns == docs.columns and sum(r.text == "tie" for r in kept.collect()) == 1
        assert near_duplicates.keep_one_of_each_group(none).count() == 0


def test_texts_that_are_half_alike_meet(spark):
    texts = []
    for i in range(80):
        same = [f"s{i}x{n}" for n in range(68)]
        texts += [" ".join(same + [f"{side}{i}x{n}" for n in range(32)]) for side in "ab"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates.keep_one_of_each_group(table, 50).collect()} == set(range(0, 160, 2))
    assert near_duplicates.band_shape(80) == near_duplicates.band_shape(85) == (40, 4)


def test_preference_pairs(spark):
    # Made-up chat turns.
    turns = [(1, s, t, role, text) for s, last in (("chosen", "Yes."), ("rejected", "No.")) for t, role, text in
             [(0, "system", None), (1, "user", "Hi?"), (2, "assistant", "Hello."), (3, None, "Sure?"), (4, "assistant", last)]]
    turns += [(2, "chosen", 0, "user", "alone"), (None, "chosen", None, "user", "x"), (None, "rejected", None, "user", "x")]
    table = spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")
    got = {r.pair_id: r for r in preference_chat.format_preferences(table).collect()}
    assert got[1].n_shared == 4
    assert got[1].prompt == "<|system|>\n\n<|user|>\nHi?\n<|assistant|>\nHello.\n<|unknown|>\nSure?\n"
    assert [tuple(p) for p in got[1].chosen] == [("<|assistant|>\n", False), ("Yes.\n", True)]
    assert [tuple(p) for p in got[1].rejected] == [("<|assistant|>\n", False), ("No.\n", True)]
    assert got[2].n_shared == 0 and got[2].rejected == [] and len(got[2].chosen) == 2
    assert got[None].n_shared == 1 and got[None].chosen == got[None].rejected == []
    assert preference_chat.format_preferences(table.limit(0)).count() == 0


def test_byte_code_round_trip():
    for ids in (np.zeros(0, np.uint32), np.array([7]), np.arange(70_000), np.random.default_rng(2).zipf(1.3, 9999) % 90_000):
        assert (token_files.decode_ids(**token_files.encode_ids(ids), count=len(ids)) == ids).all()


def test_token_files(spark, none, tmp_folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    # Made up for the test: a text that names the tokenizer's own end mark.
    rows = [*ROWS, (11, "one story<|endoftext|>another story", "en", "a", 10), (12, "the last text", "en", "a", 11)]
    token_files.write_token_files(documents(spark, rows), f"{tmp_folder}/a", TOKENIZER)
    got = token_files.read_token_files(spark, f"{tmp_folder}/a").orderBy("start").collect()
    want = Counter((r[0], np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for r in rows)
    assert any(50256 in np.frombuffer(r.ids, "<u4") for r in got if r.doc_id == 11)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *[len(r.ids) // 4 for r in got[:-1]]]).tolist()
    assert [r.doc_id or 0 for r in got] == sorted(r[0] or 0 for r in rows)
    token_files.write_token_files(none, f"{tmp_folder}/b", TOKENIZER)
    assert token_files.read_token_files(spark, f"{tmp_folder}/b").count() == 0


def test_parts_of_odd_texts_encode_as_the_whole():
    encoder = token_files.WordEncoder(TOKENIZER)
    rng = np.random.default_rng(4)
    signs = ["a", "B", "é", "1", " ", " ", "  ", "\n", ".", "'s", "\x00", "\x0b", "\x1f", " ", "́", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs, 25)) for _ in range(2000)]
    ids, size = encoder.encode(pa.array(texts, pa.large_string()))
    for own, text in zip(np.split(ids, np.cumsum(size)[:-1]), texts):
        assert own.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_class_model(spark, small_dir, docs, none):
    read = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    learn, rest = read.where("doc_id % 5 > 0"), read.where("doc_id % 5 = 0")
    vocabulary = class_model.count_words(learn)
    count = Counter(w for r in learn.collect() for w in [*lower_words(r.text), None])
    assert sorted(r.n for r in vocabulary.collect()) == sorted(count.values())
    model = class_model.fit_class_model(learn, vocabulary)
    total, distinct = sum(count.values()), len(count)
    scored = class_model.score_texts(rest, model, vocabulary).collect()
    texts = {r.doc_id: [*lower_words(r.text), None] for r in rest.collect()}
    for r in scored:
        words = texts[r.doc_id]
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in count for w in words)) and r.base_score == pytest.approx(base)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert class_model.score_texts(docs, model, vocabulary).count() == len(ROWS)
    assert class_model.score_texts(none, model, vocabulary).count() == 0


def test_sums_by_word_hold_no_table_of_all_words_and_classes():
    many, classes = 200_000, class_model.CLASSES
    word = np.concatenate([np.arange(many), np.arange(many), [5, 5]])
    kind = np.concatenate([np.arange(many) % classes, np.full(many, 2 * classes + 3), [classes + 1, 5]]).astype(np.uint8)
    tracemalloc.start()
    words, own, place, n, follow = class_model._sums_by_word(word, kind, np.ones(len(word), np.uint32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < many * classes * 8
    assert len(words) == many and set(own) == {3} and n.sum() == many + 2
    row = dict(zip(place[place // (2 * classes) == 5] % (2 * classes), n[place // (2 * classes) == 5]))
    assert row == {5: 2, classes + 1: 1}
    assert follow.sum() == follow[3 * classes:4 * classes].sum() == many + 1


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:], pairs[3:, :3] = np.arange(9).reshape(3, 3) + 5, 50 - np.arange(9).reshape(3, 3)
    home = class_model.exchange(pairs, classes=2)
    assert len(set(home[:3])) == len(set(home[3:])) == 1 and home[0] != home[3]


@pytest.mark.parametrize("held", [1 << 19, 500])
def test_every_word_finds_its_class(spark, monkeypatch, held):
    monkeypatch.setattr(class_model, "HELD", held)
    # Made up for the test: words of two kinds take turns, and all end alike.
    rng = np.random.default_rng(5)
    many = 1000
    rank = np.minimum(rng.zipf(1.3, (3000, 40)) - 1, rng.integers(0, many, (3000, 40)))
    rows = [(i, " ".join(f"{'ab'[k % 2]}{n}xy" for k, n in enumerate(r))) for i, r in enumerate(rank)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = class_model.fit_class_model(texts, class_model.count_words(texts))
    column = pa.array([f"{kind}{n}xy" for n in range(many) for kind in "ab"])
    ids = np.concatenate([class_model.tokens(c)[0] for c in chunks(column)])[::2]
    home = {r.word: r["class"] for r in model.classes.collect()}
    assert len(home) == model.distinct > class_model.OWN_TYPES + many
    first, second = ({home[w] for w in ids[k::2].tolist() if w in home} for k in (0, 1))
    assert not first & second


@pytest.mark.parametrize("part_bytes", [4 << 20, 20_000])
def test_repeated_spans(docs, none, monkeypatch, part_bytes):
    monkeypatch.setattr(repeated_spans, "PART_BYTES", part_bytes)
    from pyspark.sql import functions as F

    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("h")).orderBy("doc_id", "h").collect()
    want = Counter((r.doc_id, *k) for r, k in zip(ordered, kept_bytes([r.text for r in ordered])))
    got = repeated_spans.remove_repeated_spans(docs).collect()
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert repeated_spans.remove_repeated_spans(none).count() == 0


def test_held_out_share_is_by_checksum(spark, small_dir):
    scored = class_model.document_likelihoods(spark, small_dir).select("doc_id", "held_out").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in scored)
