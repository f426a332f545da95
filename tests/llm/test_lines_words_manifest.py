"""Shared lines, spelling variants and the dataset manifest against plain versions."""

import hashlib
from collections import Counter, defaultdict

import pytest
from plain import LETTERS, ROWS, documents

from feedlens.llm import manifest, shared_lines, spelling

# Made up for the tests.
NOTICE = "All rights reserved by the company of this page."
SPACE = " \t\n\x0b\x0c\r"


def kept_lines(rows, least_documents, least_length):
    key = lambda line: line.strip(SPACE).translate(LETTERS)
    holders = defaultdict(set)
    for name, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(name)
    rank = lambda name: (name is not None, name or 0)
    drop = lambda name, k: len(k) >= least_length and len(holders[k]) >= least_documents and name != max(holders[k], key=rank)
    return [None if text is None else "\n".join(line for line in text.split("\n") if not drop(name, key(line))) for name, text in rows]


@pytest.mark.parametrize("hot", [shared_lines.HOT, 3])
def test_shared_lines(spark, monkeypatch, hot):
    monkeypatch.setattr(shared_lines, "HOT", hot)
    rows = [(i, f"text {i}\n{NOTICE}\n\nend") for i in range(7)] + [
        (6, f"{NOTICE}\n{NOTICE}"), (3, f"\t{NOTICE.upper()} \r\n"), (3, f"text 3\n{NOTICE}\n\nend"), (None, NOTICE), (None, None),
        (9, ""), (8, f"{NOTICE}é"), (10, "\n".join(["one line that is long enough to be counted here"] * 2000)), (1, NOTICE + "\n")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, kept string")
    got = shared_lines.mark_shared_lines(docs).collect()
    assert Counter((r.row.doc_id, r.row.text, r.kept) for r in got) == Counter((*r, k) for r, k in zip(rows, kept_lines(rows, 5, 40)))
    assert all(r.n_lines == len((r.row.text or "").split("\n")) for r in got)
    assert sum(r.n_dropped for r in got) == 10
    kept = shared_lines.drop_shared_lines(docs, least_documents=2, least_length=3)
    assert kept.columns == docs.columns and {r.kept for r in kept.collect()} == {"mine"}
    assert Counter(r.text for r in kept.collect()) == Counter(kept_lines(rows, 2, 3))


def test_shared_lines_of_odd_tables(spark):
    got = shared_lines.drop_shared_lines(documents(spark)).collect()
    assert Counter(map(tuple, got)) == Counter(ROWS)
    assert shared_lines.drop_shared_lines(documents(spark, [])).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(n):
    form = {}
    for w in n:
        best = min((x for x in n if near(w, x)), key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], sum(near(w, x) for x in n), n[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("letters", [spelling.BLOCK_LETTERS, 12])
def test_spelling_variants(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", letters)
    # Made up for the test: misspelt, rare, accented, repeated-letter and very long words.
    n = {"harbour": 40, "harbor": 20, "habor": 9, "harbous": 9, "harbuor": 3, "aaaaa": 5, "aaaaaa": 5, "aaaab": 12, "baaaa": 3,
         "ÿàéèê": 4, "ÿàéèêe": 8, "Éclair": 3, "éclair": 3, "x" * 5000: 3, "x" * 4999 + "y": 6, "stone": 3, "notes": 3, "onset": 3, "store": 6}
    n |= {f"word{chr(97 + i)}{chr(97 + k)}": 3 + i for i in range(8) for k in range(8)}
    text = " ".join(w for w, k in n.items() for _ in range(k)) + " rare1rare2 tiny tiny tiny tiny Ωmega"
    docs = spark.createDataFrame([(1, text.replace("harbor", "HARBOR")), (2, None), (3, ""), (4, "rarer")], "doc_id long, text string")
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == variants(n)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """The root, and each leaf's siblings (before, after) by level."""
    at, paths = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for leaf, k in enumerate(at):
            run = digests[k // 8 * 8:k // 8 * 8 + 8]
            paths[leaf].append(("".join(run[:k % 8]), "".join(run[k % 8 + 1:])))
            at[leaf] = k // 8
        digests = [sha(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0], paths


@pytest.mark.parametrize("height", [manifest.HEIGHT, 1])
def test_manifest(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FAN**height)
    sizes = {None: 9, "": 1, "de": 8, "en": 130, "z": 2, "é": 65}
    rows = [(i if i % 50 else None, lang, sha(f"{lang} {i}"), sha(f"new {i}") if i % 7 == 0 else sha(f"{lang} {i}") if i % 7 == 1 else None)
            for lang, size in sizes.items() for i in range(size)]
    rows.append(rows[-1])
    trees = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for lang in sizes}
    built = {lang: climb([r[2] for r in own]) for lang, own in trees.items()}
    root, top = climb([built[lang][0] for lang in sizes])
    want = Counter()
    for (lang, own), upper in zip(trees.items(), top):
        for r, path in zip(own, built[lang][1]):
            digest = r[3] or r[2]
            for before, after in path + upper:
                digest = sha(before, digest, after)
            want[r[0], r[2], built[lang][0], root, tuple(path + upper), digest, digest == root] += 1
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string")
    got = manifest.prove_rows(table.withColumn("place", table["lang"])).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(zip(r.before, r.after)), r.folded_root, r.verified) for r in got) == want
    assert manifest.prove_rows(table.limit(0)).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), (None, "abc", 1), ("-", "abc", 1), ("é", "", None)]
    got = spark.createDataFrame(rows, "x string, y string, z int")
    digests = [r[0] for r in got.select(manifest.row_digest([got.x, got.y, got.z])).collect()]
    assert len(set(digests)) == len(rows) and digests[0] == sha("1:a2:bc1:1") and digests[4] == sha("2:é0:-")
