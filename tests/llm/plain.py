"""Plain versions of what the corpus operators compute, and small odd tables."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for the tests: null, empty, blank, repeated, short and very long texts.
PASSAGE = " ".join(f"word{i}é" for i in range(60))
LONG = " ".join(f"word{i * i}" for i in range(30_000))
ROWS = [
    (1, PASSAGE, "en", "a", 1), (2, PASSAGE + " more", "en", "a", 2), (3, None, None, None, None), (4, "", "en", None, 0),
    (5, " \n\t ", "de", "b", 3), (5, "Same id, other text", "de", "b", 3), (None, "no id at all", "en", "a", 4),
    (6, "tie", "en", "b", 5), (6, "tie", "en", "b", 5), (7, LONG, "fr", "c", 6), (8, "intro " + PASSAGE, "fr", "c", 7),
    (9, "ha ha ha ha ha ha ha ha ha ha ha ha ha", "en", "a", 8), (10, "*** $$$ &&& ###   a\x00b  ", "en", "a", 9),
]
# Columns whose names the operators also use for themselves.
COLUMNS = "doc_id long, text string, lang string, source string, size long"


def documents(spark, rows=ROWS):
    return spark.createDataFrame(rows, COLUMNS)


def as_is(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def lower_words(text):
    return WORD.findall((text or "").translate(LETTERS))


def quality_counts(text):
    text = text or ""
    words, seen, twice = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            twice += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), twice, len(covered)


def benchmark_hits(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate(LETTERS))
    windows = defaultdict(set)
    for item, item_text in items:
        w = split(item_text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    words, hit, found = split(text), set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(words) - n + 1):
            if (w := tuple(words[i:i + n])) in windows:
                hit |= set(range(i, i + n))
                found |= windows[w]
    return len(words), len(hit), sorted(found)


def shingles(text, size):
    w = lower_words(text)
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def near_groups(texts, size, percent):
    """For each text, the smallest index that links reach."""
    sets, home = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and home[i] != home[j]:
                low, high = sorted((home[i], home[j]))
                home = [low if h == high else h for h in home]
    return home


def kept_bytes(texts, length=100):
    """(bytes removed, removed runs, kept bytes) of texts in order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (s := data[i:i + length]) in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g)))
    return out
