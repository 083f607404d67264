"""Phrases and their counts against plain Python over all windows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from framewatch.llm import phrases


def plain(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    out = []
    for (lang, p), a in found.items():
        score, k = min((2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
        inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        if not any(b * 100 >= 80 * a and of == lang and inside(q) for (of, q), b in found.items()):
            out.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    ranked, rank = [], Counter()
    for lang, score, a, p, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], p.decode(), -a, l, r, total[lang], -score))
    return ranked


def made_up_rows():
    rng = random.Random(3)
    words = ["an", "old", "Red", "barn", "é", "ça", "x y", "é", "B"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "\x0b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text(rng.randint(0, 60))) for _ in range(120)]
    return rows + [("en", None), (None, ""), ("en", " . "), ("de", "only once"), ("fr", "old red barn " * 40), ("fr", "old red barn " * 40)]


def test_phrases_equal_counting_all_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for top in (2000, 7):
        got = phrases.collocations(docs, min_count=6, top=top).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in got] == plain(rows, 6, top) and got
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_intervals_are_all_phrases():
    rng = np.random.default_rng(4)
    numbers = np.concatenate(([0], rng.integers(0, 4, 500), [0]))
    got = {tuple(numbers[p : p + size].tolist()): n for size, places, counts in phrases.phrase_intervals(numbers, 4) for p, n in zip(places, counts)}
    windows = Counter(tuple(numbers[i : i + s].tolist()) for s in range(1, 5) for i in range(len(numbers) - s + 1))
    assert got == {w: n for w, n in windows.items() if 0 not in w}


def test_phrases_have_the_same_hash_in_tasks_and_columns(spark):
    hashes = phrases._hashes(phrases.words_of(["été old barn".encode()])[1])[1:]
    want = [int(phrases.window_hashes(hashes[:n], n)[0]) for n in (1, 2, 3)]
    rows = spark.createDataFrame([("été",), ("été old",), ("été old barn",)], "phrase string")
    assert [r[0] & (2**64 - 1) for r in rows.select(phrases.phrase_hash(F.col("phrase"))).collect()] == want


def test_only_pieces_of_frequent_windows_stay():
    table = np.zeros(1 << phrases.MARK_BITS - 6, np.int64)
    hashes = phrases._hashes(phrases.words_of([b"a b c d e"])[1])
    for window in ([1, 2], [2, 3], [4, 5], [5, 1]):
        place = int(phrases.window_hashes(hashes[window], 2)[0]) >> 64 - phrases.MARK_BITS
        table.view(np.uint64)[place >> 6] |= np.uint64(1 << (place & 63))
    cut = lambda *numbers: phrases._only_frequent(np.array(numbers), hashes, table, 2).tolist()
    assert cut(0, 1, 2, 3, 4, 5, 1, 0, 4, 5, 0, 1, 2, 3, 0) == [0, 1, 2, 3, 0, 4, 5, 1, 0, 1, 2, 3, 0]
    assert cut(0) == cut(0, 1, 0) == cut(0, 3, 1, 3, 0) == [0]
