"""Differences between sources against plain Python over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from framewatch.llm import divergence


def plain(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = []
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        number = lambda s, t: counts[lang, s][t]
        total = {s: sum(number(s, t) for t in kept) + 2 * len(kept) for s in sources}
        p = {s: [1 + 10**9 * (number(s, t) + 2) // total[s] for t in kept] for s in sources}
        everywhere = [sum(number(s, t) for s in sources) for t in kept]
        q = [1 + 10**9 * (n + 2) // (sum(everywhere) + 2 * len(kept)) for n in everywhere]
        for s in sources:
            pairs = [(-sum(map(gap, p[s], p[o])), o.encode()) for o in sources if o != s]
            terms = [(-gap(a, b), t.encode()) for a, b, t in zip(p[s], q, kept) if number(s, t) and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(9)
    words = ["the", "The", "café", "CAFÉ", "éa", "x1y", "zebra", "no-one", "a", "日本", "under_score"] + [f"w{c}" for c in "abcdefgh"]
    rows = []
    for i in range(300):
        source = rng.choice(["web", "web", "news", None, "é", "Web"])
        some = words[: 8 if source == "news" else None]
        rows.append((rng.choice(["en", "en", "de", None]), source, " ".join(rng.choices(some, k=rng.randint(0, 30)))))
    return rows + [("en", "silent", None), ("en", "marks", "12 34 !"), ("xx", "a", "rare"), ("xx", "b", "words"), ("xx", "c", None), ("yy", "alone", "the " * 40)]


def test_divergence_equals_counting_everything(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, item string, p int").repartition(6)
    got = divergence.source_divergence(docs, min_docs=5, top=4).collect()
    assert sorted(map(tuple, got)) == plain(rows, 5, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_runs_merge_to_the_sums_of_their_terms(monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_TERMS", 2)
    rng = random.Random(2)
    runs, want = [], defaultdict(lambda: [0, Counter()])
    for _ in range(7):
        texts = [" ".join(rng.choices(["a", "b", "ba", "c", "é", "zz", "q"], k=9)).encode() for _ in range(3)]
        sources = [rng.choice("st") for _ in texts]
        runs += divergence._runs("en", sources, texts, 3)
        for source, text in zip(sources, texts):
            for term, n in Counter(text.split()).items():
                want[term][0] += 1
                want[term][1][source] += n
    runs.sort(key=lambda r: (r["shard"], r["first"].encode()))
    got = list(divergence.merge_runs(iter(runs)))
    assert len(got) == len(want) and {term: [n, counts] for _, term, n, counts in got} == want


def test_shares_beyond_64_bits_are_exact():
    counts, total = np.array([5, 4 * 10**12]), np.array([10**13, 10**13])
    assert divergence._np_share(counts, total).tolist() == [1 + 10**9 * (n + 2) // 10**13 for n in counts.tolist()]
