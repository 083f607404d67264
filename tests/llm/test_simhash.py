"""Fingerprints and groups against plain Python over all pairs."""

import re

import xxhash

from framewatch.llm import simhash


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits):
    root = {i: i for i, _ in fps}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in fps:
        for j, b in fps:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in fps}


def test_fingerprints_and_groups_equal_all_pairs(spark, made_up_texts):
    rows = [(i, t, "clash") for i, t in enumerate(made_up_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    fps = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    assert {i: r.fp & (2**64 - 1) for i, r in got.items()} == dict(fps)
    assert {i: r.component_id for i, r in got.items()} == plain_groups(fps, 4)
    for bits in (1, 9):
        groups = {r.id: r.component_id for r in simhash.near_duplicates(docs, max_bits=bits).collect()}
        assert groups == plain_groups(fps, bits)


def test_links_lose_no_pair_at_any_distance(spark):
    import random

    rng = random.Random(1)
    fps = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        fps |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 7)}
    fps = sorted(fps)
    signed = [(f - 2**64 if f >> 63 else f,) for f in fps]
    want = {(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= 4}
    for parts in (2, 3, 5):
        pairs = simhash.links(spark.createDataFrame(signed, "fp long"), 4, parts).collect()
        got = {tuple(sorted((r.src & (2**64 - 1), r.dst & (2**64 - 1)))) for r in pairs}
        assert got == want and len(pairs) == len(want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, None), (3, "")], "doc_id long, text string")
    got = sorted((r.id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 3), (-1, 7), (3, 3), (7, 7), (7, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
