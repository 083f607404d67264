"""Targets against step-by-step resharing, and the mixture's promises on small tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from framewatch.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, fixed = sum(sizes.values()), {}, set()
    while True:
        left = total - sum(most * sizes[s] for s in fixed)
        free = [s for s in names if s not in fixed]
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in fixed}
        fixed |= over


def test_targets(spark):
    rng = random.Random(2)
    for n in (1, 2, 7, 20):
        sizes = {**{f"s{i}é" if i % 3 else f"S{i}": int(rng.paretovariate(0.5)) for i in range(n)}, None: 50}
        rows = spark.createDataFrame([(s, x) for s, x in sizes.items()], "source string, size long")
        got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_shards_share_the_slots_exactly():
    slots = np.array([5, 0, 9000, 20_000, 3])
    shards = -(-slots.sum() // 4096)
    drawn = [mixing.shard_counts(slots, i, int(shards)) for i in range(shards)]
    assert (sum(c for c, _ in drawn) == slots).all()
    assert all((before == sum((c for c, _ in drawn[:i]), np.zeros(5, int))).all() for i, (_, before) in enumerate(drawn))
    assert [c.sum() for c, _ in drawn[:-1]] == [4096] * (shards - 1)


def test_permutations():
    for n in (1, 2, 3, 5, 1000, 4097):
        assert sorted(mixing.permuted(np.arange(n), n, 12)) == list(range(n))
    assert (mixing.permuted(np.arange(1000), 1000, 1) != mixing.permuted(np.arange(1000), 1000, 2)).any()


def test_mixture(spark, made_up_texts):
    rng = random.Random(4)
    texts = [t for t in made_up_texts] * 12
    rows = [(i, t, rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i, t in enumerate(texts)] + [(None, None, None, None), (5, "x y", "b", "")] + [(7, "p q r", "c", "")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").withColumn("size", mixing.word_count(F.col("text")))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    mixed = mixing.mix(docs, ["doc_id", "digest"], block_words=32)
    got = mixed.withColumn("taken", mixing.taken_words(F.col("takes"))).withColumn("texts", mixing.mixed_texts(F.col("text"), F.col("takes"))).collect()
    assert len(got) == len(rows)
    of = {}
    for r in got:
        assert r.size == len((r.text or "").split()) and r.taken <= 3 * r.size
        assert sum(len(t.split()) for t in r.texts) == r.taken
        assert all(t == r.text for t in r.texts if len(t.split()) == r.size)
        of.setdefault(r.source, []).append(r)
    for group in of.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 64
        assert group[0].source_size == sum(r.size for r in group)
    again = mixing.mix(docs.repartition(3), ["doc_id", "digest"], block_words=32).collect()
    key = lambda r: (str(r.doc_id), str(r.text), str(r.takes))
    assert sorted(map(key, again)) == sorted(map(key, got))
    assert mixing.mix(docs.limit(0), ["doc_id"]).count() == 0


def test_small_sources_reach_their_targets(spark):
    sizes = {"a": 21, "b": 50, "c": 257, "d": 513, "e": 40_000, "f": 1}
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    got = {r.source: r for r in mixing.mix(docs, ["doc_id"]).withColumn("taken", mixing.taken_words(F.col("takes"))).collect()}
    assert all(got[s].taken == got[s].target == 3 * sizes[s] for s in "abcdf")
    assert abs(got["e"].taken - got["e"].target) <= 128


def test_many_small_sources_come_near_their_targets(spark):
    docs = spark.range(240).select("id", F.format_string("s%02d", F.col("id") % 60).alias("source"), F.lit(25).alias("size"))
    mixed = mixing.mix(docs, ["id"]).withColumn("taken", mixing.taken_words(F.col("takes")))
    got = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert {round(r.target) for r in got} == {50, 100, 150}
    assert all(abs(r.taken - r.target) <= r.target / 10 for r in got)
