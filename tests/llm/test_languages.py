"""Labelled texts against plain Python, and accuracy on texts that were not learned from."""

import random

import numpy as np

from framewatch.llm import languages


def made_up_text(rng, lang, n):
    """Word salad from a few syllables for each language."""
    syllables = {"aa": "ba do ki lu".split(), "bb": "str ong eth ill".split(), "cc": "да не ку ло".split()}[lang]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def plain_labels(scores, penalty):
    best = {label: (s, [label]) for label, s in enumerate(scores[0])}
    for row in scores[1:]:
        step = {}
        for label, s in enumerate(row):
            value, path = max(((v - penalty * (before != label), p) for before, (v, p) in best.items()), key=lambda x: x[0])
            step[label] = (value + s, [*path, label])
        best = step
    return max(v for v, _ in best.values())


def test_best_sequence_equals_plain_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 4, (30, 3))
    lengths = np.array([0, 7, 40, 1, 40, 0, 300])
    numbers = rng.integers(0, 30, lengths.sum())
    labels = languages.most_likely(scores, numbers, lengths, 3.0)
    start = 0
    for n in lengths.tolist():
        own, rows = labels[start : start + n], scores[numbers[start : start + n]]
        if n:
            value = rows[np.arange(n), own].sum() - 3.0 * np.count_nonzero(np.diff(own))
            assert np.isclose(value, plain_labels(rows.tolist(), 3.0))
        start += n


def test_spans_and_accuracy(spark):
    rng = random.Random(6)
    known = [(i, rng.choice(["aa", "bb", "cc"]), 0) for i in range(150)]
    docs = spark.createDataFrame([(i, lang, made_up_text(rng, lang, 60)) for i, lang, _ in known] + [(900, None, "x"), (901, "dd", None)], "doc_id long, lang string, text string")
    model = languages.learn(docs)
    assert model.langs == ["aa", "bb", "cc"]
    mixed = made_up_text(rng, "aa", 30) + ". " + made_up_text(rng, "bb", 20) + "! " + made_up_text(rng, "cc", 4)
    odd = [None, "", "12 + 34 … ½", "Ба-да", mixed, made_up_text(rng, "aa", 9000), "ong", "東京"]
    new = [(i, made_up_text(rng, lang, 12)) for i, (_, lang, _) in enumerate(known)] + [(1000 + i, t) for i, t in enumerate(odd)]
    got = {r.id: r for r in languages.label_languages(spark.createDataFrame([(*r, 1.0) for r in new], "doc_id long, text string, score double"), model).collect()}
    assert len(got) == len(new) and all(got[i].lang == lang for i, (_, lang, _) in enumerate(known))
    assert [(got[1000 + i].lang, got[1000 + i].score, got[1000 + i].spans) for i in range(3)] == [("und", 0.0, [])] * 3
    assert got[1003].lang == "cc" and got[1007].lang in model.langs
    assert [tuple(s) for s in got[1004].spans] == [("aa", 30), ("bb", 20), ("cc", 4)] and 0 < got[1004].score < 1
    assert [tuple(s) for s in got[1005].spans] == [("aa", 9000)] and got[1005].score == 1.0
    nothing = languages.learn(docs.limit(0))
    assert {r.lang for r in languages.label_languages(docs, nothing).collect()} == {"und"}
    assert languages.label_languages(docs.limit(0), model).count() == 0
