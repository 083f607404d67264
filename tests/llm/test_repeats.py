"""Repeated passages against a plain count of every window."""

import re
from collections import Counter

from pyspark.sql import functions as F

from framewatch.llm import repeats


def plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_equals_a_count_of_all_windows(spark, made_up_texts):
    rows = [(i, t, "clash", i) for i, t in enumerate(made_up_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, row long").repartition(5)
    for window in (35, 5):
        got = repeats.remove_repeats(docs, window=window).orderBy("doc_id").collect()
        assert [(r.cut.n_words, r.cut.n_removed, r.cut.text) for r in got] == plain(made_up_texts, window)
        assert [(r.doc_id, r.doc, r.row) for r in got] == [(i, "clash", i) for i in range(len(rows))]


def test_texts_longer_than_one_piece(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_PIECE", 50)
    text = b" ".join(b"%d" % (i % 170) for i in range(400))
    keys, labels = repeats.window_keys(text)
    monkeypatch.undo()
    whole = repeats.window_keys(text)
    assert (keys == whole[0]).all() and (labels == whole[1]).all() and len(keys) == 366


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_line_is_split_into_small_groups(spark):
    line = " ".join(f"common{i}" for i in range(30))
    other = lambda i, side: " ".join(f"{side}{i}x{j}" for j in range(20))
    texts = [f"{other(i, 'a')} {line} {other(i, 'b')}" for i in range(400)]
    texts += [f"{other(3, 'a')} {line} tail", f"{line} {other(5, 'b')}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = docs.select(F.unhex(F.md5("text")).alias("doc"), F.col("text").cast("binary").alias("text"))
    sizes = repeats.suffix_groups(rows, group_windows=200).groupBy("key").agg((F.sum(F.length("labels")) / 6).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < 400
    spans = lambda **limit: {bytes(r.doc): {tuple(s) for s in r.spans} for r in repeats.repeated_spans(docs, **limit).collect()}
    words = lambda found: {d: {i for a, b in s for i in range(a, b)} for d, s in found.items()}
    split = words(spans(group_windows=200))
    assert split == words(spans()) and len(split) == 4
