"""Token ids against the tokenizers library, and packing as an exact round trip."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from framewatch.llm import packing
from framewatch.llm.bpe import Vocabulary, token_count

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(library, made_up_texts, monkeypatch):
    rng = random.Random(0)
    signs = list("ab 's'tT1 2\n\t\r\x0b\x0c\x1c\x1f\x85\xa0　é中😀½²_-%") + ["<|endoftext|>", "aaaa", "  ", "don't"]
    texts = made_up_texts + ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(2000)] + ["ab" * 3000 + "a" * 5001]
    vocabulary = Vocabulary.load(FILE)
    want = [ids_of(library, t) for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in vocabulary.encode(texts)] == want
    monkeypatch.setattr("framewatch.llm.bpe._PIECE", 50)
    assert vocabulary.count(texts) == [len(x) for x in want]


def test_token_count_column(spark, library, made_up_texts):
    docs = spark.createDataFrame(list(enumerate(made_up_texts)), "doc_id long, text string")
    got = docs.select("doc_id", token_count(spark, Vocabulary.load(FILE), docs["text"]).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in got] == [len(ids_of(library, t)) for t in made_up_texts]


def test_plan_uses_every_piece_once_with_little_padding():
    rng = np.random.default_rng(3)
    for n, window in ((0, 64), (5, 64), (3000, 64), (200_000, 2048)):
        counts = np.bincount(np.minimum(rng.geometric(2.5 / window, n), window), minlength=window + 1)
        plan = packing.packing_plan(counts, window)
        used = np.zeros(window + 1, np.int64)
        for lengths, repeats in plan:
            assert sum(lengths) <= window and repeats > 0
            np.add.at(used, lengths, repeats)
        assert (used == counts).all()
        if n >= 3000:
            padded = sum(r for _, r in plan) * window
            assert (padded - (counts * np.arange(window + 1)).sum()) / padded < 0.01


def test_round_trip(spark, library, made_up_texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts)] + [(None, "a b"), (3, "twice"), (3, "twice")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, Vocabulary.load(FILE), window=256, with_ids=True).checkpoint()
    packed = packing.pack(pieces, 256).checkpoint()
    whole = {r.sequence_id: r for r in packing.sequences(packed, 256).collect()}
    found = {}
    for r in packed.collect():
        ids = whole[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)]
        assert ids == r.ids
        found.setdefault(r.id, []).append((r.start, r.length, np.frombuffer(ids, "<u4").tolist()))
    for i, t in enumerate(made_up_texts):
        if i != 3:
            assert [x for _, _, ids in sorted(found[i]) for x in ids] == [*ids_of(library, t), 1]
    assert sum(r.length for r in packed.collect()) == sum(r.n_tokens for r in whole.values())
    for r in whole.values():
        assert len(r.ids) == 4 * (r.n_tokens if r.n_tokens & (r.n_tokens - 1) == 0 else 256)
    assert packing.pack(pieces.limit(0)).count() == 0
