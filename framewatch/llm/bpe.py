"""Byte-level BPE over batches of texts, by rank-synchronous merging of arrays.

Texts are cut into pre-tokens; each distinct one is encoded once. All of them
are held as one ragged array of symbols, and every step merges, in each
pre-token at the same time, all occurrences of its lowest-ranked pair. The
symbols that survive are the tokens.

The vocabulary is read from a ``tokenizers`` JSON file by the driver and travels
to the tasks as arrays; its size is fixed by the file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The byte-level split pattern: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same split in Python's faster engine, for texts without the characters that it classes otherwise.
_COMMON_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNUSUAL = re.compile("[\x1c-\x1f\x85\u00b2\u00b3\u00b9\u00bc-\u00be\u0250-\U0010ffff]")

_NONE = np.iinfo(np.int64).max
_PIECE = 1 << 20  # characters split at once
_CACHED = 1 << 18  # pre-tokens that a task remembers


def token_count(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Number of tokens of a text column's whole texts; 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([n for part in batches(texts) for n in shared.value.count(part)], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def batches(texts: pa.Array, rows: int = 256) -> Iterator[list[str | None]]:
    """The column's texts in short lists, so that few pre-tokens are held at once."""
    for i in range(0, len(texts), rows):
        yield texts[i : i + rows].to_pylist()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merge table of a byte-level BPE file, sorted by symbol pair."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    size: int
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = spec["model"]["vocab"]
        size = len(ids) + len(spec["added_tokens"])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        return cls(
            byte_ids=np.array([ids[c] for c in _byte_letters()], np.int64),
            pairs=pairs[order],
            ranks=order.astype(np.int64),
            merged=np.array([ids[a + b] for a, b in merges], np.int64)[order],
            special={t["content"]: t["id"] for t in spec["added_tokens"]},
            size=size,
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        rank, merged = self._pair(symbols, word, np.arange(len(symbols)))
        done_words, done_symbols = [], []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == _NONE
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbols[over])
                word, symbols, rank, merged, best = (x[~over] for x in (word, symbols, rank, merged, best))
                if not len(word):
                    break
            hit = rank == best
            # In a run of overlapping pairs (a a a) every other one merges, from the left.
            index = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
            hit &= (index - run) % 2 == 0
            keep = ~np.append(False, hit[:-1])
            symbols = np.where(hit, merged, symbols)[keep]
            word, rank, merged, hit = word[keep], rank[keep], merged[keep], hit[keep]
            changed = np.flatnonzero(hit | np.append(hit[1:], False))
            rank[changed], merged[changed] = self._pair(symbols, word, changed)
        if not done_words:
            return [b""] * len(words)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        data = symbols[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _pair(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that start at ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[place] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(found, self.ranks[place], _NONE), self.merged[place]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text; none for null. Special strings are single tokens."""
        if len(self._known) > _CACHED or not self._known:
            self._known = {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        words = [[part for piece in _pieces(t or "") for part in self._split(piece)] for t in texts]
        ids = [list(map(self._known.get, w)) for w in words]
        gaps = [[i for i, x in enumerate(found) if x is None] if None in found else [] for found in ids]
        new = sorted({w[i] for w, missing in zip(words, gaps) for i in missing})
        self._known.update(zip(new, self.encode_words([w.encode() for w in new])))
        for w, found, missing in zip(words, ids, gaps):
            for i in missing:
                found[i] = self._known[w[i]]
        return [b"".join(found) for found in ids]

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        return [len(ids) // 4 for ids in self.encode(texts)]

    def _split(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return _split(text)
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [w for p in parts for w in ([p] if p in self.special else _split(p))]


def _split(text: str) -> list[str]:
    return (regex.compile(SPLIT) if _UNUSUAL.search(text) else _COMMON_SPLIT).findall(text)


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text where white space begins, which is always between pre-tokens."""
    start = 0
    while len(text) - start > _PIECE:
        gap = regex.compile(r"(?<=\S)\s").search(text, start + _PIECE)
        if not gap:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]
