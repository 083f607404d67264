"""Languages of a text, span by span.

A word's script narrows down the languages that it can belong to, and the byte
trigrams of the word score those. The most likely sequence of labels is then found
with the Viterbi algorithm, where each change of language costs a penalty. A
foreign name stays part of the sentence around it, and a quoted sentence becomes
a span of its own.

All documents of a block advance word by word together, so a text of any length
is labelled as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewatch.llm.order import in_sample

#: At most about this many documents of each language are read to learn it.
SAMPLE = 5000
#: Natural logarithm of how much more likely a text must become for a change of language.
PENALTY = 12.0
#: A language uses a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01
BUCKET_BITS = 16
#: Bytes of text in one block.
BLOCK_BYTES = 16 << 20

#: First code point of each run of Unicode blocks, and its script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]
_FIRSTS = np.array([first for first, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class Words:
    """The words of several texts: which distinct word stands where, and whose text it is."""

    distinct: list[str]
    numbers: np.ndarray
    lengths: np.ndarray  # words of each text


def words_of(texts: list[bytes | None]) -> Words:
    """Runs of letters; other characters beyond ASCII belong to a word only beside a letter."""
    joined = b" \n ".join([b"", *((t or b"").lower().translate(_LETTERS) for t in texts)])
    split = pc.split_pattern(pa.array([joined], pa.large_binary()).cast(pa.large_string()), " ")
    coded = split.flatten().dictionary_encode()  # "" comes first, then the start of a text
    numbers, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    worded = np.array([any(map(str.isalpha, w)) for w in distinct])
    text = np.cumsum(numbers == 1) - 1
    keep = worded[numbers]
    return Words(distinct, numbers[keep], np.bincount(text[keep], minlength=len(texts)))


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte trigram of the words with a space on both sides, and where each word's begin."""
    coded = [w.encode() for w in words]
    joined = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8).astype(np.uint32)
    value = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]
    sizes = np.array([len(w) for w in coded], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(len(value), bool)
    inside[starts[1:] - 1] = False  # from the end of one word into the next
    buckets = value[inside] * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    return buckets, np.cumsum(sizes) - sizes


def scripts_of(words: list[str]) -> np.ndarray:
    """Number of the script of each word's first letter."""
    points = np.array([ord(next(filter(str.isalpha, w), w[:1])) for w in words], np.int64)
    return _SCRIPT[np.searchsorted(_FIRSTS, points, "right") - 1]


@dataclass
class Model:
    """What distinguishes the languages: scores of trigrams, and the scripts each language uses."""

    langs: list[str]
    trigrams: np.ndarray  # bucket x language
    scripts: np.ndarray  # script x language

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Logarithm of each word's likelihood in each language; minus infinity where the script rules it out."""
        buckets, starts = _trigrams(words)
        scores = np.add.reduceat(self.trigrams[buckets], starts, axis=0)
        return np.where(self.scripts[scripts_of(words)], scores, -np.inf)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn the languages that ``lang`` names from ``text``; rows where either is null are passed over.

    Of each language about ``sample`` documents are read, chosen by a hash of the text.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("binary").alias("text"))
    totals = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, total in totals.items():
        chosen = chosen | ((F.col("lang") == lang) & in_sample(F.xxhash64("text"), sample, total))

    def count(batches):
        for b in batches:
            langs = np.array(b.column(0).to_pylist(), object)
            for lang in np.unique(langs).tolist():
                words = words_of(b.column(1).filter(pa.array(langs == lang)).to_pylist())
                own, times = np.unique(words.numbers, return_counts=True)
                if len(own):
                    some = [words.distinct[i] for i in own]
                    buckets, starts = _trigrams(some)
                    each = np.repeat(times, np.diff(starts, append=len(buckets)))
                    n = np.concatenate((np.bincount(buckets, each, 1 << BUCKET_BITS), np.bincount(scripts_of(some), times, len(_NAMES)))).astype(np.int64)
                    found = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(n[found])], ["lang", "feature", "n"])

    counted = docs.where(chosen).mapInArrow(count, "lang string, feature bigint, n bigint")
    rows = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(rows["lang"]))
    n = np.zeros(((1 << BUCKET_BITS) + len(_NAMES), len(langs)))
    n[rows["feature"].to_numpy(np.int64), np.searchsorted(langs, rows["lang"].to_numpy()) if langs else []] = rows["n"]
    trigrams, scripts = n[: 1 << BUCKET_BITS] + 0.5, n[1 << BUCKET_BITS :]
    used = scripts >= SCRIPT_SHARE * scripts.sum(0)
    used[~(used & (scripts > 0)).any(1)] = True  # a script that no language uses tells nothing
    return Model(langs, np.log(trigrams / trigrams.sum(0)).astype(np.float32), used)


def most_likely(scores: np.ndarray, numbers: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every word in the best sequence of each text.

    ``scores`` has a row for each distinct word, ``numbers`` the words of all texts
    one after the other, ``lengths`` how many each text has.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")  # texts with a word at each place
    best = np.zeros(len(numbers), np.int32)  # the label that a change comes from
    stays = np.ones((len(numbers), scores.shape[1]), bool)
    total = np.zeros((len(lengths), scores.shape[1]))
    for t, n in enumerate(running.tolist()):
        at, some = first[:n] + t, total[:n]
        if t:
            best[at] = top = some.argmax(1)
            changed = some[np.arange(n), top][:, None] - penalty
            stays[at] = some >= changed
            np.maximum(some, changed, out=some)
        some += scores[numbers[at]]
    labels, label = np.zeros(len(numbers), np.int32), total.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        labels[at] = label[:n]
        label[:n] = np.where(stays[at, label[:n]], label[:n], best[at])
    return labels


def _label(texts: list[bytes | None], model: Model, penalty: float) -> list[pa.Array]:
    words = words_of(texts)
    used, numbers = np.unique(words.numbers, return_inverse=True)
    n_texts, langs = len(texts), pa.array(model.langs, pa.string())
    text = np.repeat(np.arange(n_texts), words.lengths)
    if len(used) and model.langs:
        distinct = [words.distinct[i] for i in used]
        labels = most_likely(model.word_scores(distinct), numbers, words.lengths, penalty)
        letters = np.array([len(w) for w in distinct])[numbers]
    else:
        text, labels, letters = (np.zeros(0, np.int64) for _ in range(3))
    width = max(1, len(langs))
    share = np.bincount(text * width + labels, letters, n_texts * width).reshape(n_texts, width)
    whole, top = share.sum(1), share.argmax(1)
    score = share.max(1) / np.maximum(whole, 1)
    names = pa.array(np.where(whole > 0, np.array([*model.langs, "und"], object)[top], "und"), pa.string())
    starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    sizes = np.diff(starts, append=len(text))
    spans = pa.StructArray.from_arrays([langs.take(pa.array(labels[starts])), pa.array(sizes)], ["lang", "words"])
    offsets = np.searchsorted(text[starts], np.arange(n_texts + 1))
    return [names, pa.array(score), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)]


def label_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", penalty: float = PENALTY) -> DataFrame:
    """``(id, lang, score, spans)``, one row for each row of ``docs``.

    ``lang`` is the language of most of the text's letters and ``score`` their share;
    ``spans`` lists the languages in order, with the number of words of each span. A null
    text, or one without a letter, is ``und`` with the score 0 and no spans. Only the text
    is looked at; repeated rows get equal results.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def blocks(batches) -> Iterator[tuple[pa.Array, list]]:
        ids, texts, filled = [], [], 0
        for b in batches:
            start = 0
            for i, t in enumerate(b.column(1).to_pylist()):
                texts.append(t)
                filled += len(t or b"")
                if filled >= BLOCK_BYTES:
                    yield pa.concat_arrays([*ids, b.column(0).slice(start, i + 1 - start)]), texts
                    ids, texts, filled, start = [], [], 0, i + 1
            ids.append(b.column(0).slice(start))
        if texts:
            yield pa.concat_arrays(ids), texts

    def run(batches):
        for ids, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([ids, *_label(texts, held.value, penalty)], ["id", "lang", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double, spans array<struct<lang string, words bigint>>")
