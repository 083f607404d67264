"""Passages that occur more than once, removed from whole texts.

Every word position that starts a full window is a suffix, and a window repeats
when another suffix shares its first ``window`` words: both then lie below one
deep node of the suffix tree. The tree is never built whole. Suffixes are split
into groups that can share such a node, each small enough for memory, and the
deep nodes of each group are found on their own:

* A group's key is a short word sequence inside the window, the one with the
  least hash, so equal windows have equal keys. Neighbouring suffixes mostly
  have the same key and travel as one row.
* A common line gives its key to windows of many texts that go on differently.
  Such crowded keys are counted first and split by the windows' hashes, which
  equal windows share too.
* A suffix carries the hash of its window, the label of its node at that depth,
  instead of the words.
* Copies inside one batch of texts are found at once; the batch sends each
  distinct window on once, so a passage in millions of documents is a few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewatch.llm.texts import slices, spaced, word_bounds

WINDOW = 35
ANCHOR = 12
_LABEL = 6  # bytes of a window's hash that a row carries; its group's key has 8 more
_PIECE = 1 << 17  # words hashed at once
GROUP_WINDOWS = 1 << 18  # windows of a group that is not split
_COUNTERS = 1 << 18  # keys are counted by their last bits
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SPANS = "array<struct<start:bigint,end:bigint>>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sequence_hashes(joined: bytes, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all sequences of each number of words, from one running sum over the bytes."""
    data = np.frombuffer(joined, np.uint8)
    if len(_powers[0]) < len(data):
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(2 * len(data), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    starts, ends = word_bounds(joined)
    return [
        _mixed((sums[ends[n - 1 :]] - sums[starts[: len(starts) - n + 1]]) * _powers[1][starts[: len(starts) - n + 1]])
        for n in lengths
    ]


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_keys(text: bytes | None, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Group key and label of every window of a text, in order."""
    anchor = min(anchor, window)
    words = (text or b"").split()
    keys, labels = [], []
    for i in range(0, len(words) - window + 1, _PIECE):
        short, full = _sequence_hashes(b" ".join(words[i : i + _PIECE + window - 1]), (anchor, window))
        keys.append(_running_min(short, window - anchor + 1))
        labels.append(full)
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(keys), np.concatenate(labels)


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(_COUNTERS - 1)).astype(np.int64)


def group_parts(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, group_windows: int = GROUP_WINDOWS) -> dict[int, int]:
    """Into how many parts the keys of each crowded counter are split.

    ``texts`` has ``doc, text``. Only counters of more than ``group_windows``
    windows reach the driver.
    """

    def count(batches):
        total = np.zeros(_COUNTERS, np.int64)
        for b in batches:
            for i, j in slices(b.column(0)):
                keys = np.concatenate([window_keys(t, window, anchor)[0] for t in b.column(0)[i:j].to_pylist()])
                total += np.bincount(_counter(keys), minlength=_COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    return {r.counter: -(-r.n // group_windows) for r in counted.where(F.col("n") > group_windows).collect()}


def _split_keys(keys: np.ndarray, labels: np.ndarray, parts: dict[int, int]) -> np.ndarray:
    """``keys`` with those of crowded counters replaced by one key for each part."""
    if not parts:
        return keys
    into = np.ones(_COUNTERS, np.uint64)
    into[list(parts)] = list(parts.values())
    into = into[_counter(keys)]
    return np.where(into > 1, _mixed(keys ^ _mixed((labels >> np.uint64(20)) % into + np.uint64(1))), keys)


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which are the first of their value."""
    _, first, inverse, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(values), bool)
    leads[first] = True
    return counts[inverse] > 1, leads


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end index of each run of set flags that no break cuts.

    ``breaks[i]`` says that item ``i`` starts something new.
    """
    before = np.concatenate(([False], flags[:-1]))
    after = np.concatenate((flags[1:] & ~breaks[1:], [False]))
    return np.flatnonzero(flags & (breaks | ~before)), np.flatnonzero(flags & ~after) + 1


_SUFFIXES = pa.schema([("key", pa.int64()), ("doc", pa.binary()), ("start", pa.int64()), ("end", pa.int64()), ("labels", pa.binary())])


def _suffix_rows(docs: list[bytes], texts: list[bytes | None], window: int, anchor: int, parts: dict[int, int]):
    """Rows of one range of a batch: repeats found in it (no labels), and its distinct windows.

    The repeats need no group any more, so their keys only spread them.
    """
    per_doc = [window_keys(t, window, anchor) for t in texts]
    sizes = np.array([len(k) for k, _ in per_doc], np.int64)
    if not sizes.sum():
        return
    keys, labels = (np.concatenate(x) for x in zip(*per_doc))
    owner = np.repeat(np.arange(len(docs)), sizes)
    place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    names = pa.array(docs, pa.binary())
    again, leads = _repeated(labels)
    keys = _split_keys(keys, labels, parts)

    first, last = _runs(again, place == 0)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(_mixed(labels[first] + owner[first].astype(np.uint64)).view(np.int64)),
            names.take(pa.array(owner[first])),
            pa.array(place[first]),
            pa.array(place[last - 1] + window),
            pa.array([b""] * len(first), pa.binary()),
        ],
        schema=_SUFFIXES,
    )
    first, last = _runs(leads, (place == 0) | np.concatenate(([True], keys[1:] != keys[:-1])))
    sent = labels[leads].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_LABEL].tobytes()
    edges = np.concatenate(([0], np.cumsum(last - first))) * _LABEL
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(sent)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys[first].view(np.int64)), names.take(pa.array(owner[first])), pa.array(place[first]), pa.array(place[last - 1] + window), packed],
        schema=_SUFFIXES,
    )


def _deep_nodes(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Repeated spans of whole groups of suffixes, those found before included."""
    sizes = np.array([len(x) // _LABEL for x in rows["labels"].to_pylist()], np.int64)
    data = np.frombuffer(b"".join(rows["labels"].to_pylist()), np.uint8).reshape(-1, _LABEL)
    labels = np.zeros((len(data), 8), np.uint8)
    labels[:, :_LABEL] = data
    row = np.repeat(np.arange(len(sizes)), sizes)
    key = rows["key"].to_numpy().view(np.uint64)[row]
    again, _ = _repeated(_mixed(labels.view("<u8")[:, 0] * np.uint64(_MULTIPLIER) ^ key))
    offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first, last = _runs(again, offset == 0)
    known = np.flatnonzero(sizes == 0)
    starts, ends = rows["start"].to_numpy(), rows["end"].to_numpy()
    docs = pa.array(rows["doc"].to_pylist(), pa.binary()).take(pa.array(np.concatenate((known, row[first]))))
    begin = np.concatenate((starts[known], starts[row[first]] + offset[first]))
    end = np.concatenate((ends[known], starts[row[first]] + offset[last - 1] + window))
    return pa.RecordBatch.from_arrays([docs, pa.array(begin), pa.array(end)], ["doc", "start", "end"])


def suffix_groups(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Suffixes of ``texts`` (``doc, text``) as rows of neighbours, with the key of their group.

    A group has about ``group_windows`` windows at most, apart from copies of one
    window. The texts are read once before, to count the keys.
    """
    parts = group_parts(texts, window, anchor, group_windows)

    def suffixes(batches):
        for b in batches:
            for i, j in slices(b.column(1)):
                yield from _suffix_rows(b.column(0)[i:j].to_pylist(), b.column(1)[i:j].to_pylist(), window, anchor, parts)

    return texts.mapInArrow(suffixes, "key bigint, doc binary, start bigint, end bigint, labels binary")


def repeated_spans(
    docs: DataFrame, text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR, group_windows: int = GROUP_WINDOWS
) -> DataFrame:
    """``(doc, spans)``: the word ranges of each distinct text that lie in a repeated window.

    ``doc`` is the MD5 digest of the text; texts without a repeated window have
    no row. Spans may overlap.
    """
    texts = docs.select(F.unhex(F.md5(text_col)).alias("doc"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")

    def nodes(batches):
        held: list[pa.RecordBatch] = []
        size = 0
        for b in batches:
            keys = b.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if size + b.nbytes > 16 << 20 and (cut or (held and held[-1].column(0)[-1].as_py() != keys[0])):
                yield _deep_nodes(pa.Table.from_batches([*held, b.slice(0, cut)]), window)
                held, size = [], 0
                b = b.slice(cut)
            held.append(b)
            size += b.nbytes
        if sum(map(len, held)):
            yield _deep_nodes(pa.Table.from_batches(held), window)

    groups = suffix_groups(texts, window, anchor, group_windows).repartition("key").sortWithinPartitions("key")
    spans = groups.mapInArrow(nodes, "doc binary, start bigint, end bigint")
    return spans.distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, total, removed = [], [], []
    for text, ranges in zip(texts, spans):
        words = (text.as_py() or b"").split()
        if ranges.is_valid:
            drop = np.zeros(len(words) + 1, np.int64)
            flat = ranges.values
            np.add.at(drop, flat.field("start").to_numpy(), 1)
            np.add.at(drop, flat.field("end").to_numpy(), -1)
            left = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]
        else:
            left = words
        kept.append(b" ".join(left))
        total.append(len(words))
        removed.append(len(words) - len(left))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"]
    )


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW, out: str = "cut") -> DataFrame:
    """``docs`` with a struct column ``out`` of ``text, n_words, n_removed``.

    ``text`` holds the words outside every repeated window, joined by single
    spaces. All copies of a passage go, the first included. Null and empty
    texts, and texts shorter than the window, lose nothing; a null text gives an
    empty one. Repeated rows count as copies of each other. A column that is
    already named ``out`` is replaced.
    """
    cut = F.arrow_udf(_cut, "text binary, n_words bigint, n_removed bigint")
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text_col)).alias("doc"))
    found = rows.join(repeated_spans(docs, text_col, window), "doc", "left")
    done = found.select("row", cut(F.col("row")[text_col].cast("binary"), "spans").alias("cut"))
    fields = [F.col("row")[c].alias(c) for c in docs.columns if c != out]
    text = F.struct(F.col("cut.text").cast("string").alias("text"), "cut.n_words", "cut.n_removed")
    return done.select(*fields, text.alias(out))
