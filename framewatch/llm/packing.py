"""Documents packed into training sequences of a fixed number of tokens.

A document is cut into full windows and one shorter rest. How the rests are
combined depends only on how many there are of each length, a histogram of at
most ``window`` numbers. Shallow combinations of lengths that fill a window are
enumerated, non-negative least squares gives how often to use each, the counts
are rounded to what the histogram holds, and what remains is packed greedily,
largest length first. Pieces then take the places of their length in turn.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewatch.llm.bpe import Vocabulary, batches
from framewatch.llm.order import running_total

WINDOW = 2048
END_ID = 1
_STEPS = 200
_SMALLEST = 64  # lengths tried as the smallest of three


def token_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """``(id, doc_tokens, start, length, ids_crc32)`` of every piece of every row.

    A document's ids are those of its whole text, then ``end_id``; a null or
    empty text has only that one. ``with_ids`` adds the piece's ids as
    little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = end_id.to_bytes(4, "little")
    kind = "doc_tokens bigint, start bigint, length bigint, ids_crc32 bigint, ids binary"

    def cut(texts: pa.Array) -> pa.Array:
        sizes, rows = [], []
        for part in batches(texts):
            for ids in shared.value.encode(part):
                ids += end
                n = len(ids) // 4
                for start in range(0, n, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((n, start, len(piece) // 4, zlib.crc32(piece), piece if with_ids else None))
                sizes.append(-(-n // window))
        columns = [list(c) for c in zip(*rows)] or [[]] * 5
        types = [pa.int64()] * 4 + [pa.binary()]
        names = ["doc_tokens", "start", "length", "ids_crc32", "ids"]
        pieces = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        return pa.ListArray.from_arrays(pa.array([0, *accumulate(sizes)], pa.int32()), pieces)

    rows = docs.select(F.col(id_col).alias("id"), F.explode(F.arrow_udf(cut, f"array<struct<{kind}>>")(text_col)).alias("piece"))
    return rows.select("id", "piece.*") if with_ids else rows.select("id", "piece.*").drop("ids")


def _combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pairs and threes of the given lengths that fill a window; pairs have a zero in front."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    found = []
    for small in [0, *lengths[:: max(1, len(lengths) // _SMALLEST)].tolist()]:
        middle = lengths[(lengths >= small) & (2 * lengths <= window - small)]
        middle = middle[present[window - small - middle]]
        found.append(np.stack([np.full(len(middle), small), middle, window - small - middle], 1))
    return np.concatenate(found)


def _least_squares(parts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts of the combinations that best reproduce the histogram.

    Multiplicative steps keep all counts non-negative and never raise the
    squared error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    pull = wanted[parts].sum(1)
    repeats = np.ones(len(parts))
    for _ in range(_STEPS):
        made = np.bincount(parts.ravel(), np.repeat(repeats, parts.shape[1]), len(counts))
        made[0] = 0
        repeats *= pull / np.maximum(made[parts].sum(1), 1e-12)
    return repeats


def packing_plan(counts: np.ndarray, window: int = WINDOW) -> list[tuple[list[int], int]]:
    """Sequences as ``(lengths, repeats)``, which use ``counts[n]`` pieces of each length ``n`` in all.

    ``counts`` has ``window + 1`` entries. The number of different sequences
    depends on the window only, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    parts = _combinations(np.flatnonzero(left), window)
    repeats = np.rint(_least_squares(parts, left)).astype(np.int64) if len(parts) else np.empty(0, np.int64)
    for i in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())].tolist():
        used, times = np.unique(parts[i][parts[i] > 0], return_counts=True)
        n = min(int(repeats[i]), int((left[used] // times).min()))
        if n:
            plan.append((parts[i][parts[i] > 0].tolist(), n))
            left[used] -= n * times
    while left.any():
        lengths, room, free = [], window, left.copy()
        while (fits := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= lengths[-1]
        used, times = np.unique(lengths, return_counts=True)
        n = int((left[used] // times).min())
        plan.append((lengths, n))
        left[used] -= n * times
    return plan


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Needs the columns ``id, start, length, ids_crc32``, lengths from 1 to
    ``window``. Sequences are filled from offset 0 without gaps. The pieces are
    read twice, so pass a stored table. Equal rows take different places.
    """
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    first, taken, runs = 0, np.zeros(window + 1, np.int64), []
    for lengths, repeats in packing_plan(counts, window):
        offset = 0
        for n in lengths:
            runs.append((n, int(taken[n]), first, offset))
            taken[n] += repeats
            offset += n
        first += repeats
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    codes = (runs[:, 0] << 48) + runs[:, 1]

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy()
        run = runs[np.searchsorted(codes, (length.to_numpy() << 48) + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], ["sequence_id", "offset"])

    ranked = running_total(pieces, "length", ["id", "start", "ids_crc32"], F.lit(1), "_rank")
    placed = ranked.withColumn("_place", F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, n_tokens, ids)``: the ids of each sequence, padded to the window.

    ``packed`` must hold the ids of its pieces. A sequence whose number of
    tokens is a power of two stays as long as it is.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit("").cast("binary"), lambda a, p: F.concat(a, p["ids"]))
    padding = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), (F.lit(window) - F.col("n_tokens")).cast("int"))
    whole = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    return full.select("sequence_id", "n_tokens", F.when(whole, ids).otherwise(F.concat(ids, F.unhex(padding))).alias("ids"))
