"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; bit *i* is the majority vote of bit *i* over the
hashes of a text's shingles. Texts are linked when their fingerprints differ in
at most ``max_bits`` bits, and linked texts form groups.

Links are found without comparing all pairs. The fingerprint is cut into
segments, each with a radius, so that two fingerprints within ``max_bits`` agree
in at least one segment up to its radius (the radii plus one sum to
``max_bits + 1``). Every fingerprint is stored under its segment values; it looks
up the small Hamming ball around each of them, and every match is verified on
all 64 bits. Equal fingerprints are one node, so a large group of copies costs
one lookup.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewatch.llm.texts import spaced, word_bounds
from framewatch.operators.components import connected_components

SHINGLE = 4
MAX_BITS = 4
SEED = 42
_CHUNK = 1 << 18


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of one text; zero without words.

    ASCII capitals are lower-cased. A text of fewer than ``shingle`` words is
    one shingle. A bit is set when more than half of the shingles set it.
    """
    joined = spaced(text.lower() if text else None)
    starts, ends = word_bounds(joined)
    if not len(starts):
        return 0
    ends = ends[min(shingle, len(ends)) - 1 :]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(ends), _CHUNK):
        spans = zip(starts[i : i + _CHUNK].tolist(), ends[i : i + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches):
        for b in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def segments(max_bits: int, parts: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of each segment of a 64-bit fingerprint."""
    radii = [(max_bits + 1) // parts - 1 + (i < (max_bits + 1) % parts) for i in range(parts)]
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii) if r >= 0]


def _bits(fp: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1))


def _keys(fp: Column, cut: list[tuple[int, int, int]], ball: bool) -> Column:
    """Lookup keys ``(segment, value)``: the stored values, or the balls around them.

    Two values that differ do so in opposite ways at the lowest differing
    bit, so only the side with a zero there looks the other one up.
    """
    keys = []
    for n, (shift, width, radius) in enumerate(cut):
        value = _bits(fp, shift, width)
        flips = [0]
        if ball:
            flips += [sum(1 << i for i in c) for r in range(1, radius + 1) for c in combinations(range(width), r)]
        near = F.filter(F.array(*map(F.lit, flips)).cast("array<bigint>"), lambda m: value.bitwiseAND(m.bitwiseAND(-m)) == 0)
        keys.append(F.transform(near, lambda m: F.struct(F.lit(n).alias("part"), value.bitwiseXOR(m).alias("value"))))
    return F.explode(F.concat(*keys))


def links(fps: DataFrame, max_bits: int = MAX_BITS, parts: int = 3) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct fingerprints within ``max_bits`` bits.

    Three parts suit up to about a billion distinct fingerprints; with more,
    two parts keep the number of values under one key small.
    """
    cut = segments(max_bits, parts)
    stored = fps.select(F.col("fp").alias("dst"), _keys(F.col("fp"), cut, False).alias("k"))
    asked = fps.select(F.col("fp").alias("src"), _keys(F.col("fp"), cut, True).alias("k"))
    near = (F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    pairs = asked.select("src", "k.*").join(stored.select("dst", "k.*"), ["part", "value"]).where(near)
    return pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fp, component_id)``, one row for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to. Null and empty
    texts have the fingerprint zero and link like any other. Rows without an id
    take part in the links but are never a group's smallest id; a group of only
    such rows has a null ``component_id``. Repeated rows are returned as often as
    they come.
    """
    ids = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    nodes = ids.groupBy("fp").agg(F.min("id").alias("least"))
    groups = connected_components(nodes.select(F.col("fp").alias("id")), links(nodes.select("fp"), max_bits))
    member = groups.select(F.col("id").alias("fp"), "component").join(nodes, "fp")
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    of_fp = member.select("fp", "component").join(least, "component").select("fp", "component_id")
    return ids.join(of_fp, "fp").select("id", "fp", "component_id")


def fingerprint_text(fp: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
