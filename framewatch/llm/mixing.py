"""A training mixture of sources in given proportions.

The words of each source form one long stream, cut into blocks of equal
length; small sources have shorter blocks. The mixture is a row of slots, one
block each, divided into output shards. How many blocks of each source a shard
gets is drawn multinomially, in such a way that the shards together get exactly
each source's share. A
source's slots walk through a pseudorandom permutation of its blocks, a new one
for each pass, so no block comes a second time before all have come once.
Blocks are then joined to slots by their index.

Every draw depends only on the seed and the input, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewatch.llm.order import running_total
from framewatch.llm.texts import WORD

BLOCK_WORDS = 128
LEAST_BLOCKS = 32  # a source has at least so many blocks, or one for each word
SHARD_BLOCKS = 4096
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SEED = 7

TAKES = "array<struct<epoch:bigint,start:bigint,end:bigint>>"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``(source, source_size, target)``: the words that the mixture should take of each source.

    ``sizes`` has ``source, size``. Sources in code point order, null last, get
    the weights in turn and share the total by them. A source gives at most
    ``max_passes`` times its size; what it can't give goes to the others by
    weight. That is a common level per unit of weight, found by going through the
    sources from the soonest exhausted on.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = per.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_passes)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = most.withColumn("level", left / F.sum("weight").over(rest))
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    common = level.withColumn("common", F.first(free, ignorenulls=True).over(everything))
    target = F.least(F.col("most").cast("double"), F.col("common") * F.col("weight"))
    return common.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _split(counts: np.ndarray, n_left: int, rng: np.random.Generator) -> np.ndarray:
    """Draw which of ``counts`` items go to the first ``n_left`` slots."""
    left = rng.binomial(counts, n_left / counts.sum())
    while gap := n_left - int(left.sum()):
        room = counts - left if gap > 0 else left
        left = left + np.sign(gap) * np.minimum(rng.multinomial(abs(gap), room / room.sum()), room)
    return left


def shard_counts(slots: np.ndarray, shard: int, shards: int, seed: int = SEED, size: int = SHARD_BLOCKS) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each source in one shard, and in all shards before it.

    ``slots`` are the totals. The range of shards is halved down to this one;
    each half's counts are drawn from a seed of their own, so every task gets the
    same draws without seeing the others.
    """
    before, counts, low, high = np.zeros_like(slots), slots, 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = _split(counts, (middle - low) * size, np.random.default_rng([seed, low, high]))
        if shard < middle:
            counts, high = left, middle
        else:
            before, counts, low = before + left, counts - left, middle
    return counts, before


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Images of ``index`` under a pseudorandom permutation of ``range(n)``.

    Four Feistel rounds over the next power of four; images outside the range
    are mapped again until they fall inside.
    """
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            mixed = (right + salt) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def mix(
    docs: DataFrame,
    order: list[str],
    source_col: str = "source",
    size_col: str = "size",
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``takes``, the word ranges that the mixture takes.

    ``order`` are columns that tell rows apart; rows equal in them are
    interchangeable. A take has the pass (``epoch``) through the source that it
    belongs to; ranges of one pass don't overlap. Documents without words have no
    takes. One row for each source is read by the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.col(size_col).cast("bigint").alias("size"))
    rows = rows.select("*", *[F.col("row")[c].alias(f"_{i}") for i, c in enumerate(order)])
    sources = source_targets(rows.select("source", "size")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source))
    widths = [max(1, min(block_words, r.source_size // LEAST_BLOCKS)) for r in sources]
    blocks = np.array([-(-r.source_size // w) for r, w in zip(sources, widths)], np.int64)
    # By the source's own blocks, of which the last may be short: three times the size is three whole passes.
    passes = [r.target / r.source_size if r.source_size else 0.0 for r in sources]
    slots = np.array([max(int(p > 0), round(p * n)) for p, n in zip(passes, blocks.tolist())], np.int64)
    shards = -(-int(slots.sum()) // SHARD_BLOCKS)

    def draw(batches):
        for b in batches:
            for shard in b.column(0).to_pylist():
                counts, before = shard_counts(slots, shard, shards, seed)
                for s in np.flatnonzero(counts).tolist():
                    epoch, index = np.divmod(before[s] + np.arange(counts[s]), blocks[s])
                    block = np.empty_like(index)
                    for e in np.unique(epoch).tolist():
                        block[epoch == e] = permuted(index[epoch == e], int(blocks[s]), (seed * 1009 + s) * 1009 + e)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), s)), pa.array(block), pa.array(epoch)], ["s", "block", "epoch"])

    drawn = spark.range(0, shards, 1, max(1, min(shards, 1000))).mapInArrow(draw, "s bigint, block bigint, epoch bigint")
    numbered = spark.createDataFrame(
        [(i, r.source, r.source_size, r.target, w) for i, (r, w) in enumerate(zip(sources, widths))],
        "s long, _source string, source_size long, target double, width long",
    )
    known = rows.join(F.broadcast(numbered), F.col("source").eqNullSafe(F.col("_source")))
    placed = running_total(known, "s", [f"_{i}" for i in range(len(order))], F.col("size"), "at")
    placed = placed.select("row", "s", "source_size", "target", "width", "size", F.when(F.col("size") > 0, F.col("at")).alias("at"))

    width = F.col("width")
    spans = placed.where("at IS NOT NULL").select("s", "at", "size", "width")
    first, last = F.floor(F.col("at") / width), F.floor((F.col("at") + F.col("size") - 1) / width)
    pieces = spans.select("*", F.explode(F.sequence(first, last)).alias("block")).join(drawn.hint("merge"), ["s", "block"])
    start = F.greatest(F.col("block") * width - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * width - F.col("at"), F.col("size"))
    takes = pieces.groupBy(F.col("s").alias("_s"), F.col("at").alias("_at")).agg(
        F.sort_array(F.collect_list(F.struct("epoch", start.alias("start"), end.alias("end")))).alias("takes")
    )
    found = placed.join(takes, (F.col("s") == F.col("_s")) & (F.col("at") == F.col("_at")), "left")
    added = ("source_size", "target", "takes")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return found.select(*kept, "source_size", "target", F.coalesce("takes", F.array().cast(TAKES)).alias("takes"))


def taken_words(takes: Column) -> Column:
    """Words in the takes, repeats counted."""
    return F.aggregate(takes, F.lit(0).cast("bigint"), lambda n, t: n + t["end"] - t["start"])


def _texts(texts: pa.Array, takes: pa.Array) -> pa.Array:
    import re

    word = re.compile(WORD)
    out = []
    for text, ranges in zip(texts.to_pylist(), takes.to_pylist()):
        by_epoch: dict[int, list[list[int]]] = {}
        for t in ranges:
            own = by_epoch.setdefault(t["epoch"], [])
            if own and own[-1][1] == t["start"]:
                own[-1][1] = t["end"]
            else:
                own.append([t["start"], t["end"]])
        bounds = [m.span() for m in word.finditer(text or "")] if by_epoch else []
        out.append(
            [
                text if own == [[0, len(bounds)]] else "\n".join(text[bounds[a][0] : bounds[b - 1][1]] for a, b in own)
                for _, own in sorted(by_epoch.items())
            ]
        )
    return pa.array(out, pa.list_(pa.string()))


def mixed_texts(text: Column, takes: Column) -> Column:
    """The texts that the mixture holds of a document, one for each pass that took of it.

    A document taken whole keeps its text as it is; of others the taken
    passages remain, joined by line breaks.
    """
    return F.arrow_udf(_texts, "array<string>")(text, takes)
