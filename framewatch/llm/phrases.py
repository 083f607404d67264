"""Fixed phrases of each language: words that occur together more often than apart.

Texts are indexed where they are read. A task fills a shard with texts of one
language, numbers its words and builds the Burrows-Wheeler transform of the
numbers, with suffixes sorted as deep as the longest phrase. Every phrase is an
interval of that order, and its length is the phrase's count. One word more on
the left is a step through the transform; one word more on the right is an
interval inside the phrase's own. Counts of all shards are then summed by phrase.

A phrase is never more frequent than its parts. So words are counted first, then
pairs of frequent words, then phrases of three made of frequent pairs, and so on.
Tasks know the frequent parts from a bit table of fixed size: a false match costs an extra
row that the sum removes, and no frequent phrase is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_WORDS = 4
MIN_COUNT = 30
#: Bytes of text in one shard; its index takes about 15 times as much memory.
SHARD_BYTES = 8 << 20
#: The bit table of frequent parts has two to this power bits.
MARK_BITS = 27

#: Characters that end a piece; phrases lie within one piece.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_CUT = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")


def words_of(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Word numbers of all texts, zero at every end of a piece, and the words by number."""
    joined = b"\n".join([b"", *texts, b""]).lower().translate(_CUT).replace(b"\n", b" \n ")
    split = pc.split_pattern(pa.array([joined], pa.large_binary()).cast(pa.large_string()), " ")
    coded = split.flatten().dictionary_encode()
    numbers, words = coded.indices.to_numpy(), coded.dictionary  # "" comes first, then the end of a piece
    return numbers[numbers > 0] - 1, words.slice(1)


def _hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, 42) for w in words.cast(pa.large_binary()).to_pylist()], np.uint64)


def _turned(value: np.ndarray) -> np.ndarray:
    return value << np.uint64(21) | value >> np.uint64(43)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` words; ``hashes`` has one for each word."""
    value = hashes
    for known in range(1, size):
        value = _turned(value[:-1]) ^ hashes[known:]
    return value


def phrase_hash(phrase: Column) -> Column:
    """The same hash of a phrase as a column."""
    turned = lambda h: F.shiftleft(h, 21).bitwiseOR(F.shiftrightunsigned(h, 43))
    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("bigint"), lambda h, word: turned(h).bitwiseXOR(F.xxhash64(word)))


def _marks(phrases: DataFrame) -> np.ndarray:
    """The bit table with a bit set for each phrase; its size does not depend on the data."""
    place = F.shiftrightunsigned(phrase_hash(F.col("phrase")), 64 - MARK_BITS)
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    filled = phrases.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    rows = filled.toPandas()
    table = np.zeros(1 << MARK_BITS - 6, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MARK_BITS)
    return (table.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _only_frequent(numbers: np.ndarray, hashes: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """The pieces in which every window of ``size`` words is frequent, and that hold more than one window."""
    within = numbers > 0
    frequent = _marked(table, window_hashes(hashes[numbers], size)) if len(numbers) >= size else np.zeros(0, bool)
    for i in range(size):
        frequent &= within[i : i + len(frequent)]
    edges = np.diff(np.concatenate(([0], frequent.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + size - 1
    starts, ends = starts[ends - starts > size], ends[ends - starts > size]
    places = np.cumsum(ends - starts + 1)  # where each piece ends in the result, after a zero for each
    shift = np.repeat(places - ends, ends - starts)
    kept = np.zeros(places[-1] + 1 if len(places) else 1, numbers.dtype)
    words = np.arange(len(shift)) + np.repeat(np.arange(1, len(places) + 1), ends - starts)
    kept[words] = numbers[words - shift]
    return kept


def _suffix_order(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, sorted by their first ``depth`` numbers."""
    rank, known = numbers.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(key, kind="stable").astype(np.int32)
        key = key[order]
        rank[order] = np.cumsum(np.diff(key, prepend=key[0]) != 0)
        known += step
    return np.argsort(rank, kind="stable") if depth == 1 else order


def phrase_intervals(numbers: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, places, counts)`` of all phrases up to ``depth`` words, without zeros.

    ``places`` holds one occurrence of each phrase. ``numbers`` begins and ends with zero.
    """
    suffixes = _suffix_order(numbers, depth)
    before = numbers[suffixes - 1]
    by_word = np.argsort(before, kind="stable").astype(np.int32)  # where a step to the left leads from
    word = before[by_word]
    interval, whole = np.zeros(len(numbers), np.int32), np.ones(1, bool)
    for size in range(1, depth + 1):
        origin = interval[by_word]
        first = np.flatnonzero(np.append(True, (np.diff(word) != 0) | (np.diff(origin) != 0)))
        counts = np.diff(first, append=len(numbers))
        whole = whole[origin[first]] & (word[first] > 0)
        interval = np.repeat(np.arange(len(first), dtype=np.int32), counts)
        yield size, suffixes[first[whole]], counts[whole]


def _shard_counts(texts: list[bytes], size: int, table: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    numbers, words = words_of(texts)
    if table is None:
        counts = np.bincount(numbers, minlength=len(words))[1:]
        yield pa.array([""], pa.large_string()), np.array([counts.sum()])
        yield words.slice(1), counts
        return
    numbers = _only_frequent(numbers, _hashes(words), table, size - 1)
    if len(numbers) > 1:
        *_, (_, places, counts) = phrase_intervals(numbers, size)
        parts = [words.take(pa.array(numbers[places + i])) for i in range(size)]
        yield pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), counts


def phrase_counts(docs: DataFrame, size: int = 1, frequent: DataFrame | None = None) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of ``size`` words in the columns ``lang`` and ``text``.

    Words come with the empty phrase, which has the number of all words. For longer
    phrases ``frequent`` holds those that are a word shorter, and only phrases made
    of them are counted.
    """
    marks = docs.sparkSession.sparkContext.broadcast(None if frequent is None else _marks(frequent))

    def run(batches):
        waiting, filled = defaultdict(list), 0

        def flush():
            while waiting:
                lang, texts = waiting.popitem()
                for phrases, counts in _shard_counts(texts, size, marks.value):
                    for i in range(0, len(phrases), 1 << 16):
                        part = phrases.slice(i, 1 << 16).cast(pa.string())
                        columns = [pa.array([lang] * len(part), pa.string()), part, pa.array(counts[i : i + len(part)], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                text = text.as_py()  # one at a time: a batch may be larger than a shard
                waiting[lang].append(text)
                filled += len(text)
                if filled >= SHARD_BYTES:
                    yield from flush()
                    filled = 0
        yield from flush()

    rows = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    return rows.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _first_of_each(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; parts of a language are cut down before they meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256)).alias("_part")
    within = Window.partitionBy("lang", part).orderBy(*order)
    cut = scored.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    return cut.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's most firmly joined phrases.

    A phrase has two to four words and occurs ``a >= min_count`` times. Its score is
    ``2000000 * a / (l + r)``, rounded down, for the cut into two parts with ``l`` and
    ``r`` occurrences that makes it least. A phrase is left out where one with a
    further word has at least ``absorbed`` per cent of its occurrences. ``n`` is the
    number of words of the language.

    Words are told apart after lower-casing A-Z. A null language is ``und``; null and
    empty texts have no phrases, and repeated rows count as often as they come. Columns
    other than ``lang`` and ``text`` are ignored.
    """
    enough = F.col("n") >= min_count
    words = phrase_counts(docs).where(enough | (F.col("phrase") == "")).checkpoint()
    levels = [words.where("phrase != ''")]
    for size in range(2, MAX_WORDS + 1):
        levels.append(phrase_counts(docs, size, levels[-1]).where(enough).checkpoint())
    found, longer = (reduce(DataFrame.unionByName, levels[i:]) for i in (1, 2))
    parts = levels[0].unionByName(found)

    split = F.split("phrase", " ")
    text = lambda start, length: F.array_join(F.slice("_words", start, length), " ")
    cuts = found.withColumn("_words", split).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", text(F.lit(1), F.col("cut")).alias("left"), text(F.col("cut") + 1, F.size("_words")).alias("right"))
    of = lambda side, count: parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    sized = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    sized = sized.withColumn("_up", F.lit(2_000_000).cast("decimal(7,0)") * wide("a")).withColumn("_down", wide("l") + wide("r"))
    least = sized.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("_up div _down").alias("score"), "cut", "l", "r")).alias("c"))

    inner = longer.withColumn("_words", split)
    ends = F.explode(F.array(text(F.lit(1), F.size("_words") - 1), text(F.lit(2), F.size("_words") - 1))).alias("phrase")
    around = inner.select("lang", ends, "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    free = F.col("within").isNull() | (100 * wide("within") < absorbed * wide("a"))
    scored = least.join(around, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "c.l", "c.r", "c.score")
    totals = words.where("phrase = ''").select("lang", F.col("n"))
    ranked = _first_of_each(scored, top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
