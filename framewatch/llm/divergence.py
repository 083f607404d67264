"""How the sources of a language differ in their choice of words.

Counting is single-pass indexing in memory. A task fills a block with the terms
of its texts and writes it as runs, one for each hash shard, sorted by term. The
runs of a shard then pass through a heap, which adds up each term's occurrences
and documents while it holds little more than one chunk of every run.

Sources are compared over all terms that the language keeps, most of which any
one source lacks. So a pair of sources starts from the value that it would have
if both lacked every term. Corrections for the terms that one of them has follow
from how many terms occur how often; those for terms that both have are summed
while the terms stream by.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Bytes of text in one block; its postings take about 15 times as much memory.
BLOCK_BYTES = 8 << 20
#: Terms in one row of a run, and numbers in one matrix of a comparison.
CHUNK_TERMS, MATRIX = 512, 1 << 20

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_RUN = "lang string, shard int, first string, terms array<string>, docs array<bigint>, sizes array<int>, sources array<string>, counts array<bigint>"
_TERMS = "lang string, term string, docs bigint, sources array<string>, counts array<bigint>"
_SUMS = "lang string, source string, item string, value bigint"


def _block(sources: list[str], texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Postings of a block: its sorted terms, and ``term, source, count, documents`` of each posting."""
    joined = b" \n ".join([b"", *(t.lower().translate(_LETTERS) for t in texts)])
    split = pc.split_pattern(pa.array([joined], pa.large_binary()).cast(pa.large_string()), " ")
    coded = split.flatten().dictionary_encode()  # "" comes first, then the start of a document
    numbers, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    numbers = numbers[numbers > 0]
    doc = np.cumsum(numbers == 1) - 1
    order = pc.sort_indices(words).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs, n = np.unique((place[numbers] * len(texts) + doc)[numbers > 1], return_counts=True)
    names, of_doc = np.unique(np.array(sources, object), return_inverse=True)
    term, source = pairs // len(texts), of_doc[pairs % len(texts)]
    postings, at = np.unique(term * len(names) + source, return_inverse=True)
    counts = np.bincount(at, n, len(postings)).astype(np.int64)
    terms = words.take(pa.array(order)).cast(pa.large_binary()).to_pylist()
    return terms, postings // len(names), postings % len(names), counts, np.bincount(at, minlength=len(postings)), names.tolist()


def _runs(lang: str, sources: list[str], texts: list[bytes], shards: int) -> Iterator[dict]:
    terms, term, source, counts, docs, names = _block(sources, texts)
    shard = np.array([zlib.crc32(t) % shards for t in terms])[term] if len(term) else term
    for s in np.unique(shard).tolist():
        own = np.flatnonzero(shard == s)
        starts = np.flatnonzero(np.diff(term[own], prepend=-1))
        ends = np.append(starts[1:], len(own))
        in_docs = np.add.reduceat(docs[own], starts)
        for i in range(0, len(starts), CHUNK_TERMS):
            some = own[starts[i] : ends[min(i + CHUNK_TERMS, len(starts)) - 1]]
            held = [terms[t].decode() for t in term[own[starts[i : i + CHUNK_TERMS]]]]
            yield {
                "lang": lang, "shard": s, "first": held[0], "terms": held, "docs": in_docs[i : i + CHUNK_TERMS].tolist(),
                "sizes": (ends - starts)[i : i + CHUNK_TERMS].tolist(), "sources": [names[k] for k in source[some]], "counts": counts[some].tolist(),
            }


def _opened(row: dict, number: int) -> Iterator[tuple]:
    at = 0
    for term, docs, size in zip(row["terms"], row["docs"], row["sizes"]):
        yield term.encode(), number, docs, row["sources"][at : at + size], row["counts"][at : at + size]
        at += size


def merge_runs(rows: Iterator[dict]) -> Iterator[tuple[str, bytes, int, Counter]]:
    """``(lang, term, documents, counts by source)`` from the chunks of runs, sorted by shard and first term."""
    heap, ahead, number = [], next(rows, None), 0
    while heap or ahead:
        key = (ahead["lang"], ahead["shard"]) if not heap else key
        while ahead and (ahead["lang"], ahead["shard"]) == key and (not heap or ahead["first"].encode() <= heap[0][0][0]):
            chunk = _opened(ahead, number)
            heapq.heappush(heap, (next(chunk), chunk))
            ahead, number = next(rows, None), number + 1
        term, docs, counts = heap[0][0][0], 0, Counter()
        while heap and heap[0][0][0] == term:
            (_, _, more, sources, found), chunk = heap[0]
            docs += more
            for source, n in zip(sources, found):
                counts[source] += n
            following = next(chunk, None)
            heapq.heapreplace(heap, (following, chunk)) if following else heapq.heappop(heap)
        yield key[0], term, docs, counts


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``(lang, term, docs, sources, counts)`` of every term of every language.

    ``docs`` has ``lang``, ``source`` and ``text``, none of them null. ``docs`` of the result
    is the number of documents with the term, ``counts`` its occurrences in each of ``sources``.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, run_type, term_type = 4 * partitions, _arrow(_RUN), _arrow(_TERMS)

    def write_runs(batches):
        waiting, filled = defaultdict(lambda: ([], [])), 0

        def flush():
            while waiting:
                lang, (sources, texts) = waiting.popitem()
                yield from _batches(_runs(lang, sources, texts, shards), run_type, 64)

        for b in batches:
            for lang, source, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                text = text.as_py()  # one at a time: a batch may be larger than a block
                waiting[lang][0].append(source)
                waiting[lang][1].append(text)
                filled += len(text)
                if filled >= BLOCK_BYTES:
                    yield from flush()
                    filled = 0
        yield from flush()

    def merge(batches):
        rows = (row for b in batches for row in b.to_pylist())
        merged = (
            {"lang": lang, "term": term.decode(), "docs": n, "sources": list(counts), "counts": list(counts.values())}
            for lang, term, n, counts in merge_runs(rows)
        )
        yield from _batches(merged, term_type, 4096)

    runs = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(write_runs, _RUN)
    dealt = runs.repartition(partitions, "lang", "shard").sortWithinPartitions("lang", "shard", "first")
    return dealt.mapInArrow(merge, _TERMS)


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(columns))


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(some, schema)


def share(count: Column, total: Column) -> Column:
    """``1 + 1e9 * (count + 2) / total``, rounded down; exact for counts of any size."""
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)"), total.cast("decimal(19,0)"))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _np_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    if total.max(initial=0) > (1 << 63) // SCALE - 2:  # the product passes 64 bits
        count, total = count.astype(object), total.astype(object)
    return (1 + SCALE * (count + 2) // total).astype(np.int64)


def _np_gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _summed(lang: str, names: list[str], left: np.ndarray, right: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Values added up by pair of sources, each pair in both directions."""
    code = np.concatenate((left * len(names) + right, right * len(names) + left))
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.diff(code[order], prepend=-1))
    pairs, words = code[order][starts], pa.array(names)
    sums = np.add.reduceat(np.tile(values, 2)[order], starts)
    columns = [pa.array([lang] * len(pairs)), words.take(pa.array(pairs // len(names))), words.take(pa.array(pairs % len(names))), pa.array(sums)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def _one_sided(counted: DataFrame, sources: Broadcast) -> DataFrame:
    """What terms of one source add to its pairs, as if the other source lacked them.

    ``counted`` has ``lang, source, p, terms``: how many terms have the share ``p``.
    """

    def run(batches):
        for b in batches:
            groups = defaultdict(list)
            for lang, source, p, terms in zip(*(b.column(i).to_pylist() for i in range(4))):
                groups[lang, source].append((p, terms))
            for (lang, source), found in groups.items():
                names, bare, _, place = sources.value[lang]
                p, terms = np.array(found, np.int64).T
                me, step = place[source], max(1, MATRIX // len(p))
                for i in range(0, len(names), step):
                    others = np.setdiff1d(np.arange(i, min(i + step, len(names))), me)
                    more = _np_gap(p[:, None], bare[others]) - _np_gap(bare[me], bare[others])
                    if len(others):
                        yield _summed(lang, names, np.full(len(others), me), others, terms @ more)

    return counted.select("lang", "source", "p", "terms").mapInArrow(run, _SUMS)


def _two_sided(kept: DataFrame, sources: Broadcast) -> DataFrame:
    """What terms of both sources of a pair add, beyond what each adds alone."""

    def run(batches):
        for b in batches:
            groups = defaultdict(list)
            for lang, *held in zip(*(b.column(i).to_pylist() for i in range(3))):
                groups[lang].append(held)
            for lang, terms in groups.items():
                names, bare, total, place = sources.value[lang]
                source = np.array([place[s] for held, _ in terms for s in held])
                p = _np_share(np.array([n for _, counts in terms for n in counts], np.int64), total[source])
                after = np.concatenate([np.arange(len(held) - 1, -1, -1) for held, _ in terms])  # later sources of the term
                blocks = np.cumsum(after) // MATRIX
                for k in np.unique(blocks).tolist():
                    rows = np.flatnonzero((blocks == k) & (after > 0))
                    i = np.repeat(rows, after[rows])
                    if len(i):
                        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(after[rows]) - after[rows], after[rows])
                        p0, q0 = bare[source[i]], bare[source[j]]
                        more = _np_gap(p[i], p[j]) - _np_gap(p[i], q0) - _np_gap(p0, p[j]) + _np_gap(p0, q0)
                        yield _summed(lang, names, source[i], source[j], more)

    return kept.where(F.size("sources") > 1).select("lang", "sources", "counts").mapInArrow(run, _SUMS)


def _by_lang(groups: DataFrame) -> Broadcast:
    """Names, shares of a lacking term, totals and places of each language's sources.

    The result has a row for each pair of sources, so the sources themselves are few.
    """
    table = defaultdict(lambda: ([], [], []))
    for r in groups.select("lang", "source", "bare", "total").orderBy("lang", "source").toLocalIterator():
        for column, x in zip(table[r.lang], r[1:]):
            column.append(x)
    held = {k: (s, np.array(p, np.int64), np.array(n, np.int64), {x: i for i, x in enumerate(s)}) for k, (s, p, n) in table.items()}
    return groups.sparkSession.sparkContext.broadcast(held)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far each source lies from the others, and its own terms.

    A language keeps the terms found in at least ``min_docs`` of its documents. A
    group's share of a term is smoothed and scaled to a billion; two shares ``p`` and
    ``q`` differ by ``(p-q)**2 / (p+q)``, rounded down. ``pair`` rows hold the sum over
    all kept terms for every other source of the language, ``term`` rows the ``top``
    terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones. A source without terms is
    compared like any other; in a language that keeps none all values are zero.
    Repeated rows count as often as they come, and further columns are ignored.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    none = F.lit(0).cast("bigint")
    everywhere = F.aggregate("counts", none, lambda total, n: total + n)
    kept = term_frequencies(rows).where(F.col("docs") >= min_docs).withColumn("everywhere", everywhere).checkpoint()
    flat = kept.select("lang", "term", "everywhere", F.explode(F.arrays_zip("sources", "counts")).alias("h"))
    flat = flat.select("lang", "term", "everywhere", F.col("h.sources").alias("source"), F.col("h.counts").alias("count"))

    of_lang = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("everywhere").alias("n_lang"))
    of_group = flat.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = rows.select("lang", "source").distinct().join(of_group, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = groups.na.fill(0).withColumn("total", F.col("n") + 2 * F.col("v"))
    groups = groups.withColumn("bare", F.when(F.col("v") > 0, share(none, F.col("total"))).otherwise(1)).checkpoint()
    sources = _by_lang(groups)

    shares = flat.join(F.broadcast(groups), ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total")))
    one = _one_sided(shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms")), sources)
    a, b = groups.alias("a"), groups.alias("b")
    bare = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))).select(
        "a.lang", "a.source", F.col("b.source").alias("item"), (F.col("a.v") * gap(F.col("a.bare"), F.col("b.bare"))).alias("value")
    )
    pairs = bare.unionByName(one).unionByName(_two_sided(kept, sources)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = share(F.col("everywhere"), F.col("n_lang") + 2 * F.col("v"))
    terms = shares.withColumn("q", usual).where("p > q").select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = lambda df, part: df.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
    both = ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top))
    return both.select("lang", "source", "part", "item", "value", "rank")
