"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with cosine ``c`` or more lie within ``eps = sqrt(2 - 2c)`` of
each other, and so do their projections. Vectors are projected on their leading
principal axes and sorted by grid cells of side ``eps``, then cut into blocks of
neighbours. A block is joined with the intervals of the sequence that can hold
partners: an interval whose bounding box is farther away than ``eps`` is skipped
whole, others are halved. Inside a pair of blocks the halving goes on, and only
what is left is compared, in double precision.

A pair of blocks returns a link count and a group for each vector, never the
linked pairs. Equal vectors are one vector with a count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewatch.llm.order import in_sample
from framewatch.operators.components import connected_components

MIN_COSINE = 0.9
AXES = 8
AXES_SAMPLE = 10_000  # distinct vectors that the axes are fitted to; links don't depend on the axes
BLOCK = 4096
MAX_BLOCKS = 4096  # blocks grow when there would be more, so their boxes stay small
_LEAF = 512


def _box(points: np.ndarray) -> np.ndarray:
    return np.concatenate((points.min(0), points.max(0)))


def _apart(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether no point of one box is within ``eps`` of the other."""
    k = len(a) // 2
    gap = np.maximum(0, np.maximum(a[:k] - b[k:], b[:k] - a[k:]))
    return bool(gap @ gap > eps * eps * (1 + 1e-9))


def partners(boxes: np.ndarray, i: int, eps: float) -> list[int]:
    """Blocks from ``i`` on that may hold vectors within ``eps`` of block ``i``."""
    k, found, todo = boxes.shape[1] // 2, [], [(i, len(boxes))]
    while todo:
        low, high = todo.pop()
        part = boxes[low:high]
        if _apart(boxes[i], np.concatenate((part[:, :k].min(0), part[:, k:].max(0))), eps):
            continue
        if high - low == 1:
            found.append(low)
        else:
            todo += [(low, (low + high) // 2), ((low + high) // 2, high)]
    return sorted(found)


def join_blocks(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, na: np.ndarray, nb: np.ndarray, same: bool, cosine: float):
    """Links and groups between two blocks of unit vectors, or inside one (``same``).

    ``pa_, pb`` are their projections, ``na, nb`` how many rows each vector stands
    for. Returns the weighted link counts of ``a`` and ``b`` and, for all vectors of
    both, the first vector of the group that the links make.
    """
    eps = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    links = np.zeros(len(a) + len(b), np.int64)
    group = np.arange(len(a) + len(b))
    shift = 0 if same else len(a)
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if (same and m <= i) or _apart(_box(pa_[i:j]), _box(pb[k:m]), eps):
            continue
        if max(j - i, m - k) > _LEAF:
            if j - i >= m - k:
                h = (i + j) // 2
                todo += [(i, h, k, m), (h, j, k, m)]
            else:
                h = (k + m) // 2
                todo += [(i, j, k, h), (i, j, h, m)]
            continue
        near = a[i:j] @ b[k:m].T >= cosine
        if same:
            near &= np.arange(i, j)[:, None] < np.arange(k, m)[None, :]
        if not near.any():
            continue
        links[i:j] += near @ nb[k:m]
        links[shift + k : shift + m] += na[i:j] @ near
        # Each vector with links leads to its first partner; the others of that partner's row follow.
        rows, cols = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        pairs = [(rows + i, near[rows].argmax(1) + k + shift), (near[:, cols].argmax(0) + i, cols + k + shift)]
        for x, y in zip(*map(np.concatenate, zip(*pairs))):
            if group[x] != group[y]:
                low, high = sorted((group[x], group[y]))
                group[group == high] = low
        _close(near, group, i, k + shift)
    return links[: len(a)], links[len(a) :], group


def _close(near: np.ndarray, group: np.ndarray, i: int, k: int) -> None:
    """Join groups that a row's further links connect."""
    for r in np.flatnonzero(near.sum(1) > 1).tolist():
        labels = np.unique(group[k + np.flatnonzero(near[r])])
        if len(labels) > 1:
            group[np.isin(group, labels)] = labels[0]


def _unit(data: list[bytes], dims: int) -> np.ndarray:
    x = np.frombuffer(b"".join(data), "<f8").reshape(-1, dims)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def linked_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``rows``.

    ``n_links`` counts the other rows with at least this cosine; ``component_id`` is
    the smallest id that links lead to. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, not even their copies. A
    shorter vector counts as followed by zeros. Rows without an id count as
    links but never name a group that has an id.
    """
    spark = rows.sparkSession
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    keyed = vectors.select("id", "v", F.when(usable, F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))).alias("key"))
    distinct = keyed.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.first("v").alias("v"))
    distinct = distinct.checkpoint()
    total, dims = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    if total == 0:
        return keyed.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))

    sample = distinct.where(in_sample(F.col("key.a"), AXES_SAMPLE, total)).select("v").collect()
    points = _unit([np.pad(np.array(r.v, "<f8"), (0, dims - len(r.v))).tobytes() for r in sample], dims) if len(sample) > 1 else np.eye(dims)
    axes = np.linalg.eigh(np.cov(points.T).reshape(dims, dims) if dims > 1 else np.eye(1))[1][:, ::-1][:, :AXES]
    eps = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    size = max(BLOCK, -(-total // MAX_BLOCKS))

    def project(batches):
        for b in batches:
            data = [np.pad(np.array(x, "<f8"), (0, dims - len(x))).tobytes() for x in b.column(3).to_pylist()]
            if data:
                cells = np.floor(_unit(data, dims) @ axes / eps).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(data, pa.binary()), pa.array(cells.tolist())], ["key", "n", "least", "v", "cell"])

    kind = "key struct<a:bigint,b:bigint>, n bigint, least " + distinct.schema["least"].dataType.simpleString()
    cells = distinct.select("key", "n", "least", "v").mapInArrow(project, f"{kind}, v binary, cell array<bigint>")
    parts = max(1, -(-total // size))
    ordered = cells.repartitionByRange(parts, "cell", "key").sortWithinPartitions("cell", "key")
    ordered = ordered.select("key", "n", "least", "v", F.spark_partition_id().cast("bigint").alias("block")).checkpoint()

    member = F.struct("key", "n", "v")
    blocks = ordered.groupBy("block").agg(F.sort_array(F.collect_list(member)).alias("m"))
    blocks = blocks.select("block", F.col("m.key").alias("keys"), F.col("m.n").alias("ns"), F.col("m.v").alias("vs"))

    def boxes(batches):
        for b in batches:
            for block, vs in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                yield pa.RecordBatch.from_pylist([{"block": block, "box": _box(_unit(vs, dims) @ axes).tolist()}])

    found = sorted(blocks.select("block", "vs").mapInArrow(boxes, "block bigint, box array<double>").collect())
    names, bounds = [r.block for r in found], np.array([r.box for r in found])
    pairs = spark.createDataFrame(
        [(i, names[i]) for i in range(len(names))], "i int, left bigint"
    ).repartition(min(len(names), 200)).select("left", F.explode(F.udf(lambda i: [names[j] for j in partners(bounds, i, eps)], "array<bigint>")("i")).alias("right"))
    side = lambda s: blocks.select(F.col("block").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("keys", "ns", "vs")])

    def compare(batches):
        for b in batches:
            for r in range(b.num_rows):
                left, right, ka, na, va, kb, nb, vb = (b.column(c)[r] for c in range(8))
                a, bb = _unit(va.as_py(), dims), _unit(vb.as_py(), dims)
                same = left.as_py() == right.as_py()
                la, lb, group = join_blocks(a, bb, a @ axes, bb @ axes, np.array(na.as_py()), np.array(nb.as_py()), same, cosine)
                keys = pa.concat_arrays([ka.values, kb.values])
                links = np.concatenate((la, lb))
                if same:
                    links = links[: len(a)]
                hit = pa.array(np.flatnonzero(links))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(hit), pa.array(links).take(hit), keys.take(pa.array(group).take(hit))], ["key", "links", "head"]
                )

    joined = pairs.repartition("left", "right").join(side("left"), "left").join(side("right"), "right")
    columns = ["left", "right", *[f"{s}_{c}" for s in ("left", "right") for c in ("keys", "ns", "vs")]]
    key = "struct<a:bigint,b:bigint>"
    linked = joined.select(*columns).mapInArrow(compare, f"key {key}, links bigint, head {key}").checkpoint()

    counts = linked.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select(F.col("key").alias("id")), linked.select(F.col("key").alias("src"), F.col("head").alias("dst")))
    known = distinct.select("key", "n", "least").join(counts, "key", "left").join(groups.withColumnRenamed("id", "key"), "key", "left")
    known = known.withColumn("component", F.coalesce("component", "key"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    per_key = known.join(least, "component").select(
        F.col("key").alias("_key"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id"
    )
    done = keyed.select("id", "key").join(per_key, F.col("key") == F.col("_key"), "left")
    return done.select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
