"""Motion detection over a bounded set of frames.

A frame is compared with the previous frame of its camera. The job is
expressed as Spark operations so that it spreads over the whole cluster even
when one camera sends a large share of all frames:

1. Each frame's blurred gray image is computed where the frame is read
   (a vectorized pandas UDF), so only one byte per pixel is shuffled.
2. Frames are hash-partitioned by their unique id and copies removed.
3. The predecessor of each frame is found on the small key columns only,
   with a two-level window: a ``lag`` within (camera, time bucket), and for
   the first frame of a bucket the last frame of the camera's previous
   non-empty bucket. No single task ever holds all frames of a hot camera.
4. Current and previous images are brought together by two equi-joins on
   unique frame ids, which spread evenly whatever the camera skew.
5. A NumPy kernel compares each pair (``mapInArrow``), one frame at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewatch.functions import pixels as P
from framewatch.schemas import BOXES_TYPE

THRESHOLD = 20
MIN_AREA = 300.0
# Width of the time buckets that split a camera's frames for the
# predecessor search. Smaller buckets spread a hot camera over more tasks.
BUCKET_MS = 600_000

_BOX_ARROW = pa.list_(
    pa.struct(
        [
            ("x", pa.int32()),
            ("y", pa.int32()),
            ("width", pa.int32()),
            ("height", pa.int32()),
            ("area", pa.float64()),
        ]
    )
)


@F.pandas_udf(T.BinaryType())
def blurred_gray_udf(pixels: pd.Series, rows: pd.Series, cols: pd.Series, type_: pd.Series) -> pd.Series:
    """Blurred gray image of each frame (one byte per pixel)."""
    return pd.Series(
        [P.blurred_gray(p, int(r), int(c), int(t)).tobytes() for p, r, c, t in zip(pixels, rows, cols, type_)]
    )


def blurred_frames(frames: DataFrame) -> DataFrame:
    """Replace ``pixels`` by the blurred gray image ``blurred``."""
    return frames.withColumn(
        "blurred", blurred_gray_udf("pixels", "rows", "cols", "type")
    ).drop("pixels")


def time_bucket(ts_ms, bucket_ms: int = BUCKET_MS):
    return F.floor(ts_ms / F.lit(bucket_ms))


def unique_frames(frames: DataFrame, ids: Sequence[str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per frame id, hash-partitioned by the id, with its time bucket.

    Later joins on the id reuse this partitioning, so the images are shuffled
    here once. Copies of a frame are equal in every column. The explicit
    not-null filter on every key keeps all consumers of this table on one
    plan (no consumer adds a filter of its own below the exchange), so Spark
    computes and shuffles it once and reuses the exchange.
    """
    framed = frames.withColumn("_bucket", time_bucket(F.col("ts_ms"), bucket_ms))
    cond = F.lit(True)
    for c in ("camera_id", "ts_ms", "_bucket", "rows", "cols", *ids):
        cond = cond & F.col(c).isNotNull()
    return framed.where(cond).repartition(*ids).distinct()


def with_predecessor(
    keys: DataFrame,
    order: Sequence[str],
    ids: Sequence[str],
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Attach the previous frame of the same camera to every frame.

    ``keys`` holds one row per frame with ``camera_id, ts_ms``, the id and
    order columns, ``rows`` and ``cols``. Adds ``prev_<c>`` for the order,
    id, ``rows`` and ``cols`` columns (null for a camera's first frame) and
    ``is_last`` for the camera's last frame.
    """
    fields = list(dict.fromkeys(list(order) + list(ids) + ["rows", "cols"]))
    rec = F.struct(*[F.col(c) for c in fields])
    base = keys if "_bucket" in keys.columns else keys.withColumn("_bucket", time_bucket(F.col("ts_ms"), bucket_ms))
    w = Window.partitionBy("camera_id", "_bucket").orderBy(*order)
    inner = base.withColumn("_prev", F.lag(rec).over(w)).withColumn(
        "_has_next", F.lead(F.lit(True)).over(w).isNotNull()
    )
    # The last row of each bucket summarises it; taking it from the window
    # output (not from a second aggregate over the input) keeps one read of
    # the frames.
    per_bucket = inner.where(~F.col("_has_next")).select("camera_id", "_bucket", rec.alias("_last"))
    wb = Window.partitionBy("camera_id").orderBy("_bucket")
    carry = per_bucket.select(
        "camera_id",
        "_bucket",
        F.lag("_last").over(wb).alias("_carry"),
        F.lead("_bucket").over(wb).isNull().alias("_last_bucket"),
    )
    joined = inner.join(carry, ["camera_id", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *[c for c in keys.columns if c != "_bucket"],
        *[prev[c].alias(f"prev_{c}") for c in fields],
        (~F.col("_has_next") & F.col("_last_bucket")).alias("is_last"),
    )


def frame_pairs(
    frames: DataFrame,
    order: Sequence[str],
    ids: Sequence[str],
    bucket_ms: int = BUCKET_MS,
    image: str = "blurred",
    wanted: Column | None = None,
) -> DataFrame:
    """Each frame with its comparable predecessor and both images.

    ``frames`` holds one row per frame id with ``camera_id, ts_ms``, the id
    and order columns, ``rows``, ``cols`` and the ``image`` column. The
    predecessor is used only when its size equals the frame's; otherwise the
    frame starts a new baseline. Output: the key columns, ``prev_<id>`` and
    ``prev_ts_ms`` (null without a comparable predecessor), ``is_last``,
    ``image`` and ``prev_image``. With ``wanted``, a condition on the key
    columns, predecessors still come from all frames, but only the frames that
    meet it get images.
    """
    key_cols = list(dict.fromkeys(["camera_id", "ts_ms", *order, *ids, "rows", "cols"]))
    extra = ["_bucket"] if "_bucket" in frames.columns else []
    keyed = with_predecessor(frames.select(*key_cols, *extra), order, ids, bucket_ms)
    if wanted is not None:
        keyed = keyed.where(wanted)
    same = (F.col("prev_rows") == F.col("rows")) & (F.col("prev_cols") == F.col("cols"))
    prev_cols = list(dict.fromkeys(["ts_ms", *ids]))
    keyed = keyed.select(
        *key_cols,
        *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in prev_cols],
        "is_last",
    )
    return attach_images(keyed, frames, ids, image)


def attach_images(keyed: DataFrame, frames: DataFrame, ids: Sequence[str], image: str = "blurred") -> DataFrame:
    """Join a frame's image and its predecessor's (``prev_<id>``) to ``keyed``.

    Both joins are on unique frame ids; ``frames`` is hash-partitioned by
    the id already, so only ``keyed`` moves. ``keyed`` comes out of the
    per-camera windows; it is hashed by frame id into an explicit number of
    partitions first (small rows, no images), so the comparison that follows
    is spread evenly over tasks whether Spark broadcasts an image side or
    not, and AQE does not merge these CPU-heavy partitions into a few.
    """
    n = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = keyed.repartition(n, *ids)
    # Like images compress to almost nothing in a shuffle, so Spark would take gigabytes
    # of them for a small table and send it through the driver: both joins are merges.
    cur = keyed.join(frames.select(*ids, F.col(image).alias("image")).hint("merge"), list(ids))
    # A frame without a predecessor looks itself up, so that such frames spread over
    # all tasks instead of meeting under a null key, and then drops what it found.
    asked = cur
    for c in ids:
        asked = asked.withColumn(f"_of_{c}", F.coalesce(f"prev_{c}", c))
    prev_img = frames.select(*[F.col(c).alias(f"_of_{c}") for c in ids], F.col(image).alias("_found"))
    found = asked.join(prev_img.hint("merge"), [f"_of_{c}" for c in ids], "left")
    has_prev = reduce(Column.__and__, [F.col(f"prev_{c}").isNotNull() for c in ids])
    return found.select(*cur.columns, F.when(has_prev, F.col("_found")).alias("prev_image"))


def _shape_of(batch: pa.RecordBatch):
    rows = batch.column("rows").to_numpy(zero_copy_only=False)
    cols = batch.column("cols").to_numpy(zero_copy_only=False)
    return rows, cols


def compare_pairs(
    pairs: DataFrame,
    outputs: Sequence[str] = ("boxes",),
    threshold: int = THRESHOLD,
    min_area: float = MIN_AREA,
) -> DataFrame:
    """Compare each frame's image with its predecessor's.

    ``outputs`` picks what to compute:

    * ``boxes``: kept boxes (area > ``min_area``) sorted by (x, y, width,
      height); empty without a predecessor.
    * ``mask``: ``changed_pixels`` and ``mask_checksum`` of the change mask.
    * ``delta``: ``delta_sum``, ``delta_max`` and ``delta_checksum`` of the
      absolute difference.

    Statistics are null without a predecessor. The image columns are dropped.
    """
    passthrough = [f for f in pairs.schema.fields if f.name not in ("image", "prev_image")]
    out_fields = list(passthrough)
    if "boxes" in outputs:
        out_fields.append(T.StructField("boxes", BOXES_TYPE))
    if "mask" in outputs:
        out_fields += [T.StructField("changed_pixels", T.LongType()), T.StructField("mask_checksum", T.LongType())]
    if "delta" in outputs:
        out_fields += [
            T.StructField("delta_sum", T.LongType()),
            T.StructField("delta_max", T.IntegerType()),
            T.StructField("delta_checksum", T.LongType()),
        ]
    schema = T.StructType(out_fields)
    names = [f.name for f in passthrough]
    want_boxes = "boxes" in outputs
    want_mask = "mask" in outputs
    want_delta = "delta" in outputs

    def run(batches):
        for batch in batches:
            rows, cols = _shape_of(batch)
            cur = batch.column("image").to_pylist()
            prev = batch.column("prev_image").to_pylist()
            boxes, changed, mchk, dsum, dmax, dchk = [], [], [], [], [], []
            for k in range(batch.num_rows):
                if prev[k] is None or cur[k] is None:
                    boxes.append([])
                    changed.append(None)
                    mchk.append(None)
                    dsum.append(None)
                    dmax.append(None)
                    dchk.append(None)
                    continue
                shape = (int(rows[k]), int(cols[k]))
                a = np.frombuffer(prev[k], np.uint8).reshape(shape)
                b = np.frombuffer(cur[k], np.uint8).reshape(shape)
                d = P.delta(b, a)
                mask = d > threshold
                if want_boxes:
                    boxes.append(
                        [
                            {k2: r[k2] for k2 in ("x", "y", "width", "height", "area")}
                            for r in P.outer_regions(mask, min_area=min_area)
                        ]
                    )
                if want_mask:
                    changed.append(int(mask.sum()))
                    mchk.append(P.mask_checksum(mask))
                if want_delta:
                    dsum.append(int(d.sum(dtype=np.int64)))
                    dmax.append(int(d.max()) if d.size else 0)
                    dchk.append(P.checksum(d))
            arrays = [batch.column(n) for n in names]
            if want_boxes:
                arrays.append(pa.array(boxes, type=_BOX_ARROW))
            if want_mask:
                arrays += [pa.array(changed, pa.int64()), pa.array(mchk, pa.int64())]
            if want_delta:
                arrays += [pa.array(dsum, pa.int64()), pa.array(dmax, pa.int32()), pa.array(dchk, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([_arrow_field(f) for f in schema.fields]))

    return pairs.mapInArrow(run, schema)


def boxes_per_setting(settings: Sequence[tuple[int, float]]):
    """UDF over (image, prev_image, rows, cols): kept boxes under each (threshold, area limit).

    Null without a predecessor. Regions are found once for each threshold.
    """
    least = {t: min(a for s, a in settings if s == t) for t, _ in settings}

    @F.pandas_udf("array<int>")
    def run(image: pd.Series, prev: pd.Series, rows: pd.Series, cols: pd.Series) -> pd.Series:
        found = []
        for cur, old, r, c in zip(image, prev, rows, cols):
            if old is None:
                found.append(None)
                continue
            a, b = (np.frombuffer(x, np.uint8).reshape(int(r), int(c)) for x in (old, cur))
            d = P.delta(b, a)
            areas = {t: [x["area"] for x in P.outer_regions(d > t, min_area=least[t])] for t in least}
            found.append([sum(x > limit for x in areas[t]) for t, limit in settings])
        return pd.Series(found, dtype=object)

    return run


def _arrow_field(f: T.StructField) -> pa.Field:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.field(f.name, to_arrow_type(f.dataType), nullable=True)


def region_rows(
    pairs: DataFrame,
    mode: str = "outer",
    threshold: int = THRESHOLD,
) -> DataFrame:
    """One row per changed region of each frame that has a predecessor.

    ``mode="outer"``: outermost regions with ``x, y, width, height, area,
    n_pixels, points`` and ``region_count`` (regions of that frame).
    ``mode="all"``: every 8-connected component, nested ones included, with
    ``label`` (least row-major pixel index), ``n_pixels`` and the box.
    """
    passthrough = [f for f in pairs.schema.fields if f.name not in ("image", "prev_image")]
    names = [f.name for f in passthrough]
    if mode == "outer":
        extra = [
            T.StructField("x", T.IntegerType()),
            T.StructField("y", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("area", T.DoubleType()),
            T.StructField("n_pixels", T.LongType()),
            T.StructField("region_count", T.IntegerType()),
            T.StructField(
                "points",
                T.ArrayType(T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])),
            ),
        ]
    else:
        extra = [
            T.StructField("label", T.LongType()),
            T.StructField("n_pixels", T.LongType()),
            T.StructField("x", T.IntegerType()),
            T.StructField("y", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
        ]
    schema = T.StructType(passthrough + extra)
    arrow_schema = pa.schema([_arrow_field(f) for f in schema.fields])

    def run(batches):
        for batch in batches:
            rows, cols = _shape_of(batch)
            cur = batch.column("image").to_pylist()
            prev = batch.column("prev_image").to_pylist()
            take, found = [], []
            for k in range(batch.num_rows):
                if prev[k] is None or cur[k] is None:
                    continue
                shape = (int(rows[k]), int(cols[k]))
                a = np.frombuffer(prev[k], np.uint8).reshape(shape)
                b = np.frombuffer(cur[k], np.uint8).reshape(shape)
                mask = P.delta(b, a) > threshold
                if mode == "outer":
                    regs = P.outer_regions(mask, with_points=True, with_pixels=True)
                    for r in regs:
                        r["region_count"] = len(regs)
                else:
                    regs = P.label_components(mask)
                for r in regs:
                    take.append(k)
                    found.append(r)
            idx = pa.array(take, pa.int64())
            arrays = [batch.column(n).take(idx) for n in names]
            for f in extra:
                arrays.append(pa.array([r[f.name] for r in found], type=_arrow_field(f).type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return pairs.mapInArrow(run, schema)


def detect_motion(
    frames: DataFrame,
    order: Sequence[str],
    ids: Sequence[str],
    threshold: int = THRESHOLD,
    min_area: float = MIN_AREA,
    bucket_ms: int = BUCKET_MS,
    outputs: Sequence[str] = ("boxes",),
    wanted: Column | None = None,
) -> DataFrame:
    """The whole detector: one row per unique frame with its kept boxes.

    ``frames`` holds valid frames with ``camera_id, ts_ms``, the id and order
    columns, ``rows, cols, type, pixels``; copies of a frame may repeat. Only
    frames that meet ``wanted`` are compared and returned.
    """
    blurred = unique_frames(blurred_frames(frames), ids, bucket_ms)
    pairs = frame_pairs(blurred, order, ids, bucket_ms, wanted=wanted)
    return compare_pairs(pairs, outputs, threshold, min_area)
