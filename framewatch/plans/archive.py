"""Queries over the decoded frame archive.

The archive identifies a frame by (camera_id, seq) and orders a camera's
frames by (ts, seq). The pixel steps of the detector are exposed one by one
here: gray, blur, difference, mask, regions, areas, boxes and drawing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.functions import columns as C
from framewatch.operators import detect as D
from framewatch.operators import frames as FR
from framewatch.operators import scan as S
from framewatch.plans import tables
from framewatch.sources.archive import ARCHIVE_IDS, ARCHIVE_ORDER, valid_archive, valid_rows

FRAME_COLS = ("ts_ms", "rows", "cols", "type", "pixels")

# DuckDB statements of the gray and blur steps, pixel by pixel, over the
# view ``frame_archive``: every valid frame is expanded into one row per
# pixel (bytes read from the hex text of the pixels), gray is the fixed-point
# BT.601 sum, and the blur joins each pixel with its 3x3 neighbours (weights
# (2 - |dx|)(2 - |dy|), borders mirrored without repeating the edge).
ARCHIVE_GRAY_PIXELS_SQL = r"""
WITH a AS (
  SELECT DISTINCT camera_id, seq, epoch_us(ts) // 1000 AS ts_ms, "rows", "cols", "type" // 8 + 1 AS ch, hex(pixels) AS hx
  FROM frame_archive
  WHERE pixels IS NOT NULL AND "rows" > 0 AND "cols" > 0 AND "type" IN (0, 16, 24)
    AND octet_length(pixels) = CAST("rows" AS BIGINT) * "cols" * ("type" // 8 + 1)
), px AS (
  SELECT camera_id, seq, ts_ms, "rows", "cols", ch, hx, unnest(range(0, "rows" * "cols")) AS p FROM a
), g AS (
  SELECT camera_id, seq, ts_ms, "rows", "cols", p,
    CASE WHEN ch = 1 THEN CAST(('0x' || substr(hx, 2 * p + 1, 2)) AS INTEGER)
         ELSE (1868 * CAST(('0x' || substr(hx, 2 * (p * ch) + 1, 2)) AS INTEGER)
             + 9617 * CAST(('0x' || substr(hx, 2 * (p * ch + 1) + 1, 2)) AS INTEGER)
             + 4899 * CAST(('0x' || substr(hx, 2 * (p * ch + 2) + 1, 2)) AS INTEGER) + 8192) >> 14 END AS gray
  FROM px
)
"""

GRAY_FRAMES_SQL = ARCHIVE_GRAY_PIXELS_SQL + r"""SELECT camera_id, seq, "rows", "cols", CAST(sum(gray) AS BIGINT) AS gray_sum, CAST(sum((p + 1) * gray) AS BIGINT) AS gray_checksum
FROM g GROUP BY camera_id, seq, "rows", "cols"
"""

BLUR_FRAMES_SQL = ARCHIVE_GRAY_PIXELS_SQL + r"""
, k AS (
  SELECT dx, dy, (2 - abs(dx)) * (2 - abs(dy)) AS w FROM range(-1, 2) a(dx), range(-1, 2) b(dy)
), n AS (
  SELECT g.camera_id, g.seq, g."rows", g."cols", g.p, k.w,
    CASE WHEN g."cols" = 1 THEN 0
         WHEN g.p % g."cols" + k.dx < 0 THEN -(g.p % g."cols" + k.dx)
         WHEN g.p % g."cols" + k.dx >= g."cols" THEN 2 * g."cols" - 2 - (g.p % g."cols" + k.dx)
         ELSE g.p % g."cols" + k.dx END AS nx,
    CASE WHEN g."rows" = 1 THEN 0
         WHEN g.p // g."cols" + k.dy < 0 THEN -(g.p // g."cols" + k.dy)
         WHEN g.p // g."cols" + k.dy >= g."rows" THEN 2 * g."rows" - 2 - (g.p // g."cols" + k.dy)
         ELSE g.p // g."cols" + k.dy END AS ny
  FROM g, k
), b AS (
  SELECT n.camera_id, n.seq, n."rows", n."cols", n.p, (sum(n.w * v.gray) + 8) >> 4 AS blurred
  FROM n JOIN g v ON v.camera_id = n.camera_id AND v.seq = n.seq AND v.p = n.ny * n."cols" + n.nx
  GROUP BY n.camera_id, n.seq, n."rows", n."cols", n.p
)
SELECT camera_id, seq, "rows", "cols", CAST(sum((p + 1) * blurred) AS BIGINT) AS blur_checksum
FROM b GROUP BY camera_id, seq, "rows", "cols"
"""

MEAN_BRIGHTNESS_SQL = ARCHIVE_GRAY_PIXELS_SQL + r"""
SELECT camera_id, seq, ts_ms, sum(gray) / count(*) AS mean_gray, min(gray) AS min_gray, max(gray) AS max_gray
FROM g GROUP BY camera_id, seq, ts_ms
"""

# DuckDB statement of encode_frame_events: the six-field JSON text with the
# millisecond timestamp and plain base64.
ENCODE_FRAME_EVENTS_SQL = r"""
WITH a AS (
  SELECT DISTINCT camera_id, seq, epoch_us(ts) // 1000 AS ts_ms, "rows", "cols", "type", pixels
  FROM frame_archive
  WHERE pixels IS NOT NULL AND "rows" > 0 AND "cols" > 0 AND "type" IN (0, 16, 24)
    AND octet_length(pixels) = CAST("rows" AS BIGINT) * "cols" * ("type" // 8 + 1)
)
SELECT camera_id, seq,
       '{"cameraId":' || to_json(camera_id) || ',"timestamp":"'
       || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') || '","rows":' || "rows"
       || ',"cols":' || "cols" || ',"type":' || "type" || ',"data":"' || to_base64(pixels) || '"}' AS value
FROM a
"""

# Archived frames republished as keyed events numbered in (ts, seq) order.
REPLAY_ARCHIVE_TO_TOPIC_SQL = ENCODE_FRAME_EVENTS_SQL[: ENCODE_FRAME_EVENTS_SQL.rindex("SELECT camera_id, seq,")] + r"""
SELECT camera_id AS "key", camera_id, seq, row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms, seq) AS order_in_camera,
       '{"cameraId":' || to_json(camera_id) || ',"timestamp":"'
       || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') || '","rows":' || "rows"
       || ',"cols":' || "cols" || ',"type":' || "type" || ',"data":"' || to_base64(pixels) || '"}' AS value
FROM a
"""

# Each valid frame with a predecessor of equal size (previous valid frame in
# (ts, seq) order), joined pixel by pixel with it: ``delta`` is the absolute
# difference of the blurred images.
ARCHIVE_DELTA_PIXELS_SQL = BLUR_FRAMES_SQL[: BLUR_FRAMES_SQL.rindex("SELECT camera_id")] + r"""
, fr AS (
  SELECT camera_id, seq, ts_ms, "rows", "cols",
         lag(seq) OVER w AS prev_seq, lag("rows") OVER w AS prev_rows, lag("cols") OVER w AS prev_cols
  FROM a WINDOW w AS (PARTITION BY camera_id ORDER BY ts_ms, seq)
), d AS (
  SELECT fr.camera_id, fr.seq, fr.ts_ms, fr."rows", fr."cols", fr.prev_seq, x.p, abs(x.blurred - y.blurred) AS delta
  FROM fr
  JOIN b x ON x.camera_id = fr.camera_id AND x.seq = fr.seq
  JOIN b y ON y.camera_id = fr.camera_id AND y.seq = fr.prev_seq AND y.p = x.p
  WHERE fr.prev_seq IS NOT NULL AND fr.prev_rows = fr."rows" AND fr.prev_cols = fr."cols"
)
"""

THRESHOLD_FRAMES_SQL = ARCHIVE_DELTA_PIXELS_SQL + r"""
SELECT camera_id, seq, prev_seq, count(*) FILTER (WHERE delta > 20) AS changed_pixels,
       CAST(coalesce(sum(p + 1) FILTER (WHERE delta > 20), 0) AS BIGINT) AS mask_checksum
FROM d GROUP BY camera_id, seq, prev_seq
"""

FRAME_DELTAS_SQL = ARCHIVE_DELTA_PIXELS_SQL + r"""
SELECT camera_id, seq, prev_seq, CAST(sum(delta) AS BIGINT) AS delta_sum, CAST(max(delta) AS INTEGER) AS delta_max,
       CAST(sum((p + 1) * delta) AS BIGINT) AS delta_checksum
FROM d GROUP BY camera_id, seq, prev_seq
"""

CHANGED_PIXEL_RATIO_SQL = ARCHIVE_DELTA_PIXELS_SQL + r"""
SELECT camera_id, seq, ts_ms, count(*) FILTER (WHERE delta > 20) AS changed_pixels,
       count(*) FILTER (WHERE delta > 20) / (CAST(any_value("rows") AS BIGINT) * any_value("cols")) AS ratio
FROM d GROUP BY camera_id, seq, ts_ms
"""

# DuckDB statement of latest_frames over the view ``frame_archive``.
LATEST_FRAMES_SQL = """
WITH a AS (
  SELECT DISTINCT camera_id, epoch_us(ts) // 1000 AS ts_ms, seq, "rows", "cols", "type",
         CAST(octet_length(pixels) AS BIGINT) AS pixel_len
  FROM frame_archive
  WHERE pixels IS NOT NULL AND "rows" > 0 AND "cols" > 0 AND "type" IN (0, 16, 24)
    AND octet_length(pixels) = CAST("rows" AS BIGINT) * "cols" * ("type" // 8 + 1)
)
SELECT camera_id, ts_ms, seq, "rows", "cols", "type", pixel_len
FROM (SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms DESC, seq DESC) AS rn FROM a)
WHERE rn = 1
"""


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_archive(tables.archive(spark, tables_dir), *FRAME_COLS)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid frames with copies, for jobs that remove those once the pixels are gone."""
    return valid_rows(tables.archive(spark, tables_dir), *FRAME_COLS)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    blurred = D.unique_frames(D.blurred_frames(_rows(spark, tables_dir)), ARCHIVE_IDS)
    return D.frame_pairs(blurred, ARCHIVE_ORDER, ARCHIVE_IDS)


def archive_detections(spark: SparkSession, tables_dir: str, outputs=("boxes",), **kw) -> DataFrame:
    """One row per valid archive frame with its kept boxes."""
    det = D.compare_pairs(_pairs(spark, tables_dir), outputs, **kw)
    if "boxes" in outputs:
        det = det.withColumn("n_boxes", F.size("boxes"))
    return det


def detect_motion_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections of every valid archive frame (``plans.jobs.detect_motion_archive_job`` writes them)."""
    det = archive_detections(spark, tables_dir)
    return det.select("camera_id", "ts_ms", "seq", "prev_seq", "boxes", (F.col("n_boxes") > 0).alias("motion"))


def gray_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Luma of every valid frame, as sum and checksum."""
    f = _rows(spark, tables_dir)
    return f.select("camera_id", "seq", "rows", "cols", FR.gray_stats(*FR.frame_args()).alias("g")).select(
        "camera_id", "seq", "rows", "cols", "g.gray_sum", "g.gray_checksum"
    ).distinct()


def mean_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest gray level of every valid frame."""
    f = _rows(spark, tables_dir)
    return f.select("camera_id", "seq", "ts_ms", FR.gray_stats(*FR.frame_args()).alias("g")).select(
        "camera_id", "seq", "ts_ms", "g.mean_gray", "g.min_gray", "g.max_gray"
    ).distinct()


def blur_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksum of every valid frame's blurred gray image."""
    f = _rows(spark, tables_dir)
    return f.select("camera_id", "seq", "rows", "cols", FR.blur_checksum(*FR.frame_args()).alias("blur_checksum")).distinct()


def frame_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute difference of each frame's blurred image from its predecessor's."""
    d = D.compare_pairs(_pairs(spark, tables_dir), ("delta",))
    return d.where(F.col("prev_seq").isNotNull()).select(
        "camera_id", "seq", "prev_seq", "delta_sum", "delta_max", "delta_checksum"
    )


def threshold_frames(spark: SparkSession, tables_dir: str, threshold: int = D.THRESHOLD) -> DataFrame:
    """Change mask of each frame: pixels whose blurred difference exceeds the threshold."""
    d = D.compare_pairs(_pairs(spark, tables_dir), ("mask",), threshold=threshold)
    return d.where(F.col("prev_seq").isNotNull()).select(
        "camera_id", "seq", "prev_seq", "changed_pixels", "mask_checksum"
    )


def changed_pixel_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pixels that changed beyond the threshold in each frame."""
    d = D.compare_pairs(_pairs(spark, tables_dir), ("mask",))
    return d.where(F.col("prev_seq").isNotNull()).select(
        "camera_id",
        "seq",
        "ts_ms",
        "changed_pixels",
        (F.col("changed_pixels") / (F.col("rows").cast("bigint") * F.col("cols"))).cast("double").alias("ratio"),
    )


def _regions(spark: SparkSession, tables_dir: str, mode: str = "outer") -> DataFrame:
    return D.region_rows(_pairs(spark, tables_dir), mode)


def find_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Border polygon of every outermost changed region."""
    return _regions(spark, tables_dir).select("camera_id", "seq", "x", "y", "width", "height", "points")


def region_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon area and own pixel count of every outermost changed region."""
    return _regions(spark, tables_dir).select("camera_id", "seq", "x", "y", "width", "height", "area", "n_pixels")


def region_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upright bounding box of every outermost changed region."""
    return _regions(spark, tables_dir).select("camera_id", "seq", "x", "y", "width", "height", "region_count")


def filter_regions(spark: SparkSession, tables_dir: str, min_area: float = D.MIN_AREA) -> DataFrame:
    """Regions whose polygon area is strictly above ``min_area``."""
    r = _regions(spark, tables_dir)
    return r.where(F.col("area") > min_area).select("camera_id", "seq", "x", "y", "width", "height", "area")


def changed_region_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 8-connected component of changed pixels, nested ones included."""
    return _regions(spark, tables_dir, "all").select(
        "camera_id", "seq", "label", "n_pixels", "x", "y", "width", "height"
    )


def collect_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motion frame's kept boxes as one sorted list."""
    det = archive_detections(spark, tables_dir)
    return det.where(F.col("n_boxes") > 0).select(
        "camera_id", "seq", "ts_ms", F.col("n_boxes").cast("int").alias("n_boxes"), "boxes"
    )


def annotated_motion_frames(spark: SparkSession, tables_dir: str, with_png: bool = False) -> DataFrame:
    """Motion frames joined back to their original pixels, with boxes drawn.

    Only motion frames meet the original pixels, so the drawing (and the
    join's pixel side) is filtered by the detections first.
    """
    det = archive_detections(spark, tables_dir).where(F.col("n_boxes") > 0).select(*ARCHIVE_IDS, "ts_ms", "n_boxes", "boxes")
    px = _frames(spark, tables_dir).select(*ARCHIVE_IDS, "rows", "cols", "type", "pixels")
    j = det.join(px, list(ARCHIVE_IDS))
    return j.withColumn("a", FR.annotate(with_png)("pixels", "rows", "cols", "type", "boxes"))


def annotate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived motion frame with its boxes drawn in green, as a checksum."""
    a = annotated_motion_frames(spark, tables_dir)
    return a.select("camera_id", "seq", F.col("n_boxes").cast("int").alias("n_boxes"), "a.annotated_checksum")


def latest_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's last valid frame (greatest ts, then seq).

    ``max_by`` combines map-side, so a busy camera adds one row per task to
    the shuffle, not all its frames.
    """
    f = _rows(spark, tables_dir).select(
        "camera_id", "ts_ms", "seq", "rows", "cols", "type", F.octet_length("pixels").cast("bigint").alias("pixel_len")
    )
    last = f.groupBy("camera_id").agg(
        F.max_by(F.struct("ts_ms", "seq", "rows", "cols", "type", "pixel_len"), F.struct("ts_ms", "seq")).alias("s")
    )
    return last.select("camera_id", "s.*")


def resize_frames(spark: SparkSession, tables_dir: str, width: int = 640, height: int = 480) -> DataFrame:
    """Every valid frame resized to width x height, reported by its byte sum."""
    f = _rows(spark, tables_dir)
    return f.select(
        "camera_id",
        "seq",
        F.lit(height).alias("rows"),
        F.lit(width).alias("cols"),
        "type",
        FR.resized_pixel_sum(height, width)(*FR.frame_args()).alias("pixel_sum"),
    ).distinct()


def event_json(camera_id, ts_ms, rows, cols, type_, pixels) -> F.Column:
    """The six-field JSON frame event: fixed field order, no spaces, plain base64."""
    data = F.regexp_replace(F.base64(pixels), "[\r\n]", "")
    return F.to_json(
        F.struct(
            camera_id.alias("cameraId"),
            C.millis_text(ts_ms).alias("timestamp"),
            rows.alias("rows"),
            cols.alias("cols"),
            type_.alias("type"),
            data.alias("data"),
        )
    )


def encode_frame_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid archive frame as a JSON frame event."""
    f = _frames(spark, tables_dir)
    return f.select(
        "camera_id",
        "seq",
        event_json(F.col("camera_id"), F.col("ts_ms"), F.col("rows"), F.col("cols"), F.col("type"), F.col("pixels")).alias("value"),
    )


def replay_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived frames as keyed messages numbered in (ts, seq) order per camera."""
    f = _frames(spark, tables_dir)
    numbered = S.running_number(f.select("camera_id", "ts_ms", "seq"), "camera_id", list(ARCHIVE_ORDER), "order_in_camera")
    j = numbered.join(f, list(ARCHIVE_IDS) + ["ts_ms"])
    return j.select(
        F.col("camera_id").alias("key"),
        "camera_id",
        "seq",
        "ts_ms",
        "order_in_camera",
        event_json(F.col("camera_id"), F.col("ts_ms"), F.col("rows"), F.col("cols"), F.col("type"), F.col("pixels")).alias("value"),
    )
