"""Jobs that write: snapshots, compacted archives, republished topics and
detection tables. Each returns what it wrote, read back from storage.

Output folders are created under the shared folder named by
``spark.checkpoint.dir`` unless a path is given.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.operators import frames as FR
from framewatch.operators import scan as S
from framewatch.plans import archive as AR
from framewatch.plans import motion as M
from framewatch.plans import tables
from framewatch.plans.topic import VALID_EVENTS_SQL
from framewatch.session import checkpoint_root, new_work_dir
from framewatch.sinks import files as W
from framewatch.sources.archive import archive_rejects
from framewatch.sources.messages import MESSAGE_IDS, MESSAGE_ORDER, frame_events, valid_only

DEFAULT_BACKFILL_DATES = ("2026-03-04", "2026-03-05")

# DuckDB statement of the frames archive_frame_events writes.
ARCHIVE_FRAME_EVENTS_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, make_timestamp(ts_ms * 1000) AS ts, seq, "partition", "rows", "cols", "type", pixels FROM valid
"""


def _out(spark: SparkSession, path: str | None, name: str) -> str:
    return path or new_work_dir(spark, name)


def snapshot_frames(det: DataFrame, messages: DataFrame) -> DataFrame:
    """The frames whose snapshot is written, with original pixels and PNG bytes.

    Only the winning motion frame of each file name meets the original
    pixels, so drawing and encoding are done once per written file.
    """
    named = M.named_snapshots(M.stored_motion(det)).where("is_written")
    px = valid_only(frame_events(messages)).select(
        *MESSAGE_IDS, "rows", "cols", "type", "pixels"
    ).distinct()
    j = named.select("file_name", "camera_id", "ts_ms", *MESSAGE_IDS, "n_boxes", "boxes").join(px, list(MESSAGE_IDS))
    return j.withColumn("a", FR.annotate(with_png=True)("pixels", "rows", "cols", "type", "boxes"))


def write_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one annotated PNG per motion file name; returns the list of files with their sizes."""
    out_dir = _out(spark, out_dir, "snapshots")
    msgs = tables.messages(spark, tables_dir)
    snaps = snapshot_frames(M.detections_of(msgs), msgs)
    meta_dir = new_work_dir(spark, "snapshot-index")
    snaps = snaps.select(
        "file_name", "camera_id", "ts_ms", "seq", "partition",
        F.col("cols").alias("width"), F.col("rows").alias("height"),
        F.col("n_boxes").cast("int").alias("n_boxes"), F.col("a.png").alias("content"),
    )
    W.write_files(snaps, out_dir).write.mode("overwrite").parquet(meta_dir)
    return spark.read.parquet(meta_dir)


def export_motion_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one annotated PNG per motion file name and return what was written."""
    return write_snapshots(spark, tables_dir, out_dir).drop("bytes")


def snapshot_storage_bytes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Space that the snapshots of each camera and day take, from the files written."""
    files = write_snapshots(spark, tables_dir, out_dir)
    return files.groupBy("camera_id", W.event_date().alias("day")).agg(
        F.count("*").alias("n_files"), F.sum("bytes").alias("png_bytes")
    )


def archive_frame_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the topic into a decoded frame table partitioned by event date.

    Invalid messages go to ``<out>/rejects``; frames go to ``<out>/frames``,
    appending only offsets the table does not hold, so a rerun adds nothing.
    """
    out_dir = _out(spark, out_dir, "frame-archive")
    ev = frame_events(tables.messages(spark, tables_dir))
    good = valid_only(ev).select(
        "camera_id", "ts", "seq", "partition", "topic", "rows", "cols", "type", "pixels",
        W.event_date().alias("event_date"),
    ).distinct()
    bad = ev.where(F.col("reason").isNotNull()).select(
        "topic", "partition", F.col("seq").alias("offset"), "key", "value", "msg_ts", "reason"
    ).distinct()
    frames_path = os.path.join(out_dir, "frames")
    W.append_new(good, frames_path, ["topic", "partition", "seq"], ["event_date"])
    W.append_new(bad, os.path.join(out_dir, "rejects"), ["topic", "partition", "offset"])
    return spark.read.parquet(frames_path).select(
        "camera_id", "ts", "seq", "partition", "rows", "cols", "type", "pixels"
    )


def detect_motion_archive_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detect motion over the archive and write detections partitioned by event date.

    Invalid archive frames go to ``<out>/rejects``. The detections of each
    date present in the input replace that date's partition, so a rerun
    replaces its rows instead of adding to them.
    """
    out_dir = _out(spark, out_dir, "archive-detections")
    det = AR.detect_motion_archive(spark, tables_dir).withColumn("event_date", W.event_date())
    W.overwrite_partitions(det, os.path.join(out_dir, "detections"), ["event_date"])
    W.overwrite_partitions(
        archive_rejects(tables.archive(spark, tables_dir)).withColumn("event_date", F.to_date("ts")),
        os.path.join(out_dir, "rejects"),
        ["event_date"],
    )
    return spark.read.parquet(os.path.join(out_dir, "detections")).select(
        "camera_id", "ts_ms", "seq", "prev_seq", "boxes", "motion"
    )


def republished_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events keyed by their payload camera id, numbered in time order per camera."""
    ev = valid_only(frame_events(tables.messages(spark, tables_dir))).select(
        "camera_id", "ts_ms", *MESSAGE_IDS, "value"
    ).distinct()
    keys = ev.select("camera_id", "ts_ms", *MESSAGE_IDS)
    numbered = S.running_number(keys, "camera_id", list(MESSAGE_ORDER), "order_in_camera")
    j = numbered.join(ev.select(*MESSAGE_IDS, "value"), list(MESSAGE_IDS))
    return j.select(
        F.encode("camera_id", "UTF-8").alias("key"),
        "value",
        F.col("partition").alias("src_partition"),
        F.col("seq").alias("src_offset"),
        "order_in_camera",
    )


def write_frame_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: dict | None = None) -> DataFrame:
    """Republish valid events keyed by camera id, in time order per camera.

    They are written as message files and, with the Kafka options ``topic``, sent to that topic.
    """
    out_dir = _out(spark, out_dir, "republished")
    W.write_messages(republished_events(spark, tables_dir), out_dir, ["order_in_camera"], topic)
    return spark.read.parquet(out_dir)


def replay_archive_to_topic(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: dict | None = None
) -> DataFrame:
    """Publish archived frames as frame events keyed by camera, in (ts, seq) order.

    They go to ``<out>/messages`` and, with the Kafka options ``topic``, to that topic.
    Invalid archive frames are written to ``<out>/rejects`` with a reason.
    """
    out_dir = _out(spark, out_dir, "replay")
    msgs = AR.replay_messages(spark, tables_dir)
    W.write_messages(msgs, os.path.join(out_dir, "messages"), ["order_in_camera"], topic)
    archive_rejects(tables.archive(spark, tables_dir)).write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    return spark.read.parquet(os.path.join(out_dir, "messages")).select(
        "key", "camera_id", "seq", "order_in_camera", "value"
    )


def frame_detections(spark: SparkSession, tables_dir: str, wanted: F.Column | None = None) -> DataFrame:
    """Per-frame detection rows keyed by (partition, seq), of the ``wanted`` frames."""
    det = M.detections(spark, tables_dir, wanted=wanted)
    return det.select("partition", "seq", "camera_id", "ts_ms", F.col("n_boxes").cast("int").alias("n_boxes"))


# Offsets per block of the detections table; a merge rewrites only the
# blocks it touches.
DETECTION_BLOCK = 1 << 16


def merge_detections(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    offset_ranges: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Upsert per-frame detections into a table keyed by (partition, seq).

    Predecessors come from all input; the frames of the ``[start, end)`` offset
    ranges are compared with theirs once, and each range is then merged in turn
    (all offsets when no range is given). The table is partitioned by topic
    partition and offset block, and a merge rewrites only the blocks of the
    rows it brings, replacing rows of the same key.
    """
    checkpoint_root(spark)
    table_path = table_path or os.path.join(new_work_dir(spark, "detections-table"), "detections")
    ranges = [(F.col("seq") >= lo) & (F.col("seq") < hi) for lo, hi in offset_ranges or []] or [F.lit(True)]
    det = frame_detections(spark, tables_dir, reduce(F.Column.__or__, ranges)).withColumn(
        "block", F.floor(F.col("seq") / DETECTION_BLOCK).cast("bigint")
    ).checkpoint()
    for chosen in ranges:
        part = det.where(chosen)
        W.merge_into_blocks(part, table_path, ["partition", "seq"], ["partition", "block"], new_work_dir(spark, "merge-staging"))
    return spark.read.parquet(table_path).select("partition", "seq", "camera_id", "ts_ms", "n_boxes")


def backfill_detections_by_date(
    spark: SparkSession,
    tables_dir: str,
    dates=DEFAULT_BACKFILL_DATES,
    table_path: str | None = None,
) -> DataFrame:
    """Recompute the detections of chosen UTC dates and overwrite only those partitions.

    Predecessors come from all input, also from other dates; only frames of the
    chosen dates are compared with theirs. A chosen date without frames ends up empty.
    """
    checkpoint_root(spark)
    table_path = table_path or os.path.join(new_work_dir(spark, "detections-by-day"), "detections")
    days = [F.lit(d).cast("date") for d in dates]
    chosen = M.detections(spark, tables_dir, wanted=W.event_date().isin(days)).select(
        W.event_date().alias("day"), "camera_id", "ts_ms", "seq", "partition", F.col("n_boxes").cast("int").alias("n_boxes")
    ).checkpoint()
    W.overwrite_partitions(chosen, table_path, ["day"])
    found = {str(r.day) for r in chosen.select("day").distinct().collect()}  # at most the chosen dates
    for day in sorted({str(d) for d in dates} - found):
        chosen.drop("day").limit(0).write.mode("overwrite").parquet(os.path.join(table_path, f"day={day}"))
    wanted = F.col("day").isin(days)
    return spark.read.parquet(table_path).where(wanted).select(
        "day", "camera_id", "ts_ms", "seq", "partition", "n_boxes"
    )
