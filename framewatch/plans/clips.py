"""Clips around motion, cut out of the frame topic for playback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.operators import detect as D
from framewatch.operators import scan as S
from framewatch.plans import motion as M
from framewatch.plans import tables
from framewatch.session import checkpoint_root, new_work_dir
from framewatch.sinks import files as W
from framewatch.sources.messages import MESSAGE_IDS, MESSAGE_ORDER

PAD_MS = 5000  # time kept before and after motion


def motion_intervals(moving: DataFrame, pad_ms: int = PAD_MS) -> DataFrame:
    """``(camera_id, clip_ms, from_ms, to_ms)``: stretches of motion with their padding.

    ``moving`` holds the keys of motion frames. Those at most twice the padding
    apart belong together; ``clip_ms`` is the time of the first.
    """
    near = D.with_predecessor(moving, MESSAGE_ORDER, MESSAGE_IDS)
    first = F.col("prev_ts_ms").isNull() | (F.col("ts_ms") - F.col("prev_ts_ms") > 2 * pad_ms)
    marked = S.forward_fill(near, "camera_id", list(MESSAGE_ORDER), F.when(first, F.col("ts_ms")), "clip_ms")
    return marked.groupBy("camera_id", "clip_ms").agg(
        (F.min("ts_ms") - pad_ms).alias("from_ms"), (F.max("ts_ms") + pad_ms).alias("to_ms")
    )


def frames_in(intervals: DataFrame, frames: DataFrame, bucket_ms: int = D.BUCKET_MS) -> DataFrame:
    """``frames`` that lie in an interval of their camera, with its ``clip_ms``.

    Both sides meet by camera and time bucket, so long clips and busy cameras
    spread over many tasks.
    """
    covered = F.sequence(F.floor(F.col("from_ms") / bucket_ms), F.floor(F.col("to_ms") / bucket_ms))
    parts = intervals.withColumn("_bucket", F.explode(covered))
    placed = frames.withColumn("_bucket", D.time_bucket(F.col("ts_ms"), bucket_ms))
    return placed.join(parts, ["camera_id", "_bucket"]).where("ts_ms BETWEEN from_ms AND to_ms").drop("_bucket", "from_ms", "to_ms")


def export_motion_clips(spark: SparkSession, tables_dir: str, out_dir: str | None = None, pad_ms: int = PAD_MS) -> DataFrame:
    """Write the frames around motion, clip by clip and in order, and return the list of clips.

    The files hold every frame's time, size and pixels as sent. Read by name they
    give each camera's clips one after the other.
    """
    checkpoint_root(spark)
    out_dir = out_dir or new_work_dir(spark, "clips")
    messages = tables.messages(spark, tables_dir)
    keys = M.detections_of(messages).select("camera_id", "ts_ms", *MESSAGE_IDS, "rows", "cols", "n_boxes").checkpoint()
    intervals = motion_intervals(keys.where("n_boxes > 0").drop("n_boxes"), pad_ms)
    chosen = frames_in(intervals, keys.select("camera_id", "ts_ms", *MESSAGE_IDS, "n_boxes"))
    pixels = M.message_frames(messages).select(*MESSAGE_IDS, "rows", "cols", "type", "pixels")
    frames = chosen.join(pixels, list(MESSAGE_IDS)).dropDuplicates(list(MESSAGE_IDS))
    W.in_order(frames, ["camera_id", "clip_ms"], list(MESSAGE_ORDER)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).groupBy("camera_id", "clip_ms").agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("n_frames"),
        F.count_if(F.col("n_boxes") > 0).alias("n_motion"),
        F.sum(F.octet_length("pixels").cast("bigint")).alias("pixel_bytes"),
    ).drop("clip_ms")
