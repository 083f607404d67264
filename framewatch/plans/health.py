"""Cameras that send frames but see nothing: a frozen or covered picture looks like a quiet scene."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from framewatch.functions import pixels as P
from framewatch.operators import detect as D
from framewatch.operators import scan as S
from framewatch.plans import tables
from framewatch.plans.motion import message_frames
from framewatch.session import checkpoint_root, one_task_per_executor
from framewatch.sources.messages import MESSAGE_ORDER, in_passes

MIN_MS = 10_000
BLANK_RANGE = 20
#: Passes over the stored full-size messages.
PASSES = 4


@F.pandas_udf(IntegerType())
def gray_range(pixels: pd.Series, rows: pd.Series, cols: pd.Series, type_: pd.Series) -> pd.Series:
    """Difference between the lightest and the darkest place of each blurred gray image."""
    return pd.Series([int(np.ptp(P.blurred_gray(p, int(r), int(c), int(t)))) for p, r, c, t in zip(pixels, rows, cols, type_)], dtype="int32")


def pictures(frames: DataFrame) -> DataFrame:
    """Each frame's place in its camera's order, a digest of its picture and its gray range.

    A frame that was sent again with the same time and picture counts once, at
    its first place. Images are reduced where they are read and never shuffled. A task
    that reads them may need most of an executor's memory, so it runs alone there.
    """
    shape = ("rows", "cols", "type")
    reduced = frames.select(
        "camera_id", *MESSAGE_ORDER, *shape, F.sha2("pixels", 256).alias("digest"), gray_range("pixels", *shape).alias("gray_range")
    )
    first = F.min(F.struct("seq", "partition", "topic"))
    once = one_task_per_executor(reduced).groupBy("camera_id", "ts_ms", *shape, "digest").agg(first.alias("at"), F.max("gray_range").alias("gray_range"))
    return once.select("camera_id", "ts_ms", "at.*", "rows", "cols", F.struct("type", "digest").alias("picture"), "gray_range")


def _stretches(frames: DataFrame, fault: str, starts: Column, belongs: Column, min_ms: int) -> DataFrame:
    marked = S.forward_fill(frames, "camera_id", list(MESSAGE_ORDER), F.when(starts, F.struct(*MESSAGE_ORDER)), "begin")
    runs = marked.where(belongs).groupBy("camera_id", "begin").agg(F.max("ts_ms").alias("end_ms"), F.count("*").alias("n_frames"))
    start = F.col("begin.ts_ms")
    return runs.where(F.col("end_ms") - start >= min_ms).select("camera_id", F.lit(fault).alias("fault"), start.alias("start_ms"), "end_ms", "n_frames")


def blind_stretches(frames: DataFrame, min_ms: int = MIN_MS, blank_range: int = BLANK_RANGE) -> DataFrame:
    """Stretches of at least ``min_ms`` in which a camera's picture is ``frozen`` or ``blank``.

    Frozen frames are equal to the last bit; blank ones have nearly one shade of
    gray. Frames that are both count for both.
    """
    seen = pictures(frames).checkpoint()  # images are read once, whatever follows
    known = D.with_predecessor(seen, MESSAGE_ORDER, ["picture", "gray_range"]).checkpoint()
    same = (F.col("picture") == F.col("prev_picture")) & (F.col("rows") == F.col("prev_rows")) & (F.col("cols") == F.col("prev_cols"))
    blank, was_blank = F.col("gray_range") <= blank_range, F.coalesce(F.col("prev_gray_range") <= blank_range, F.lit(False))
    frozen = _stretches(known, "frozen", ~F.coalesce(same, F.lit(False)), F.lit(True), min_ms)
    return frozen.unionByName(_stretches(known, "blank", blank & ~was_blank, blank, min_ms))


def blind_cameras(spark: SparkSession, tables_dir: str, table: str = "full_size_messages") -> DataFrame:
    """When each camera of the full-size topics was frozen or covered."""
    checkpoint_root(spark)
    messages = in_passes(tables.messages(spark, tables_dir, table), PASSES)
    return blind_stretches(message_frames(messages, counted="full_size_events"))
