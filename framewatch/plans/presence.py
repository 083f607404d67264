"""Objects that stand in a camera's view, found against its usual picture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.operators import background as B
from framewatch.operators import detect as D
from framewatch.plans import tables
from framewatch.plans.motion import message_frames
from framewatch.sources.messages import MESSAGE_IDS

HOUR_MS = 3_600_000


def presence_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes around whatever differs from the camera's usual picture.

    Comparing a frame with the one before it misses objects that stand still.
    Here it is compared with the median of all the camera's frames of its size.
    """
    frames = D.blurred_frames(message_frames(tables.messages(spark, tables_dir)))
    unique = D.unique_frames(frames, MESSAGE_IDS, HOUR_MS)
    compared = B.with_usual_image(unique, ["camera_id", "rows", "cols"], "_bucket")
    pairs = compared.select(
        "camera_id", "ts_ms", *MESSAGE_IDS, "rows", "cols", F.col("blurred").alias("image"), F.col("usual").alias("prev_image")
    )
    return D.compare_pairs(pairs).select("camera_id", "ts_ms", "topic", "partition", "seq", F.inline("boxes"))
