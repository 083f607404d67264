"""Frames from folders of still images, read with Spark's ``image`` source.

Spark decodes each file into ``height, width, nChannels, mode, data`` with
the bytes in BGR(A) order, row-major and interleaved, which is exactly the
frame layout: only the column names and the type code change. One folder
holds one camera's frames; the folder name is the camera id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewatch.sources.recordings import frame_ts_ms


def read_image_frames(
    spark: SparkSession,
    path: str,
    start_ms: int = 0,
    fps: float = 1.0,
    path_glob: str | None = None,
) -> DataFrame:
    """One frame row per decodable image file under ``path``.

    ``camera_id`` is the name of the file's folder, ``frame_index`` its
    position among that folder's files in name order, and ``ts_ms`` is
    ``start_ms`` plus the index over ``fps``, so reruns give equal times.
    Files Spark cannot decode are dropped (``dropInvalid``). Only file names
    are ordered per camera; pixels are not moved for the numbering.
    """
    reader = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    img = reader.load(path).select("image.*")
    parts = F.split(F.col("origin"), "/")
    frames = img.select(
        F.element_at(parts, -2).alias("camera_id"),
        F.col("origin"),
        F.col("height").alias("rows"),
        F.col("width").alias("cols"),
        ((F.col("nChannels") - 1) * 8).alias("type"),
        F.col("data").alias("pixels"),
    )
    names = frames.select("camera_id", "origin")
    numbered = names.withColumn(
        "frame_index", (F.row_number().over(Window.partitionBy("camera_id").orderBy("origin")) - 1).cast("int")
    )
    j = frames.join(numbered, ["camera_id", "origin"])
    return j.select(
        "camera_id",
        "frame_index",
        frame_ts_ms(F.timestamp_millis(F.lit(start_ms)), F.col("frame_index"), F.lit(float(fps))).alias("ts_ms"),
        "rows",
        "cols",
        "type",
        "pixels",
        "origin",
    )
