"""Decoded frame archive: one row per frame kept from an earlier topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.functions import columns as C
from framewatch.schemas import ARCHIVE_SCHEMA

# A frame of the archive is identified by camera and sequence number and
# ordered by time, then sequence number.
ARCHIVE_IDS = ("camera_id", "seq")
ARCHIVE_ORDER = ("ts_ms", "seq")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_frames(archive: DataFrame) -> DataFrame:
    """Archive rows with ``ts_ms`` and a reject ``reason`` (null when valid)."""
    exp = C.expected_bytes(F.col("rows"), F.col("cols"), F.col("type"))
    reason = (
        F.when(F.col("pixels").isNull(), F.lit("missing_pixels"))
        .when((F.col("rows") <= 0) | (F.col("cols") <= 0), F.lit("bad_shape"))
        .when(~F.col("type").isin(0, 16, 24), F.lit("bad_type"))
        .when(F.octet_length("pixels").cast("bigint") != exp, F.lit("length_mismatch"))
    )
    return archive.withColumn("ts_ms", C.epoch_ms(F.col("ts"))).withColumn("reason", reason)


def valid_rows(archive: DataFrame, *cols: str) -> DataFrame:
    """Valid archive rows as they were written, with the ids and ``cols``.

    Jobs that reduce a frame to a few numbers do so on these rows and remove
    copies afterwards, so no pixels are shuffled.
    """
    keep = list(dict.fromkeys(list(ARCHIVE_IDS) + list(cols)))
    return archive_frames(archive).where(F.col("reason").isNull()).select(*keep)


def valid_archive(archive: DataFrame, *cols: str) -> DataFrame:
    """Valid archive frames, one row per (camera_id, seq).

    Rows written twice are equal in every column, so a distinct over the kept
    columns removes the copies.
    """
    return valid_rows(archive, *cols).distinct()


def archive_rejects(archive: DataFrame) -> DataFrame:
    """Invalid archive frames with the first reason they fail."""
    return (
        archive_frames(archive)
        .where(F.col("reason").isNotNull())
        .select("camera_id", "ts", "seq", "rows", "cols", "type", "pixels", "reason")
        .distinct()
    )
