"""Reported incidents, and the footage that belongs to them.

An incident concerns the cameras that its site's current configuration lists,
from its start to its end, or until now where it has no end yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewatch.sources.configs import listed_cameras

STRETCH_SECONDS = 3600


def incident_cameras(incidents: DataFrame, configs: DataFrame) -> DataFrame:
    """``(incident_id, camera_id, started_at, ended_at)``: the cameras that each incident concerns."""
    cameras = listed_cameras(configs).where("camera_id <> ''")
    return incidents.join(cameras, "site").select("incident_id", "camera_id", "started_at", "ended_at")


def unlisted_incidents(incidents: DataFrame, configs: DataFrame) -> DataFrame:
    """Incidents at sites that have no configuration, so no camera is known for them."""
    return incidents.join(configs.select("site"), "site", "left_anti")


def footage(frames: DataFrame, concerned: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``frames`` taken during an incident by a camera it concerns, with its ``incident_id``.

    A frame during several incidents gives a row for each. Incidents are first
    matched with the stretches of time in which their cameras sent anything, so an
    incident without an end costs no more than the frames it has, and a busy
    camera's frames are matched by many tasks.
    """
    stretch = lambda at: F.floor(F.unix_seconds(at) / stretch_seconds)
    placed = frames.withColumn("_stretch", stretch(F.col("ts")))
    begun = F.col("_stretch") >= stretch(F.col("started_at"))
    open_still = F.col("ended_at").isNull() | (F.col("_stretch") <= stretch(F.col("ended_at")))
    parts = placed.select("camera_id", "_stretch").distinct().join(concerned, "camera_id").where(begun & open_still)
    during = (F.col("ts") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("ts") <= F.col("ended_at")))
    return placed.join(parts, ["camera_id", "_stretch"]).where(during).drop("_stretch", "started_at", "ended_at")
