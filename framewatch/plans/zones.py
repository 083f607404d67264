"""Alarms for watched zones: parts of a camera's picture in which nothing should move at certain times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.operators import detect as D
from framewatch.operators import scan as S
from framewatch.plans import motion as M
from framewatch.plans import tables
from framewatch.session import checkpoint_root, new_work_dir

QUIET_MS = 60_000


def with_reason(zones: DataFrame) -> DataFrame:
    """``zones`` with the ``reason`` why a zone can't be watched, null for a good one."""
    broken = F.exists("outline", lambda c: c.isNull() | c["x"].isNull() | c["y"].isNull())
    reason = (
        F.when(F.col("outline").isNull(), F.lit("no_outline"))
        .when(F.size("outline") < 3, F.lit("too_few_corners"))
        .when(broken, F.lit("missing_corner"))
    )
    return zones.withColumn("reason", reason)


def edges(outline: Column) -> Column:
    """The sides of an outline as ``x1, y1, x2, y2``; the last corner is joined to the first."""
    ends = F.concat(F.slice(outline, 2, F.size(outline)), F.slice(outline, 1, 1))
    side = lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))
    return F.zip_with(outline, ends, side)


def box_in_outline(box: Column, sides: Column, rows: Column, cols: Column) -> Column:
    """Whether a box's centre lies inside an outline or on it, by the even-odd rule.

    Corners are in thousandths of the picture. All places are scaled to whole
    numbers, in decimals that hold their products, so the answer is exact.
    """
    whole = lambda c: c.cast("decimal(18,0)")
    x, y = (whole((box[at].cast("bigint") * 2 + box[size]) * 1000) for at, size in (("x", "width"), ("y", "height")))
    across, down = whole(cols.cast("bigint") * 2), whole(rows.cast("bigint") * 2)

    def place(side: Column) -> Column:
        x1, x2 = side["x1"] * across, side["x2"] * across
        y1, y2 = side["y1"] * down, side["y2"] * down
        turn = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        touches = (turn == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(F.least(y1, y2), F.greatest(y1, y2))
        crossed = ((y1 > y) != (y2 > y)) & ((turn > 0) == (y2 > y1))
        return F.when(touches, F.lit("on")).when(crossed, F.lit("crossed")).otherwise(F.lit("clear"))

    places = F.transform(sides, place)
    return F.array_contains(places, "on") | (F.size(F.filter(places, lambda p: p == "crossed")) % 2 == 1)


def is_armed(ts_ms: Column, start: Column, end: Column) -> Column:
    """Whether a zone is watched at a time of the UTC day; ``start`` and ``end`` are minutes."""
    minute = F.pmod(F.floor(ts_ms / 60_000), F.lit(1440))
    always = start.isNull() | end.isNull() | (start == end)
    by_day, by_night = (minute >= start) & (minute < end), (minute >= start) | (minute < end)
    return always | F.when(start < end, by_day).otherwise(by_night)


def zone_hits(moving: DataFrame, zones: DataFrame) -> DataFrame:
    """``(zone_id, camera_id, ts_ms, n_frames)``: when something moved in an armed zone.

    ``moving`` holds frames with their ``boxes``, ``zones`` good zones only. Zones go
    to each stretch of time in which their camera saw motion, so the frames of a
    busy camera are matched by many tasks.
    """
    placed = moving.withColumn("_bucket", D.time_bucket(F.col("ts_ms")))
    watched = zones.select("zone_id", "camera_id", edges(F.col("outline")).alias("sides"), "armed_from", "armed_to")
    spread = placed.select("camera_id", "_bucket").distinct().join(watched, "camera_id")
    met = placed.join(spread, ["camera_id", "_bucket"]).where(is_armed(F.col("ts_ms"), F.col("armed_from"), F.col("armed_to")))
    inside = F.exists("boxes", lambda b: box_in_outline(b, F.col("sides"), F.col("rows"), F.col("cols")))
    return met.where(inside).groupBy("zone_id", "camera_id", "ts_ms").agg(F.count("*").alias("n_frames"))


def alarms(hits: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """One row for each visit: hits of a zone that follow one another within ``quiet_ms``."""
    before = S.prefix_max(hits, "zone_id", ["ts_ms"], F.col("ts_ms"), "_before")
    begins = F.col("_before").isNull() | (F.col("ts_ms") - F.col("_before") > quiet_ms)
    visits = S.forward_fill(before, "zone_id", ["ts_ms"], F.when(begins, F.col("ts_ms")), "start_ms")
    return visits.groupBy("zone_id", "camera_id", "start_ms").agg(F.max("ts_ms").alias("end_ms"), F.sum("n_frames").alias("n_frames"))


def zone_alarms(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None, quiet_ms: int = QUIET_MS) -> DataFrame:
    """One alarm for each visit to an armed zone.

    Zones that can't be watched are written to ``rejects_dir`` with the reason.
    """
    checkpoint_root(spark)
    zones = with_reason(tables.watch_zones(spark, tables_dir))
    zones.where("reason IS NOT NULL").write.mode("overwrite").parquet(rejects_dir or new_work_dir(spark, "zone-rejects"))
    moving = M.motion_only(M.detections(spark, tables_dir)).select("camera_id", "ts_ms", "rows", "cols", "boxes").checkpoint()
    hits = zone_hits(moving, zones.where("reason IS NULL")).checkpoint()
    return alarms(hits, quiet_ms)
