"""Zone alarms against a plain walk, and the outline rule against exact fractions."""

import os
import random
from fractions import Fraction
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from framewatch.plans import zones as Z


def inside(corners, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
        if min(y1, y2) <= y <= max(y1, y2):
            if y1 == y2:
                if min(x1, x2) <= x <= max(x1, x2):
                    return True
                continue
            at = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if at == x:
                return True
            odd ^= (y1 > y) != (y2 > y) and x < at
    return odd


def usable(zone):
    corners = zone["outline"]
    return bool(corners) and len(corners) > 2 and all(c and c["x"] is not None and c["y"] is not None for c in corners)


def hit(zone, frame, box):
    corners = [(Fraction(c["x"] * frame["cols"], 1000), Fraction(c["y"] * frame["rows"], 1000)) for c in zone["outline"]]
    x, y, width, height = box[:4]
    return inside(corners, x + Fraction(width, 2), y + Fraction(height, 2))


def armed(zone, ts_ms):
    start, end, minute = zone["armed_from"], zone["armed_to"], ts_ms // 60_000 % 1440
    if start is None or end is None or start == end:
        return True
    return start <= minute < end if start < end else minute >= start or minute < end


def test_outlines_and_boxes(spark):
    rng = random.Random(8)
    cases = []
    for i in range(400):
        corners = [{"x": rng.randrange(0, 1001, 125), "y": rng.randrange(0, 1001, 125)} for _ in range(rng.randint(3, 7))]
        box = {"x": rng.randrange(0, 28), "y": rng.randrange(0, 20), "width": rng.randint(1, 4), "height": rng.randint(1, 4)}
        cases.append((i, corners, box))
    rows = spark.createDataFrame(cases, "id int, outline array<struct<x:int,y:int>>, box struct<x:int,y:int,width:int,height:int>")
    found = Z.box_in_outline(F.col("box"), Z.edges(F.col("outline")), F.lit(24), F.lit(32))
    got = {r.id: r.found for r in rows.select("id", found.alias("found")).collect()}
    want = {i: hit({"outline": c}, {"rows": 24, "cols": 32}, (b["x"], b["y"], b["width"], b["height"])) for i, c, b in cases}
    assert got == want and 50 < sum(want.values()) < 350


def test_a_pause_longer_than_the_limit_starts_a_new_alarm(spark):
    times = [0, 60_000, 120_001, 700_000, 760_000, 820_000]
    hits = spark.createDataFrame([(1, "gate", t, 2) for t in times], "zone_id long, camera_id string, ts_ms long, n_frames long")
    got = sorted(tuple(r)[2:] for r in Z.alarms(hits).collect())
    assert got == [(0, 60_000, 4), (120_001, 120_001, 2), (700_000, 820_000, 6)]
