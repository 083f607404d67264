"""Footage and retention around incidents against plain walks over the same tables."""

import datetime as dt
import hashlib
import os
from collections import defaultdict
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from framewatch.plans import incidents as I
from framewatch.sinks import files as W

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
CUTOFF = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def ms(t):
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def rows_of(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def site_cameras(tables):
    current = {}
    for c in rows_of(tables, "collector_configs"):
        best = current.get(c["site"])
        if best is None or (c["written_at"], c["config_id"]) > (best["written_at"], best["config_id"]):
            current[c["site"]] = c
    return {s: {i.strip(" ") for i in c["camera_ids"].split(",")} - {""} for s, c in current.items()}


def test_a_changed_frame_changes_the_digest(spark):
    def evidence(changed):
        text = F.when(F.col("id") == changed, F.lit("other")).otherwise(F.col("id").cast("string"))
        frames = spark.range(600).select(
            F.lit(1).cast("long").alias("incident_id"), F.lit("gate").alias("camera_id"),
            F.timestamp_millis("id").alias("ts"), F.encode(text, "UTF-8").alias("pixels"),
        )
        return I.evidence_of(frames.withColumn("frame_digest", F.sha2("pixels", 256)).repartition(5)).first()

    assert evidence(-1) == evidence(-1) and evidence(-1).n_frames == 600
    assert evidence(-1).digest != evidence(300).digest


def plain_fates(tables):
    cameras, frames = site_cameras(tables), {}
    for f in rows_of(tables, "frame_archive"):
        frames[f["camera_id"], f["seq"]] = f
    out = defaultdict(lambda: [0, 0, 0, 0])
    for f in frames.values():
        held = any(
            f["camera_id"] in cameras.get(i["site"], ()) and i["started_at"] <= f["ts"] and (i["ended_at"] is None or f["ts"] <= i["ended_at"])
            for i in rows_of(tables, "incidents")
        )
        counts = out[f["camera_id"], f["ts"].astimezone(dt.timezone.utc).date()]
        fate = 0 if f["ts"] >= CUTOFF else 1 if held else 2
        counts[fate] += 1
        counts[3] += len(f["pixels"] or b"") if fate == 2 else 0
    return {(*k, *v) for k, v in out.items()}


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_thinned_archive(spark, work_dir, size):
    tables = tables_dir(size)
    want = plain_fates(tables)
    got = I.expire_archive(spark, tables, os.path.join(work_dir, "thin")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(r.n_removed for r in got) and sum(r.n_held for r in got)

    # What remains is a table like the first; thinning it again takes nothing.
    rest = os.path.join(work_dir, "rest")
    os.makedirs(rest)
    kept = spark.read.parquet(os.path.join(W.current_version(spark, os.path.join(work_dir, "thin")), "rows"))
    kept.write.parquet(os.path.join(rest, "frame_archive.parquet"))
    for name in ("incidents", "collector_configs"):
        os.symlink(os.path.join(tables, f"{name}.parquet"), os.path.join(rest, f"{name}.parquet"))
    again = I.expire_archive(spark, rest, os.path.join(work_dir, "thin")).collect()
    assert {tuple(r) for r in again} == {(*r[:4], 0, 0) for r in got if r.n_recent + r.n_held}
    assert W.current_version(spark, os.path.join(work_dir, "thin")).endswith("1")
