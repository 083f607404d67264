"""Writers are idempotent and write what the queries compute."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from framewatch.plans import jobs as JB
from framewatch.plans import motion as M
from framewatch.sinks import files as W


def test_archive_rerun_adds_nothing(spark, work_dir):
    d = tables_dir("odd")
    first = JB.archive_frame_events(spark, d, work_dir).count()
    again = JB.archive_frame_events(spark, d, work_dir).count()
    assert first == again == M.detections(spark, d).count()
    parts = glob.glob(os.path.join(work_dir, "frames", "event_date=*"))
    assert parts


def test_files_reach_storage_named_by_a_uri(spark, work_dir):
    rows = spark.createDataFrame([("a.png", b"one"), ("b.png", b"")], "file_name string, content binary")
    for folder in (f"file://{work_dir}/new/deep", f"file:{work_dir}/new/deep", f"{work_dir}/new/deep"):
        assert sorted(map(tuple, W.write_files(rows, folder).collect())) == [("a.png", 3), ("b.png", 0)]
    assert sorted(os.listdir(os.path.join(work_dir, "new", "deep"))) == ["a.png", "b.png"]
    assert os.listdir(work_dir) == ["new"]


def test_a_failed_write_leaves_no_file(spark, work_dir):
    os.makedirs(os.path.join(work_dir, "taken.png", "full"))
    for name in ("taken.png", "../out.png"):
        with pytest.raises(Exception):
            W.write_files(spark.createDataFrame([(name, b"x")], "file_name string, content binary"), work_dir).collect()
    assert os.listdir(work_dir) == ["taken.png"]


def test_snapshot_names_stay_inside_the_folder(spark):
    df = spark.createDataFrame([("../x", 5), ("a b*+é", 7)], "camera_id string, ts_ms long")
    from framewatch.functions import columns as C

    got = [r[0] for r in df.select(C.snapshot_name(F.col("camera_id"), F.col("ts_ms"))).collect()]
    assert got == ["..%2Fx-T-5.png", "a%20b%2A%2B%C3%A9-T-7.png"]


def test_merge_replaces_reprocessed_ranges(spark, work_dir):
    d = tables_dir("sf0.01")
    once = sorted(JB.merge_detections(spark, d, os.path.join(work_dir, "once")).collect())
    twice = JB.merge_detections(
        spark, d, os.path.join(work_dir, "twice"), offset_ranges=[(0, 120100), (120050, 10**12), (120000, 120060)]
    ).collect()
    assert sorted(twice) == once
    again = JB.merge_detections(spark, d, os.path.join(work_dir, "twice"), offset_ranges=[(120010, 120020)]).collect()
    assert sorted(again) == once
    assert len({(r.partition, r.seq) for r in once}) == len(once)


def test_backfill_overwrites_only_chosen_days(spark, work_dir):
    d = tables_dir("sf0.01")
    path = os.path.join(work_dir, "by_day")
    full = M.detections(spark, d).withColumn("day", W.event_date()).select(
        "day", "camera_id", "ts_ms", "seq", "partition", F.col("n_boxes").cast("int").alias("n_boxes")
    )
    full.write.partitionBy("day").parquet(path)
    before = spark.read.parquet(path).where(~F.col("day").isin("2026-03-04", "2026-03-05")).count()
    got = JB.backfill_detections_by_date(spark, d, table_path=path)
    assert sorted(got.collect()) == sorted(full.where(F.col("day").isin("2026-03-04", "2026-03-05")).collect())
    after = spark.read.parquet(path).where(~F.col("day").isin("2026-03-04", "2026-03-05")).count()
    assert before == after > 0
