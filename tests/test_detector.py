"""The Spark detector against a sequential Python walk over the same tables."""

import os

import pytest
from pyspark.sql import functions as F
from conftest import tables_dir
from framewatch.plans import archive as AR
from framewatch.plans import motion as M
from framewatch.streaming import jobs as ST


def _spark_detections(df):
    out = {}
    for r in df.collect():
        boxes = [(b.x, b.y, b.width, b.height, b.area) for b in r.boxes]
        out[(r.partition, r.seq, r.camera_id)] = (r.prev_seq, boxes)
    return out


def test_small_buckets_give_the_same_predecessors(spark):
    """Cutting each camera's timeline into many buckets changes nothing."""
    d = tables_dir("sf0.01")
    wide = M.detections(spark, d).select("partition", "seq", "prev_seq", "is_last", "n_boxes")
    narrow = M.detections(spark, d, bucket_ms=1000).select("partition", "seq", "prev_seq", "is_last", "n_boxes")
    assert sorted(wide.collect()) == sorted(narrow.collect())


def test_stream_detector_equals_batch_for_one_micro_batch(spark):
    d = tables_dir("odd")
    batch = _spark_detections(M.detect_motion(spark, d))
    stream = _spark_detections(ST.detect_motion_stream(spark, d))
    assert stream == batch


def test_threshold_and_delta_statistics(spark):
    d = tables_dir("sf0.01")
    th = {(r.camera_id, r.seq): r for r in AR.threshold_frames(spark, d).collect()}
    de = {(r.camera_id, r.seq): r for r in AR.frame_deltas(spark, d).collect()}
    assert set(th) == set(de)
    for k, r in th.items():
        assert r.prev_seq == de[k].prev_seq
        assert (r.changed_pixels == 0) == (r.mask_checksum == 0)
        assert de[k].delta_max <= 255
        if r.changed_pixels:
            assert de[k].delta_max > 20


def test_regions_and_boxes_agree(spark):
    d = tables_dir("sf0.01")
    regions = AR.region_areas(spark, d)
    kept = AR.filter_regions(spark, d)
    assert kept.count() == regions.where(F.col("area") > 300).count()
    boxes = AR.collect_boxes(spark, d).select(F.explode("boxes").alias("b"), "camera_id", "seq").select(
        "camera_id", "seq", "b.x", "b.y", "b.width", "b.height", "b.area"
    )
    assert sorted(boxes.collect()) == sorted(kept.select("camera_id", "seq", "x", "y", "width", "height", "area").collect())


def test_row_order_and_partition_count_do_not_matter(spark):
    from framewatch.plans import tables

    d = tables_dir("odd")
    msgs = tables.messages(spark, d)

    def run(df):
        return sorted(
            (r.partition, r.seq, r.prev_seq, tuple(tuple(b) for b in r.boxes), r.is_last)
            for r in M.detections_of(df).collect()
        )

    base = run(msgs)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = run(msgs.repartition(5).orderBy(F.rand(7)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert shuffled == base


def test_images_are_never_broadcast(spark, capsys):
    from framewatch.operators.detect import attach_images

    # Two frames made up for the test: so small a table would be broadcast.
    frames = spark.range(1, 3).selectExpr("id", "nullif(id - 1, 0) AS prev_id", "CAST(chr(96 + id) AS BINARY) AS blurred")
    pairs = attach_images(frames.drop("blurred"), frames, ["id"])
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted((r.id, bytes(r.image), r.prev_image and bytes(r.prev_image)) for r in pairs.collect()) == [(1, b"a", None), (2, b"b", b"a")]
