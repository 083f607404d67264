"""Jobs on top of the detector against plain walks over the same messages."""

import glob
import os

import numpy as np
import pytest
from conftest import tables_dir
from framewatch.plans import jobs


def _pairs(frames):
    for old, new in zip([None, *frames], frames):
        yield old if old and (old["rows"], old["cols"]) == (new["rows"], new["cols"]) else None, new


def test_usual_image_does_not_depend_on_tiles(spark):
    from framewatch.operators.background import usual_images

    rng = np.random.default_rng(3)
    images = rng.integers(0, 256, (6, 50), dtype=np.uint8)  # random images made up for the test
    rows = spark.createDataFrame([(1, i % 2, bytearray(x.tobytes())) for i, x in enumerate(images)], "g int, s int, blurred binary")
    want = np.sort(images, axis=0)[2].tobytes()
    assert [bytes(usual_images(rows, ["g"], "s", tile=n).first().usual) for n in (7, 4096)] == [want, want]


def test_snapshot_storage(spark, work_dir):
    rows = jobs.snapshot_storage_bytes(spark, tables_dir("sf0.001"), work_dir).collect()
    files = [p for p in os.listdir(work_dir) if p.endswith(".png")]
    assert sum(r.n_files for r in rows) == len(files) > 0
    assert sum(r.png_bytes for r in rows) == sum(os.path.getsize(os.path.join(work_dir, p)) for p in files)


def test_busy_camera_is_written_in_ordered_chunks(spark, work_dir):
    import pyarrow.parquet as pq

    from framewatch.sinks.files import write_messages

    # One camera with nine of ten messages, made up for the test.
    rows = [("busy" if i % 10 else "calm", f"{i}", i * 7919 % 1000) for i in range(1000)]
    write_messages(spark.createDataFrame(rows, "key string, value string, place int"), f"{work_dir}/m", ["place"])
    files = [pq.read_table(p).to_pylist() for p in sorted(glob.glob(f"{work_dir}/m/*.parquet"))]
    assert [(r["key"], r["place"]) for f in files for r in f] == sorted((k, p) for k, _, p in rows)
    assert sum(any(r["key"] == "busy" for r in f) for f in files) > 3
