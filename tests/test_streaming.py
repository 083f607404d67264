"""Stream detector across micro-batches, one message file per batch."""

import os
import time

import numpy as np
import pytest

from framewatch.schemas import MESSAGE_SCHEMA
from framewatch.sources.messages import read_message_stream
from framewatch.streaming.jobs import run_detector


def _frame(on: bool) -> bytes:
    # A 30x30 gray frame made up for the test: black, or with a bright 20x20
    # block whose change region has an area of 439.
    img = np.zeros((30, 30), np.uint8)
    if on:
        img[5:25, 5:25] = 255
    return img.tobytes()


def _message(cam: str, ts_s: int, offset: int, on: bool):
    import base64
    import json

    value = json.dumps(
        {
            "cameraId": cam,
            "timestamp": f"2026-03-04 10:00:{ts_s:02d}.0",
            "rows": 30,
            "cols": 30,
            "type": 0,
            "data": base64.b64encode(_frame(on)).decode(),
        }
    ).encode()
    return (cam.encode(), value, "t", 0, offset, None, 0)


def _run_batches(spark, work_dir, batches, **how):
    src = os.path.join(work_dir, "src")
    sink = os.path.join(work_dir, "sink")
    ck = os.path.join(work_dir, "ck")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b{i:03d}"))
        run_detector(read_message_stream(spark, os.path.join(src, "*", "*.parquet"), max_per_trigger=None), sink, ck, **how)
        time.sleep(0.05)
    rows = spark.read.parquet(sink).collect()
    return {(r.camera_id, r.seq): (r.prev_seq, r.n_boxes) for r in rows}


def test_pairs_continue_across_batches(spark, work_dir):
    got = _run_batches(spark, work_dir, [[_message("a", 10, 1, False)], [_message("a", 20, 2, True)]])
    assert got == {("a", 1): (None, 0), ("a", 2): (1, 1)}


def test_a_long_gap_starts_a_new_baseline(spark, work_dir):
    batches = [[_message("a", 10, 1, False), _message("a", 30, 2, True)], [_message("a", 35, 3, False), _message("a", 50, 4, True)]]
    got = _run_batches(spark, work_dir, batches, idle_timeout_ms=10_000)
    assert got == {("a", 1): (None, 0), ("a", 2): (None, 0), ("a", 3): (2, 1), ("a", 4): (None, 0)}


def test_disorder_within_a_batch_is_sorted(spark, work_dir):
    batch = [_message("a", 20, 1, True), _message("a", 10, 2, False), _message("a", 30, 3, True)]
    got = _run_batches(spark, work_dir, [batch])
    assert got == {("a", 2): (None, 0), ("a", 1): (2, 1), ("a", 3): (1, 0)}


def test_idle_camera_keeps_its_frame(spark, work_dir):
    b1 = [_message("a", 10, 1, False), _message("b", 5, 2, False)]
    got = _run_batches(spark, work_dir, [b1, [_message("a", 20, 3, True)], [_message("b", 50, 4, True)]])
    assert got[("a", 3)] == (1, 1)
    assert got[("b", 4)] == (2, 1)


@pytest.mark.parametrize("late,expected", [("process", (3, 1)), ("drop", (None, 0))])
def test_late_frame(spark, work_dir, late, expected):
    batches = [[_message("a", 30, 3, False)], [_message("a", 15, 4, True)], [_message("a", 40, 5, True)]]
    got = _run_batches(spark, work_dir, batches, late=late)
    assert got[("a", 4)] == expected
    # the frame after the late one meets the late frame, or the stored one if it was skipped
    assert got[("a", 5)] == ((4, 0) if late == "process" else (3, 1))


def test_restart_resumes_from_checkpoint(spark, work_dir):
    got = _run_batches(spark, work_dir, [[_message("a", 10, 1, False)], [_message("a", 20, 2, True)]])
    again = _run_batches(spark, work_dir, [])
    assert got == again == {("a", 1): (None, 0), ("a", 2): (1, 1)}


def test_equal_times_follow_offsets(spark, work_dir):
    got = _run_batches(spark, work_dir, [[_message("a", 10, 2, True), _message("a", 10, 1, False)]])
    assert got == {("a", 1): (None, 0), ("a", 2): (1, 1)}


def test_console_status_sink_runs(spark, work_dir):
    from framewatch.streaming.jobs import start_camera_status_console

    src = os.path.join(work_dir, "src")
    spark.createDataFrame([_message("a", 10, 1, False), _message("a", 20, 2, True)], MESSAGE_SCHEMA).write.parquet(
        os.path.join(src, "b0")
    )
    q = start_camera_status_console(
        read_message_stream(spark, os.path.join(src, "*", "*.parquet"), max_per_trigger=None), os.path.join(work_dir, "ck")
    )
    q.processAllAvailable()
    q.stop()
    assert q.lastProgress["numInputRows"] == 2


@pytest.mark.parametrize(
    "name", ["frame_counts_stream", "camera_status", "upsert_camera_status", "dedupe_events_stream", "read_frame_events"]
)
def test_stream_results_equal_their_sql(spark, name):
    import duckdb

    from conftest import tables_dir
    from framewatch.streaming import jobs as ST

    d = tables_dir("odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW frame_messages AS SELECT * FROM read_parquet('{os.path.join(d, 'frame_messages.parquet')}')")
    want = sorted((tuple(r) for r in con.execute(getattr(ST, name.upper() + "_SQL")).fetchall()), key=repr)
    got = sorted((tuple(r) for r in getattr(ST, name)(spark, d).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize(
    "name", ["frame_counts_stream", "upsert_camera_status", "dedupe_events_stream", "read_frame_events", "detect_motion_stream"]
)
def test_micro_batches_lose_and_repeat_nothing(spark, work_dir, name):
    """One file per partition, then messages of every partition read again in a later file."""
    import duckdb

    from conftest import tables_dir
    from framewatch.streaming import jobs as ST

    source = os.path.join(tables_dir("sf0.001"), "frame_messages.parquet")
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(source).coalesce(1)
    table = os.path.join(work_dir, "frame_messages.parquet")
    for part in (messages.where(f"partition = {i}") for i in range(3)):
        part.write.mode("append").parquet(table)
        time.sleep(1.1)  # files are read in the order of their times
    messages.where("offset % 4 = 0").write.mode("append").parquet(table)
    got = getattr(ST, name)(spark, work_dir).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW frame_messages AS SELECT * FROM read_parquet('{source}')")
    if name == "detect_motion_stream":
        want = con.execute(ST.VALID_EVENTS_SQL + 'SELECT "partition", seq FROM valid').fetchall()
        got = [(r.partition, r.seq) for r in got]
    elif name == "dedupe_events_stream":  # which copy comes first depends on the files
        want = [r[:2] for r in con.execute(ST.DEDUPE_EVENTS_STREAM_SQL).fetchall()]
        got = [(r.camera_id, r.ts_ms) for r in got]
    else:
        want = con.execute(getattr(ST, name.upper() + "_SQL")).fetchall()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
