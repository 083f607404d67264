"""What streams remember: offsets, stored frames, copies and merged micro-batches."""

import json
import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

from framewatch.schemas import MESSAGE_SCHEMA
from framewatch.sources.messages import deal_messages, frame_events, read_message_stream, valid_only
from framewatch.streaming import deliveries as D
from framewatch.streaming import jobs as ST


def test_intervals_equal_a_set_of_places():
    rng = random.Random(8)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(200):
        places = np.array([rng.randrange(300) for _ in range(rng.randint(1, 9))])
        new = D.unread(starts, ends, places)
        assert sorted(places[new].tolist()) == sorted(set(places.tolist()) - seen)
        if len(new):
            starts, ends = D.with_places(starts, ends, places[new])
        seen |= set(places.tolist())
        assert {p for a, b in zip(starts.tolist(), ends.tolist()) for p in range(a, b)} == seen
        assert all(b < a for b, a in zip(ends[:-1].tolist(), starts[1:].tolist()))  # touching intervals are one


def _messages(spark, offsets):
    rows = [(None, f"m{o}".encode(), "t", o % 2, o // 2, None, 0) for o in offsets]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)


def test_state_follows_the_gaps_and_late_copies_count_once(spark, work_dir):
    source, sink, checkpoint = (os.path.join(work_dir, name) for name in ("source", "sink", "checkpoint"))
    for batch in (range(0, 1000), [*range(1000, 2000), *range(0, 50)], range(400, 2200)):
        _messages(spark, batch).write.mode("append").parquet(source)
        once = D.first_deliveries(read_message_stream(spark, source, max_per_trigger=1), stripes=4)
        ST._run(once.writeStream.format("parquet").option("path", sink), checkpoint)
    got = spark.read.parquet(sink)
    assert sorted(r.value for r in got.collect()) == sorted(f"m{o}".encode() for o in range(2200))
    state = spark.read.format("statestore").option("stateVarName", "intervals").load(checkpoint)
    assert [len(r[0]) for r in state.select("value.starts").collect()] == [1] * 8  # two partitions of four stripes without a gap


def test_one_large_file_gives_bounded_batches(spark, work_dir):
    dealt, sizes = os.path.join(work_dir, "dealt"), []
    deal_messages(_messages(spark, range(950)), dealt, 200)
    writer = read_message_stream(spark, dealt, max_per_trigger=1).writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
    ST._run(writer, os.path.join(work_dir, "checkpoint"))
    assert sum(sizes) == 950 and max(sizes) <= 200


def test_state_is_divided_by_cores_not_by_the_size_of_shuffles(spark, work_dir):
    source, checkpoint = os.path.join(work_dir, "source"), os.path.join(work_dir, "checkpoint")
    _messages(spark, range(10)).write.parquet(source)
    shuffles, cores = int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    assert shuffles > cores
    query = ST._run(D.first_deliveries(read_message_stream(spark, source)).writeStream.format("noop"), checkpoint)
    assert [state.numShufflePartitions for state in query.lastProgress.stateOperators] == [cores]
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(shuffles)


def test_messages_are_parsed_after_they_are_dealt_to_all_tasks(spark, work_dir):
    source, checkpoint = os.path.join(work_dir, "source"), os.path.join(work_dir, "checkpoint")
    _messages(spark, range(30)).write.parquet(source)
    frames = valid_only(frame_events(ST.dealt_to_all(spark.read.schema(MESSAGE_SCHEMA).parquet(source))))
    above, below = frames._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "Filter" in above and "Filter" not in below
    stream = ST.dealt_to_all(read_message_stream(spark, source, max_per_trigger=None))
    query = ST._run(valid_only(frame_events(stream)).writeStream.format("noop"), checkpoint)
    assert query.lastProgress.observedMetrics["messages"].n_messages == 30


def _frame(camera, ts_s, offset):
    import base64

    # A black frame made up for the test.
    event = {"cameraId": camera, "timestamp": f"2026-03-04 10:00:{ts_s:02d}.0", "rows": 8, "cols": 9, "type": 0, "data": base64.b64encode(bytes(72)).decode()}
    return (camera.encode(), json.dumps(event).encode(), "t", 0, offset, None, 0)


def test_state_is_divided_by_cores_whatever_session_is_active(spark, work_dir):
    source = os.path.join(work_dir, "source")
    _messages(spark, range(10)).write.parquet(source)
    run = lambda name, writer: ST._run(writer, os.path.join(work_dir, name))
    stream = read_message_stream(spark, source)
    other = spark.newSession()
    other.createDataFrame([(1,)], "a int")  # makes the other session the active one
    try:
        query = run("state", D.first_deliveries(stream).writeStream.format("noop"))
    finally:
        spark.createDataFrame([(1,)], "a int")
    assert [state.numShufflePartitions for state in query.lastProgress.stateOperators] == [spark.sparkContext.defaultParallelism]


def test_a_status_table_is_printed_whole_with_one_job(spark, work_dir, capsys):
    cameras = spark.range(50).select(F.concat(F.lit("camera-"), "id").alias("camera_id")).repartition(5)
    spark.sparkContext.setJobGroup(work_dir, "status")
    try:
        ST.write_and_print(cameras, "status", os.path.join(work_dir, "status"))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(work_dir))
        cameras.write.parquet(os.path.join(work_dir, "only-written"))
        writing = len(spark.sparkContext.statusTracker().getJobIdsForGroup(work_dir)) - jobs
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == writing + 1
    assert sorted(line.strip("| ") for line in capsys.readouterr().err.splitlines() if "camera-" in line) == sorted(f"camera-{i}" for i in range(50))


def test_status_has_one_row_for_each_camera_of_a_batch(spark, work_dir):
    source, checkpoint, seen = os.path.join(work_dir, "source"), os.path.join(work_dir, "checkpoint"), []
    for batch in ([_frame("a", 30, 1), _frame("a", 20, 2), _frame("b", 10, 3)], [_frame("a", 5, 4), _frame("a", 4, 5)]):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        updates = ST.status_updates(read_message_stream(spark, source, max_per_trigger=None)).writeStream.outputMode("update")
        ST._run(updates.foreachBatch(lambda df, _: seen.append(sorted((r.camera_id, r.seq) for r in df.collect()))), checkpoint)
    assert [rows for rows in seen if rows] == [[("a", 1), ("b", 3)], [("a", 4)]]


def test_status_batches_come_in_any_order_and_again(spark, work_dir):
    batch = lambda *rows: spark.createDataFrame(rows, "camera_id string, ts_ms long, topic string, partition int, seq long")
    first, second = batch(("a", 5, "t", 0, 1), ("b", 9, "t", 0, 2)), batch(("a", 7, "t", 0, 3), ("a", 6, "t", 0, 4))
    for df, number, stream in ((second, 1, "x"), (first, 0, "x"), (second, 1, "x"), (first, 0, "x"), (batch(("c", 1, "t", 0, 5)), 0, "y")):
        ST.upsert_status_batch(df, number, work_dir, stream)
    rows = spark.read.parquet(os.path.join(ST.W.current_version(spark, work_dir), "rows")).orderBy("camera_id").collect()
    assert [tuple(r) for r in rows] == [("a", 7, 3, 0, 3), ("b", 9, 2, 0, 1), ("c", 1, 5, 0, 1)]


def test_copies_are_remembered_up_to_the_watermark():
    import pandas as pd

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    run, state = ST.first_copies(100), State()
    feed = lambda *rows: [r.seq for out in run(("a",), [pd.DataFrame(rows, columns=["camera_id", "ts_ms", "digest", "partition", "seq"])], state) for r in out.itertuples()]
    assert feed(("a", 500, "p", 0, 2), ("a", 500, "p", 0, 1), ("a", 550, "q", 0, 3)) == [1, 3]
    assert feed(("a", 500, "p", 0, 4), ("a", 620, "r", 0, 5)) == [5]
    assert feed(("a", 10, "late", 0, 6), ("a", 550, "q", 0, 7)) == [6]  # late but new: it passes
    assert sorted(state.get[1]) == ["q", "r"]
