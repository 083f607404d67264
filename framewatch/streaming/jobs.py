"""Streaming jobs over the frame topic.

Each job reads messages with :func:`read_message_stream` (a Kafka topic, or
a folder of message files replayed in bounded micro-batches), keeps its
offsets and state in a checkpoint folder and writes to an exactly-once sink.
The ``(spark, tables_dir)`` functions run a job once over everything that is
available (``availableNow``) and return what it wrote, read back.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from framewatch.functions import columns as C
from framewatch.operators import frames as FR
from framewatch.operators.scan import running_number
from framewatch.plans import collector, tables
from framewatch.plans.motion import named_snapshots
from framewatch.plans.topic import VALID_EVENTS_SQL
from framewatch.schemas import MESSAGE_SCHEMA
from framewatch.session import new_work_dir, setting, ship_package, state_partitions
from framewatch.sinks import files as W
from framewatch.sources.messages import deal_messages, frame_events, read_message_stream
from framewatch.streaming import detector as SD
from framewatch.streaming.deliveries import first_deliveries, stripe_of

# DuckDB statements of the stream jobs' results over the whole topic read in
# one micro-batch; they equal the batch statements of the same questions.
FRAME_COUNTS_STREAM_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, count(*) AS n_frames, max(ts_ms) AS last_ts_ms FROM valid GROUP BY camera_id
"""

CAMERA_STATUS_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, seq, "partition", "rows", "cols", "type" FROM (
  SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms DESC, seq DESC, "partition" DESC, topic DESC) AS rn FROM valid
) WHERE rn = 1
"""

UPSERT_CAMERA_STATUS_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, seq, "partition", n_frames FROM (
  SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms DESC, seq DESC, "partition" DESC, topic DESC) AS rn,
         count(*) OVER (PARTITION BY camera_id) AS n_frames
  FROM valid
) WHERE rn = 1
"""

DEDUPE_EVENTS_STREAM_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, first.seq AS seq, first."partition" AS "partition"
FROM (
  SELECT camera_id, ts_ms, min({'partition': "partition", 'seq': seq}) AS first
  FROM valid GROUP BY camera_id, ts_ms, "rows", "cols", "type", pixels
)
"""

READ_FRAME_EVENTS_SQL = """
SELECT DISTINCT "key", value, topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", "timestampType"
FROM frame_messages
"""

#: More rows than a printed table has.
ALL_ROWS = 1_000_000_000
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _source(spark: SparkSession, tables_dir: str, max_files: int | None = 1) -> DataFrame:
    """The stored topic as a stream. One task reads a file, so its messages are dealt to all before they are parsed."""
    ship_package(spark)
    return dealt_to_all(read_message_stream(spark, tables.table_path(tables_dir, "frame_messages"), max_per_trigger=max_files))


def dealt_to_all(messages: DataFrame) -> DataFrame:
    """Messages spread over all tasks, with their number in each micro-batch's observed metrics.

    All messages are counted after they are spread, so no filter on them, and with it
    the parsing, moves back to the few tasks that read the files. They are dealt as
    :func:`first_deliveries` needs them, so that parsed events are not moved again.
    """
    return messages.repartition("topic", "partition", stripe_of()).observe("messages", F.count(F.lit(1)).alias("n_messages"))


def start_stream(writer: DataStreamWriter, checkpoint: str, **trigger) -> StreamingQuery:
    """Start a stream whose state has as many partitions as one micro-batch can use.

    The setting belongs to the session of the stream. The active session may be one
    that an earlier stream made for its micro-batches.
    """
    spark = writer._spark
    with setting(spark, "spark.sql.shuffle.partitions", str(state_partitions(spark))):
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _run(query_builder, checkpoint: str, spark: SparkSession | None = None):
    """Run a stream over what is available.

    With ``spark`` there are no micro-batches without data: timers by the clock would call for ever more of them.
    """
    if spark:
        before = spark.conf.get(NO_DATA_BATCHES)
        spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        q = start_stream(query_builder, checkpoint, availableNow=True)
        q.awaitTermination()
    finally:
        if spark:
            spark.conf.set(NO_DATA_BATCHES, before)
    return q


def write_and_print(df: DataFrame, title: str, path: str) -> None:
    """Write a table of one row for each camera and print it, apart from the output of the program.

    It is printed as written, by a single task: every job that a micro-batch starts adds to its time.
    """
    df.write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path).coalesce(1)
    print(title, written._jdf.showString(ALL_ROWS, 0, False), sep="\n", file=sys.stderr)


def last_frames(frames: DataFrame) -> DataFrame:
    """Each camera's last frame of a micro-batch; a busy camera adds one row per task to the shuffle."""
    frame = F.struct("ts_ms", "seq", "partition", "topic", "rows", "cols", "type")
    return frames.groupBy("camera_id").agg(F.max(frame).alias("f")).select("camera_id", "f.*").drop("topic")


def run_detector(
    messages: DataFrame,
    sink_dir: str,
    checkpoint: str,
    late: str = "process",
    idle_timeout_ms: int | None = None,
) -> None:
    """Run the stateful detector over what is available and append detections.

    The file sink and the checkpoint together make the output exactly-once:
    a restart from the same checkpoint resumes after the last committed
    offsets with each camera's stored frame.
    """
    det = SD.detect_motion_stream(messages, late=late, idle_timeout_ms=idle_timeout_ms).drop("pixels")
    timed = messages.sparkSession if idle_timeout_ms else None
    _run(det.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint, timed)


def detect_motion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateful streaming detector over the whole topic."""
    work = new_work_dir(spark, "detect-stream")
    sink = os.path.join(work, "detections")
    run_detector(_source(spark, tables_dir), sink, os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink).select("camera_id", "ts_ms", "seq", "partition", "prev_seq", "boxes")


def idle_camera_timeout_stream(spark: SparkSession, tables_dir: str, idle_timeout_ms: int = 600_000) -> DataFrame:
    """Detector that removes a camera's stored frame after ``idle_timeout_ms`` without frames.

    After such a gap a camera starts a new baseline: its next frame has no
    predecessor and no boxes. The gap is one of event time, and on a live topic also
    one of the clock, so that silent cameras leave the state.
    """
    work = new_work_dir(spark, "idle-stream")
    sink = os.path.join(work, "detections")
    run_detector(_source(spark, tables_dir), sink, os.path.join(work, "checkpoint"), idle_timeout_ms=idle_timeout_ms)
    return spark.read.parquet(sink).select("camera_id", "ts_ms", "seq", "partition", "prev_seq", "n_boxes")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, snapshots: bool = True) -> None:
    """Route one micro-batch of detections to the processor's outputs.

    Detections and rejects are written to ``batch=<id>`` folders that a
    replay of the same batch overwrites; the camera status is printed; motion
    frames become annotated PNGs whose names a replay rewrites in place.
    """
    batch = batch.persist()
    try:
        det = batch.where(F.col("kind") == "frame")
        det.select(
            "camera_id", "ts_ms", "seq", "partition", "prev_seq", "n_boxes", (F.col("n_boxes") > 0).alias("motion")
        ).write.mode("overwrite").parquet(os.path.join(out_dir, "detections", f"batch={batch_id}"))
        batch.where(F.col("kind") == "reject").select("topic", "partition", "seq", "key", "reason").write.mode(
            "overwrite"
        ).parquet(os.path.join(out_dir, "rejects", f"batch={batch_id}"))
        write_and_print(last_frames(det), f"camera status, batch {batch_id}", os.path.join(out_dir, "status", f"batch={batch_id}"))
        if snapshots:
            drawn = named_snapshots(det).where("is_written").withColumn("a", FR.annotate(with_png=True)("pixels", "rows", "cols", "type", "boxes"))
            written = W.write_files(drawn.select("file_name", F.col("a.png").alias("content")), os.path.join(out_dir, "snapshots"))
            written.write.mode("overwrite").parquet(os.path.join(out_dir, "snapshot-index", f"batch={batch_id}"))
    finally:
        batch.unpersist()


def _processor_stream(messages: DataFrame) -> DataFrame:
    """Detections and rejects of a message stream in one output."""
    det = SD.detect_motion_stream(messages, keep_motion_pixels=True).select(
        F.lit("frame").alias("kind"),
        "camera_id", "ts_ms", "seq", "partition", "topic", "rows", "cols", "type",
        "prev_seq", "n_boxes", "boxes", "batch_last", "pixels",
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("reason"),
    )
    bad = frame_events(messages, counted="checked").where(F.col("reason").isNotNull()).select("topic", "partition", "seq", "key_text", "reason")
    rej = first_deliveries(bad, "seq").select(
        F.lit("reject").alias("kind"),
        F.lit(None).cast("string").alias("camera_id"), F.lit(None).cast("bigint").alias("ts_ms"),
        "seq", "partition", "topic",
        F.lit(None).cast("int").alias("rows"), F.lit(None).cast("int").alias("cols"), F.lit(None).cast("int").alias("type"),
        F.lit(None).cast("bigint").alias("prev_seq"), F.lit(None).cast("int").alias("n_boxes"),
        F.lit(None).cast(det.schema["boxes"].dataType).alias("boxes"),
        F.lit(None).cast("boolean").alias("batch_last"), F.lit(None).cast("binary").alias("pixels"),
        F.col("key_text").alias("key"), "reason",
    )
    return det.unionByName(rej)


def _processor(messages: DataFrame, out_dir: str, snapshots: bool):
    """Validate, detect with state, print status, save snapshots."""
    return _processor_stream(messages).writeStream.outputMode("append").foreachBatch(
        lambda df, bid: process_batch(df, bid, out_dir, snapshots)
    )


def run_processor(messages: DataFrame, out_dir: str, checkpoint: str, snapshots: bool = True) -> None:
    """Run the processor over what is available, then return."""
    _run(_processor(messages, out_dir, snapshots), checkpoint)


def start_processor(
    messages: DataFrame, out_dir: str, checkpoint: str, snapshots: bool = True, every: str = "1 second"
) -> StreamingQuery:
    """Start the processor on a live topic; it runs until the returned query is stopped."""
    return start_stream(_processor(messages, out_dir, snapshots), checkpoint, processingTime=every)


def process_frame_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processor job over the whole topic; returns the per-frame detections."""
    work = new_work_dir(spark, "processor")
    run_processor(_source(spark, tables_dir), work, os.path.join(work, "checkpoint"))
    return spark.read.parquet(os.path.join(work, "detections")).select(
        "camera_id", "ts_ms", "seq", "partition", "prev_seq", "n_boxes", "motion"
    )


def resume_motion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processor stopped after half of the topic and started again on the same checkpoint.

    The messages arrive in two deliveries, the lower half of each partition's
    offsets and then the rest. Returns the detections of both runs.
    """
    work = new_work_dir(spark, "resume")
    source, out, checkpoint = (os.path.join(work, name) for name in ("source", "processed", "checkpoint"))
    messages = tables.messages(spark, tables_dir)
    middle = messages.groupBy("topic", "partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("middle"))
    halves = messages.join(F.broadcast(middle), ["topic", "partition"])  # one row for each topic partition
    for i, half in enumerate(("offset <= middle", "offset > middle")):
        halves.where(half).select(*messages.columns).write.parquet(os.path.join(source, f"part-{i}"))
        run_processor(read_message_stream(spark, os.path.join(source, "*", "*.parquet"), max_per_trigger=None), out, checkpoint)
    return spark.read.parquet(os.path.join(out, "detections")).select("camera_id", "ts_ms", "seq", "partition", "prev_seq", "n_boxes")


def status_updates(messages: DataFrame) -> DataFrame:
    """Each camera's last frame of the latest micro-batch that had any, kept in Spark's aggregation state.

    In update mode a micro-batch gives one row for each camera seen in it.
    """
    frame = F.struct("batch", "ts_ms", "seq", "partition", "topic", "rows", "cols", "type")
    frames = SD.stream_frames(messages).withColumn("batch", F.current_timestamp())  # one time for a whole micro-batch
    last = frames.groupBy("camera_id").agg(F.max(frame).alias("f"))
    return last.select("camera_id", *(f"f.{c}" for c in ("ts_ms", "seq", "partition", "rows", "cols", "type")))


def camera_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's last processed frame, printed after every micro-batch.

    Returns the frame of the last micro-batch that had any of the camera.
    """
    work = new_work_dir(spark, "status")
    out = os.path.join(work, "status")

    def emit(df: DataFrame, batch_id: int) -> None:
        write_and_print(df, f"camera status, batch {batch_id}", os.path.join(out, f"batch={batch_id}"))

    updates = status_updates(_source(spark, tables_dir))
    _run(updates.writeStream.outputMode("update").foreachBatch(emit), os.path.join(work, "checkpoint"))
    frame = F.struct("ts_ms", "seq", "partition", "rows", "cols", "type")
    last = spark.read.parquet(out).groupBy("camera_id").agg(F.max_by(frame, "batch").alias("frame"))
    return last.select("camera_id", "frame.*")


def start_camera_status_console(messages: DataFrame, checkpoint: str, trigger: str | None = None):
    """Start printing each camera's last frame of every micro-batch on Spark's ``console`` sink.

    Returns the running ``StreamingQuery``.
    """
    writer = status_updates(messages).writeStream.outputMode("update").format("console").options(
        truncate=False, numRows=ALL_ROWS, checkpointLocation=checkpoint
    )
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def motion_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per motion frame appended to a sink, exactly once across restarts."""
    work = new_work_dir(spark, "alerts")
    det = SD.detect_motion_stream(_source(spark, tables_dir))
    alerts = det.where(F.col("n_boxes") > 0).select(
        "camera_id", "ts_ms", "seq", "partition", "n_boxes",
        F.array_max(F.transform("boxes", lambda b: b["area"])).alias("max_area"),
    )
    sink = os.path.join(work, "alerts")
    _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink)


def read_frame_events(spark: SparkSession, tables_dir: str, max_rows: int = 1000) -> DataFrame:
    """The topic read as a stream from the earliest offsets, one row per offset.

    No micro-batch has more than ``max_rows`` messages, however large the stored
    files are. Further copies of an offset are dropped.
    """
    work = new_work_dir(spark, "messages")
    dealt, sink = os.path.join(work, "dealt"), os.path.join(work, "messages")
    deal_messages(tables.messages(spark, tables_dir), dealt, max_rows)
    uniq = first_deliveries(read_message_stream(spark, dealt, max_per_trigger=1))
    _run(uniq.writeStream.format("parquet").option("path", sink).outputMode("append"), os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink)


def frame_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of valid frames per camera, printed for each micro-batch and added up over all.

    A micro-batch's counts are one file set, which a replay of the batch
    replaces, so every frame counts once.
    """
    work = new_work_dir(spark, "frame-counts")
    frames = SD.stream_frames(_source(spark, tables_dir))
    out = os.path.join(work, "counts")

    def emit(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("camera_id").agg(F.count("*").alias("n_frames"), F.max("ts_ms").alias("last_ts_ms"))
        write_and_print(counts, f"frame counts, batch {batch_id}", os.path.join(out, f"batch={batch_id}"))

    _run(frames.writeStream.outputMode("append").foreachBatch(emit), os.path.join(work, "checkpoint"))
    return spark.read.parquet(out).groupBy("camera_id").agg(
        F.sum("n_frames").alias("n_frames"), F.max("last_ts_ms").alias("last_ts_ms")
    )


def stream_state_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector state of every camera after each day of messages, to size the state store.

    The detector runs with one micro-batch a day, and its state is read after each.
    """
    work = new_work_dir(spark, "state-bytes")
    staged, topic, checkpoint, out = (os.path.join(work, name) for name in ("staged", "topic", "checkpoint", "sizes"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    messages = tables.messages(spark, tables_dir)
    messages.withColumn("batch_day", day).write.partitionBy("batch_day").parquet(staged)
    days = [r[0] for r in messages.select(day.alias("d")).distinct().orderBy("d").collect()]
    messages.limit(0).write.parquet(os.path.join(topic, "start"))
    source = read_message_stream(spark, os.path.join(topic, "*", "*.parquet"), max_per_trigger=None)
    detector = SD.detect_motion_stream(source).drop("pixels").writeStream.format("noop").option("checkpointLocation", checkpoint).start()
    try:
        for d in days:
            W.move_folder(spark, os.path.join(staged, f"batch_day={d}"), os.path.join(topic, f"{d}"))
            detector.processAllAvailable()
            sized = SD.stored_frames(spark, checkpoint).select("camera_id", "ts_ms", F.octet_length("blurred").cast("bigint").alias("image_bytes"), "state_bytes")
            sized.withColumn("batch_day", F.lit(d)).write.mode("append").parquet(out)
    finally:
        detector.stop()
    return spark.read.parquet(out).select("batch_day", "camera_id", "ts_ms", "image_bytes", "state_bytes")


def run_collector_and_processor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application live: clips are published to a topic that the processor watches.

    The processor starts first and runs until all published frames have come
    out. Frames are published one hour of recorded time after the other; an hour
    appears in the topic at once, so a camera's frames reach the processor in
    order whatever the micro-batches. Configurations, sources and clips that
    can't be used are written to ``rejects`` and stop no other.
    """
    work = new_work_dir(spark, "live")
    topic, staged, out = (os.path.join(work, name) for name in ("topic", "staged", "processed"))
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(os.path.join(topic, "start"))
    source = read_message_stream(spark, os.path.join(topic, "*", "*.parquet"), max_per_trigger=None)
    processor = start_processor(source, out, os.path.join(work, "checkpoint"))
    try:
        clips, rejects = collector.clip_sources(spark, tables_dir)
        rejects.write.parquet(os.path.join(work, "rejects"))
        collector.recorded_events(clips).select(
            F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("frames").alias("topic"),
            F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"), F.floor(F.col("ts_ms") / 3_600_000).alias("hour"),
        ).write.partitionBy("hour").parquet(staged)
        hours = [r.hour for r in spark.read.parquet(staged).select("hour").distinct().orderBy("hour").collect()]
        for hour in hours:
            W.move_folder(spark, os.path.join(staged, f"hour={hour}"), os.path.join(topic, f"{hour}"))
        processor.processAllAvailable()
    finally:
        processor.stop()
    frames = spark.read.parquet(os.path.join(out, "detections"))
    name = F.when(F.col("n_boxes") > 0, C.snapshot_name(F.col("camera_id"), F.col("ts_ms")))
    return running_number(frames, "camera_id", ["ts_ms", "seq"], "position").select(
        "camera_id", "position", "ts_ms", "n_boxes", name.alias("file_name")
    )


def motion_counts_windowed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and motion frames per camera and one-minute event-time window.

    The windowed counts are kept in Spark's aggregation state; the 10-minute
    event-time watermark lets Spark drop windows it will not update again,
    which bounds the state. Each micro-batch writes the windows it updated
    (update mode) to a table where a window's latest count wins.
    """
    work = new_work_dir(spark, "windowed")
    det = SD.detect_motion_stream(_source(spark, tables_dir)).withColumn("ts", F.timestamp_millis("ts_ms"))
    counts = (
        det.withWatermark("ts", "10 minutes")
        .groupBy("camera_id", F.window("ts", "1 minute"))
        .agg(F.count("*").alias("n_frames"), F.count(F.when(F.col("n_boxes") > 0, 1)).alias("n_motion"))
        .select("camera_id", C.epoch_ms(F.col("window.start")).alias("window_start_ms"), "n_frames", "n_motion")
    )
    out = os.path.join(work, "counts")

    def emit(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    _run(counts.writeStream.outputMode("update").foreachBatch(emit), os.path.join(work, "checkpoint"))
    latest = spark.read.parquet(out).groupBy("camera_id", "window_start_ms").agg(
        F.max_by(F.struct("n_frames", "n_motion"), "batch_id").alias("c")
    )
    return latest.select("camera_id", "window_start_ms", "c.n_frames", "c.n_motion")


_COPY_STATE = T.StructType([T.StructField("times", T.ArrayType(T.LongType())), T.StructField("digests", T.ArrayType(T.StringType()))])
_FIRST_COPY = "camera_id string, ts_ms bigint, seq bigint, partition int"


def first_copies(keep_ms: int):
    """State function that passes each of a camera's frames once.

    The state holds the digests of frames up to ``keep_ms`` of event time behind the
    camera's newest. An older frame passes without being remembered.
    """

    def run(key, batches, state: GroupState):
        import pandas as pd

        known = dict(zip(*reversed(state.get))) if state.exists else {}
        frames = pd.concat(list(batches), ignore_index=True).sort_values(["partition", "seq"], kind="stable").drop_duplicates("digest")
        new = frames[~frames["digest"].isin(known.keys())]
        known.update(zip(new["digest"], new["ts_ms"].tolist()))
        oldest = max(known.values()) - keep_ms
        held = [(ts, digest) for digest, ts in known.items() if ts >= oldest]
        state.update(tuple(map(list, zip(*held))))
        if len(new):
            yield new[["camera_id", "ts_ms", "seq", "partition"]]

    return run


def dedupe_events_stream(spark: SparkSession, tables_dir: str, keep_ms: int = 600_000) -> DataFrame:
    """Producer-retry copies dropped on the stream: each frame passes once.

    Copies share camera, time, shape and pixels. The first copy to arrive passes (the
    least (partition, seq) within a micro-batch). Each camera has its own watermark,
    ``keep_ms`` behind its newest frame: a late frame is never lost, but copies of
    older frames may pass again.
    """
    work = new_work_dir(spark, "dedupe-stream")
    shape = F.concat_ws(",", "ts_ms", "rows", "cols", "type", F.sha2("pixels", 256))
    ev = SD.stream_frames(_source(spark, tables_dir), digest=shape)
    out = ev.groupBy("camera_id").applyInPandasWithState(first_copies(keep_ms), _FIRST_COPY, _COPY_STATE, "append", GroupStateTimeout.NoTimeout)
    sink = os.path.join(work, "frames")
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink)


_MERGED_BATCHES = "stream string, batch_id bigint"
_STATUS_ROWS = "camera_id string, ts_ms bigint, seq bigint, partition int, n_frames bigint"


def upsert_status_batch(batch: DataFrame, batch_id: int, table_root: str, stream: str = "") -> None:
    """Merge one micro-batch's latest frame per camera into the status table.

    The table remembers the micro-batches of each ``stream``, named by its checkpoint.
    One that it has is skipped, so they may come in any order and again; a camera's
    row only moves forward in (ts, seq, partition).
    """
    spark = batch.sparkSession
    current = W.current_version(spark, table_root)
    per_cam = batch.groupBy("camera_id").agg(F.max(F.struct("ts_ms", "seq", "partition")).alias("k"), F.count("*").alias("n"))
    merged = spark.createDataFrame([(stream, batch_id)], _MERGED_BATCHES)
    if current:
        before = spark.read.schema(_MERGED_BATCHES).parquet(os.path.join(current, "batches"))
        if not before.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty():
            return
        merged = before.unionByName(merged).coalesce(1)
        old = spark.read.schema(_STATUS_ROWS).parquet(os.path.join(current, "rows"))
        old = old.select("camera_id", F.struct("ts_ms", "seq", "partition").alias("k"), F.col("n_frames").alias("n"))
        per_cam = old.unionByName(per_cam).groupBy("camera_id").agg(F.max("k").alias("k"), F.sum("n").alias("n"))
    status = per_cam.select("camera_id", "k.*", F.col("n").alias("n_frames"))
    W.write_version(spark, table_root, {"batches": merged, "rows": status})


def upsert_camera_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera status table kept by merging each micro-batch's latest frame per camera."""
    work = new_work_dir(spark, "status-table")
    table_root, checkpoint = os.path.join(work, "status"), os.path.join(work, "checkpoint")
    ev = SD.stream_frames(_source(spark, tables_dir))
    writer = ev.writeStream.outputMode("append").foreachBatch(lambda df, bid: upsert_status_batch(df, bid, table_root, checkpoint))
    _run(writer, checkpoint)
    return spark.read.parquet(os.path.join(W.current_version(spark, table_root), "rows"))
