"""Motion queries over the frame topic.

Every query here starts from :func:`detections`, one row per valid frame
event with the kept boxes of its comparison with the camera's previous frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewatch.operators import detect as D
from framewatch.plans import tables
from framewatch.plans.topic import VALID_EVENTS_SQL
from framewatch.session import checkpoint_root
from framewatch.sources.messages import MESSAGE_IDS, MESSAGE_ORDER, frame_events, valid_only


def message_frames(messages: DataFrame, strict: bool = False, counted: str | None = None) -> DataFrame:
    """Valid frame events with decoded pixels (copies of an offset may repeat).

    With ``strict`` an invalid message fails the job instead of being skipped.
    ``counted`` is as in :func:`frame_events`.
    """
    return valid_only(frame_events(messages, strict, counted)).select(
        "camera_id", "ts_ms", *MESSAGE_IDS, "rows", "cols", "type", "pixels"
    )


def detections_of(
    messages: DataFrame,
    threshold: int = D.THRESHOLD,
    min_area: float = D.MIN_AREA,
    bucket_ms: int = D.BUCKET_MS,
    outputs=("boxes",),
    strict: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """One row per valid frame event with its kept boxes.

    Columns: ``camera_id, ts_ms, topic, partition, seq, rows, cols``, the
    comparable predecessor ``prev_ts_ms, prev_topic, prev_partition,
    prev_seq`` (null for a first frame or after a size change), ``is_last``,
    ``boxes`` and ``n_boxes``. ``wanted`` limits the result, and the comparison
    of images, to the frames that meet it; predecessors come from all input.
    """
    frames = message_frames(messages, strict)
    det = D.detect_motion(frames, MESSAGE_ORDER, MESSAGE_IDS, threshold, min_area, bucket_ms, outputs, wanted)
    if "boxes" in outputs:
        det = det.withColumn("n_boxes", F.size("boxes"))
    return det


def detections(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return detections_of(tables.messages(spark, tables_dir), **kw)


def motion_only(det: DataFrame) -> DataFrame:
    """Motion frames: a comparable predecessor and at least one kept box."""
    return det.where(F.col("n_boxes") > 0)


def boxes_of(det: DataFrame) -> DataFrame:
    """One row per kept box with its frame's keys."""
    return det.select(
        "camera_id", "ts_ms", "seq", "partition", F.explode("boxes").alias("b")
    ).select("camera_id", "ts_ms", "seq", "partition", "b.x", "b.y", "b.width", "b.height", "b.area")


# ------------------------------------------------------------------ queries


def motion_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's motion frames and the boxes where the picture changed."""
    return boxes_of(detections(spark, tables_dir))


def detect_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole detector over the topic: one detection row per valid frame."""
    det = detections(spark, tables_dir)
    return det.select(
        "camera_id", "ts_ms", "seq", "partition", "prev_seq", "prev_partition", "boxes", "is_last"
    )


def motion_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with a comparable predecessor and at least one kept box."""
    return motion_only(detections(spark, tables_dir)).select(
        "camera_id", "ts_ms", "seq", "partition", F.col("n_boxes").cast("int").alias("n_boxes")
    )


def motion_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames, motion frames and boxes per camera and UTC hour of event time."""
    det = detections(spark, tables_dir)
    hour = (F.floor(F.col("ts_ms") / 3_600_000) * 3_600_000).cast("bigint")
    return det.groupBy("camera_id", hour.alias("hour_start_ms")).agg(
        F.count("*").alias("n_frames"),
        F.count(F.when(F.col("n_boxes") > 0, 1)).alias("n_motion"),
        F.sum("n_boxes").cast("bigint").alias("n_boxes"),
    )


def motion_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily frames, motion frames, boxes and box area per camera."""
    det = detections(spark, tables_dir)
    areas = F.transform("boxes", lambda b: b["area"])
    per_frame = det.select(
        "camera_id",
        F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int")).alias("day"),
        "n_boxes",
        F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a).alias("area_sum"),
        F.array_max(areas).alias("area_max"),
    )
    return per_frame.groupBy("camera_id", "day").agg(
        F.count("*").alias("n_frames"),
        F.count(F.when(F.col("n_boxes") > 0, 1)).alias("n_motion"),
        F.sum("n_boxes").cast("bigint").alias("n_boxes"),
        F.sum("area_sum").alias("total_area"),
        F.max("area_max").alias("max_area"),
    )


def busiest_cameras_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k cameras with the most motion frames.

    The top k is taken with an ordered limit, which keeps k rows per task
    before merging; the rank is numbered over those k rows only.
    """
    det = detections(spark, tables_dir)
    counts = det.groupBy("camera_id").agg(
        F.count(F.when(F.col("n_boxes") > 0, 1)).alias("n_motion"),
        F.count("*").alias("n_frames"),
    )
    order = [F.col("n_motion").desc(), F.col("camera_id").cast("binary")]
    top = counts.where(F.col("n_motion") > 0).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "camera_id", "n_motion", "n_frames"
    )


def largest_boxes_topk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each camera's k largest boxes by polygon area.

    The top k of each (camera, hour) is taken first, so the final ranking per
    camera sees at most k rows per hour even for a very busy camera.
    """
    boxes = boxes_of(detections(spark, tables_dir))
    order = [
        F.col("area").desc(),
        F.col("ts_ms"),
        F.col("seq"),
        F.col("partition"),
        F.col("x"),
        F.col("y"),
    ]
    hour = F.floor(F.col("ts_ms") / 3_600_000)
    pre = boxes.withColumn("_h", hour).withColumn(
        "_r", F.row_number().over(Window.partitionBy("camera_id", "_h").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("camera_id").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "camera_id", "rank", "ts_ms", "seq", "partition", "x", "y", "width", "height", "area"
    )


def box_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept box areas counted in power-of-two buckets."""
    boxes = boxes_of(detections(spark, tables_dir))
    return boxes.groupBy(F.floor(F.log2("area")).cast("int").alias("bucket")).agg(
        F.count("*").alias("n_boxes"), F.min("area").alias("min_area"), F.max("area").alias("max_area")
    )


def motion_heatmap(spark: SparkSession, tables_dir: str, cell: int = 8) -> DataFrame:
    """Boxes per camera and cell of ``cell`` x ``cell`` pixels they cover."""
    boxes = boxes_of(detections(spark, tables_dir))
    cells = boxes.select(
        "camera_id",
        F.explode(F.sequence(F.floor(F.col("x") / cell), F.floor((F.col("x") + F.col("width") - 1) / cell))).alias("cx"),
        F.floor(F.col("y") / cell).alias("cy0"),
        F.floor((F.col("y") + F.col("height") - 1) / cell).alias("cy1"),
    ).select("camera_id", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
    return cells.groupBy("camera_id", F.col("cx").cast("int").alias("cx"), F.col("cy").cast("int").alias("cy")).agg(
        F.count("*").alias("n_boxes")
    )


def approx_box_area_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of box area per camera."""
    boxes = boxes_of(detections(spark, tables_dir))
    q = F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy)
    return boxes.groupBy("camera_id").agg(F.count("*").alias("n_boxes"), q.alias("q")).select(
        "camera_id", "n_boxes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def concurrent_motion_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras and motion frames per UTC minute, with the busiest camera."""
    mot = motion_only(detections(spark, tables_dir))
    minute = (F.floor(F.col("ts_ms") / 60_000) * 60_000).cast("bigint").alias("minute_start_ms")
    per_cam = mot.groupBy(minute, "camera_id").agg(F.count("*").alias("n"))
    return per_cam.groupBy("minute_start_ms").agg(
        F.count("*").alias("n_cameras"),
        F.sum("n").cast("bigint").alias("n_motion"),
        # Most motion frames first; ties go to the least camera id.
        F.min_by("camera_id", F.struct(-F.col("n"), F.col("camera_id"))).alias("top_camera"),
    )


def motion_in_time_range(
    spark: SparkSession,
    tables_dir: str,
    cameras: list[str] | None = None,
    from_ms: int = 1772496000000,
    to_ms: int = 1772582400000,
) -> DataFrame:
    """Motion frames of chosen cameras in [from_ms, to_ms).

    Predecessors are looked up over all input; only frames in the range are
    compared with theirs (the default range is 2026-03-03 00:00 to 2026-03-04
    00:00 UTC).
    """
    wanted = (F.col("ts_ms") >= from_ms) & (F.col("ts_ms") < to_ms)
    if cameras is not None:
        wanted = wanted & F.col("camera_id").isin(list(cameras))
    return motion_only(detections(spark, tables_dir, wanted=wanted)).select("camera_id", "ts_ms", "seq", "partition", F.col("n_boxes").cast("int").alias("n_boxes"))


#: Change thresholds and area limits that a sweep tries, every one with every other.
SWEEP_THRESHOLDS = (10, 20, 30, 40)
SWEEP_AREAS = (100, 300, 1000)


def motion_setting_sweep(
    spark: SparkSession, tables_dir: str, thresholds: tuple[int, ...] = SWEEP_THRESHOLDS, min_areas: tuple[int, ...] = SWEEP_AREAS
) -> DataFrame:
    """Motion that each camera would report under other change thresholds and area limits.

    Each pair of images is read once for all settings, and a camera's counts
    are combined where its frames are.
    """
    settings = [(t, a) for t in thresholds for a in min_areas]
    blurred = D.unique_frames(D.blurred_frames(message_frames(tables.messages(spark, tables_dir))), MESSAGE_IDS)
    pairs = D.frame_pairs(blurred, MESSAGE_ORDER, MESSAGE_IDS)
    found = pairs.select("camera_id", "prev_seq", D.boxes_per_setting(settings)("image", "prev_image", "rows", "cols").alias("found"))
    counts = []
    for i, (threshold, min_area) in enumerate(settings):
        n = F.get("found", F.lit(i))
        counts.append(
            F.struct(
                F.lit(threshold).alias("threshold"), F.lit(min_area).alias("min_area"),
                F.count_if(n > 0).alias("n_motion"), F.coalesce(F.sum(n), F.lit(0)).alias("n_boxes"),
            )
        )
    per_camera = found.groupBy("camera_id").agg(F.count("prev_seq").alias("n_compared"), F.array(*counts).alias("counts"))
    return per_camera.select("camera_id", "n_compared", F.inline("counts")).select(
        "camera_id", "threshold", "min_area", "n_compared", "n_motion", "n_boxes"
    )


def sample_motion_frames(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded sample of motion frames, each kept with probability ``fraction``.

    The draw is a hash of the seed and the frame id, so it does not depend on
    partitioning or row order and a rerun gives the same rows.
    """
    mot = motion_only(detections(spark, tables_dir))
    u = (F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "seq"), F.lit(1 << 53)) / float(1 << 53))
    return mot.where(u < fraction).select(
        "camera_id", "ts_ms", "seq", "partition", F.col("n_boxes").cast("int").alias("n_boxes")
    )


def _camera_state_sql() -> str:
    from framewatch.plans import archive as AR

    gray_rest = AR.ARCHIVE_GRAY_PIXELS_SQL[AR.ARCHIVE_GRAY_PIXELS_SQL.index("px AS ("):].rstrip()
    blur_ctes = AR.BLUR_FRAMES_SQL[len(AR.ARCHIVE_GRAY_PIXELS_SQL) : AR.BLUR_FRAMES_SQL.rindex("SELECT camera_id")]
    return (
        VALID_EVENTS_SQL
        + """
, a AS (
  SELECT camera_id, seq, ts_ms, "rows", "cols", "type" // 8 + 1 AS ch, hex(pixels) AS hx FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms DESC, seq DESC, "partition" DESC, topic DESC) AS rn
    FROM valid
  ) WHERE rn = 1
), """
        + gray_rest
        + blur_ctes
        + """
SELECT b.camera_id, a.ts_ms, b.seq, b."rows", b."cols", CAST(sum((b.p + 1) * b.blurred) AS BIGINT) AS blurred_checksum
FROM b JOIN a ON a.camera_id = b.camera_id
GROUP BY b.camera_id, a.ts_ms, b.seq, b."rows", b."cols"
"""
    )


# DuckDB statement of camera_state: each camera's last valid frame, its gray
# image and blur recomputed pixel by pixel as in the archive statements.
CAMERA_STATE_SQL = _camera_state_sql()


def camera_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state the detector keeps per camera after all input.

    ``max_by`` picks each camera's last frame with a map-side combine, so
    a busy camera adds one image per task to the shuffle.
    """
    from framewatch.operators.frames import image_checksum

    frames = D.unique_frames(D.blurred_frames(message_frames(tables.messages(spark, tables_dir))), MESSAGE_IDS)
    last = frames.groupBy("camera_id").agg(
        F.max_by(F.struct("ts_ms", "seq", "rows", "cols", "blurred"), F.struct(*MESSAGE_ORDER)).alias("s")
    )
    return last.select(
        "camera_id", "s.ts_ms", "s.seq", "s.rows", "s.cols", image_checksum("s.blurred").alias("blurred_checksum")
    )


def stored_motion(det: DataFrame) -> DataFrame:
    """The motion frames of ``det``, written to the shared folder once for all their readers."""
    checkpoint_root(det.sparkSession)
    return motion_only(det).select("camera_id", "ts_ms", *MESSAGE_IDS, "rows", "cols", "n_boxes", "boxes").checkpoint()


def named_snapshots(det: DataFrame) -> DataFrame:
    """Motion frames with their snapshot file name and whether they win it.

    Several motion frames can share a name (same camera, same millisecond);
    the one with the highest (seq, partition) is written. The winner is found
    with an aggregate per name, which combines map-side.
    """
    from framewatch.functions import columns as C

    mot = motion_only(det).withColumn("file_name", C.snapshot_name(F.col("camera_id"), F.col("ts_ms")))
    win = mot.groupBy("file_name").agg(
        F.max(F.struct("seq", "partition", "topic")).alias("_w"), F.count("*").alias("n_frames")
    )
    j = mot.join(win, "file_name")
    is_written = (F.col("_w.seq") == F.col("seq")) & (F.col("_w.partition") == F.col("partition")) & (
        F.col("_w.topic") == F.col("topic")
    )
    return j.withColumn("is_written", is_written).drop("_w")


def snapshot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot file name of every motion frame, flagging the frame that is written."""
    s = named_snapshots(stored_motion(detections(spark, tables_dir)))
    return s.select("camera_id", "ts_ms", "seq", "partition", "file_name", "is_written")


def snapshot_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot names that more than one motion frame would write, and the kept frame."""
    s = named_snapshots(stored_motion(detections(spark, tables_dir)))
    return s.where((F.col("n_frames") > 1) & F.col("is_written")).select(
        "file_name", "n_frames", F.col("partition").alias("kept_partition"), F.col("seq").alias("kept_seq")
    )


def motion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive motion frames per camera.

    Every frame carries, by a forward fill over the camera's order, the key
    of the last frame without motion at or before it; the motion frames that
    share that anchor form one episode. A camera's first frame never has
    motion, so every episode has an anchor. The detections are read once.
    """
    from framewatch.operators import scan as S

    checkpoint_root(spark)
    det = detections(spark, tables_dir)
    calm = F.when(F.col("n_boxes") == 0, F.struct("ts_ms", "seq", "partition", "topic"))
    # The forward fill reads its input in two branches; a reliable checkpoint
    # of these small per-frame rows (in the shared checkpoint folder) makes
    # the detector run once and cuts the lineage.
    flags = det.select("camera_id", "ts_ms", *MESSAGE_IDS, "n_boxes").checkpoint()
    filled = S.forward_fill(flags, "camera_id", list(MESSAGE_ORDER), calm, "anchor")
    episodes = filled.where(F.col("n_boxes") > 0).groupBy("camera_id", "anchor").agg(
        F.min(F.struct("ts_ms", "seq", "partition")).alias("start"),
        F.max("ts_ms").alias("end_ts_ms"),
        F.count("*").alias("n_frames"),
        F.max("n_boxes").cast("int").alias("max_boxes"),
    )
    return episodes.select(
        "camera_id",
        F.col("start.partition").alias("start_partition"),
        F.col("start.seq").alias("start_seq"),
        F.col("start.ts_ms").alias("start_ts_ms"),
        "end_ts_ms",
        "n_frames",
        "max_boxes",
    )


def late_drop_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector that skips frames not newer than the camera's stored frame.

    Messages are taken in arrival order (broker time, partition, offset) as
    if each were its own micro-batch. The stored frame when a message
    arrives is the greatest (ts, seq, partition) among the camera's earlier
    arrivals (a skipped frame never exceeds it), found with a prefix maximum
    over arrival order. Kept frames are compared with the stored frame.
    """
    from framewatch.functions import columns as C
    from framewatch.operators import scan as S
    from framewatch.sources.messages import valid_events

    msgs = tables.messages(spark, tables_dir)
    blurred = D.unique_frames(D.blurred_frames(message_frames(msgs)), MESSAGE_IDS)
    arrival = valid_events(msgs, "camera_id", "msg_ts").select(
        *MESSAGE_IDS, C.epoch_ms(F.col("msg_ts")).alias("arrival_ms")
    )
    keys = blurred.select("camera_id", "ts_ms", *MESSAGE_IDS, "rows", "cols").join(arrival, list(MESSAGE_IDS))
    rec = F.struct("ts_ms", "seq", "partition", "topic", "rows", "cols")
    scanned = S.prefix_max(
        keys, "camera_id", ["arrival_ms", "partition", "seq", "topic"], rec, "stored", time_col="arrival_ms"
    )
    me = F.struct("ts_ms", "seq", "partition", "topic")
    stored_key = F.struct("stored.ts_ms", "stored.seq", "stored.partition", "stored.topic")
    dropped = F.coalesce(me <= stored_key, F.lit(False))
    comparable = ~dropped & (F.col("stored.rows") == F.col("rows")) & (F.col("stored.cols") == F.col("cols"))
    keyed = scanned.select(
        "camera_id", "ts_ms", *MESSAGE_IDS, "rows", "cols", dropped.alias("dropped"),
        *[F.when(comparable, F.col(f"stored.{c}")).alias(f"prev_{c}") for c in MESSAGE_IDS],
    )
    det = D.compare_pairs(D.attach_images(keyed, blurred, MESSAGE_IDS))
    return det.select(
        "camera_id", "ts_ms", "seq", "partition", "dropped", "prev_seq", F.size("boxes").cast("int").alias("n_boxes")
    )


# Cell size, in pixels, of the grid used to find overlapping boxes.
TRACK_CELL = 64


def box_tracks(spark: SparkSession, tables_dir: str, cell: int = TRACK_CELL) -> DataFrame:
    """Tracks of moving objects: overlapping boxes of consecutive frames, linked.

    A box is linked with every box of its frame's predecessor that shares a
    pixel with it. Candidate pairs meet by a join on the predecessor's id
    and a coarse grid cell both boxes cover, so only nearby boxes are
    compared. Tracks are the connected components of the links; a track is
    named by its first box in (ts, seq, partition, x, y) order.
    """
    from framewatch.operators.components import connected_components

    checkpoint_root(spark)
    det = detections(spark, tables_dir)
    node = F.struct("ts_ms", "seq", "partition", "x", "y", "width", "height", "topic")
    # The boxes feed three branches (links from, links to, labels); a
    # reliable checkpoint of these small rows makes the detector run once.
    boxes = det.select(
        "camera_id", "ts_ms", *MESSAGE_IDS, "prev_topic", "prev_partition", "prev_seq", F.explode("boxes").alias("b")
    ).select("*", "b.x", "b.y", "b.width", "b.height").drop("b").withColumn("id", node).checkpoint()

    def cells(df):
        cx = F.sequence(F.floor(F.col("x") / cell), F.floor((F.col("x") + F.col("width") - 1) / cell))
        cy = F.sequence(F.floor(F.col("y") / cell), F.floor((F.col("y") + F.col("height") - 1) / cell))
        return df.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy))

    cur = cells(boxes.where(F.col("prev_seq").isNotNull())).select(
        "prev_topic", "prev_partition", "prev_seq", "cx", "cy",
        F.col("id").alias("src"), F.col("x").alias("x1"), F.col("y").alias("y1"),
        F.col("width").alias("w1"), F.col("height").alias("h1"),
    )
    prev = cells(boxes).select(
        F.col("topic").alias("prev_topic"), F.col("partition").alias("prev_partition"), F.col("seq").alias("prev_seq"),
        "cx", "cy", F.col("id").alias("dst"), "x", "y", "width", "height",
    )
    pairs = cur.join(prev, ["prev_topic", "prev_partition", "prev_seq", "cx", "cy"])
    overlap = (
        (F.col("x1") < F.col("x") + F.col("width"))
        & (F.col("x") < F.col("x1") + F.col("w1"))
        & (F.col("y1") < F.col("y") + F.col("height"))
        & (F.col("y") < F.col("y1") + F.col("h1"))
    )
    edges = pairs.where(overlap).select("src", "dst").distinct()
    labels = connected_components(boxes.select("id"), edges)
    tracked = boxes.join(labels, "id")
    return tracked.groupBy("camera_id", "component").agg(
        F.max("ts_ms").alias("last_ts_ms"),
        F.count("*").alias("n_boxes"),
        F.count_distinct("topic", "partition", "seq").alias("n_frames"),
    ).select(
        "camera_id",
        F.col("component.partition").alias("first_partition"),
        F.col("component.seq").alias("first_seq"),
        F.col("component.x").alias("first_x"),
        F.col("component.y").alias("first_y"),
        F.col("component.ts_ms").alias("first_ts_ms"),
        "last_ts_ms",
        "n_boxes",
        "n_frames",
    )


# DuckDB statement of predecessor_drift over the view ``frame_messages``.
PREDECESSOR_DRIFT_SQL = VALID_EVENTS_SQL + r"""
, w AS (
  SELECT camera_id, ts_ms, seq, "partition",
         lag(seq) OVER (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic) AS batch_prev_seq,
         lag("partition") OVER (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic) AS batch_prev_partition,
         lag(seq) OVER (PARTITION BY camera_id ORDER BY msg_ts, "partition", seq, topic) AS stream_prev_seq,
         lag("partition") OVER (PARTITION BY camera_id ORDER BY msg_ts, "partition", seq, topic) AS stream_prev_partition
  FROM valid
)
SELECT * FROM w
WHERE batch_prev_seq IS DISTINCT FROM stream_prev_seq OR batch_prev_partition IS DISTINCT FROM stream_prev_partition
"""


def predecessor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose stream predecessor differs from their batch predecessor.

    A stream compares each frame with the camera's last processed frame,
    which follows arrival order (broker time, partition, offset); a batch run
    compares it with the previous frame in event-time order. Late arrivals
    make the two differ, and this lists where, so the effect of late data on
    streamed detections can be sized. Both predecessors are found with the
    bucketed two-level window, one bucketed on event time and one on arrival.
    """
    from framewatch.functions import columns as C
    from framewatch.sources.messages import valid_events

    v = valid_events(tables.messages(spark, tables_dir), "camera_id", "ts_ms", "rows", "cols", "msg_ts").withColumn(
        "arrival_ms", C.epoch_ms(F.col("msg_ts"))
    )
    by_time = D.with_predecessor(v.drop("msg_ts"), MESSAGE_ORDER, MESSAGE_IDS).select(
        *MESSAGE_IDS, "camera_id", "ts_ms", F.col("prev_seq").alias("batch_prev_seq"),
        F.col("prev_partition").alias("batch_prev_partition"),
    )
    arrival = v.drop("msg_ts").withColumnRenamed("ts_ms", "event_ms").withColumnRenamed("arrival_ms", "ts_ms")
    by_arrival = D.with_predecessor(arrival, ("ts_ms", "partition", "seq", "topic"), MESSAGE_IDS).select(
        *MESSAGE_IDS, F.col("prev_seq").alias("stream_prev_seq"), F.col("prev_partition").alias("stream_prev_partition")
    )
    j = by_time.join(by_arrival, list(MESSAGE_IDS))
    differs = ~F.col("batch_prev_seq").eqNullSafe(F.col("stream_prev_seq")) | ~F.col("batch_prev_partition").eqNullSafe(
        F.col("stream_prev_partition")
    )
    return j.where(differs).select(
        "camera_id", "ts_ms", "seq", "partition", "batch_prev_seq", "batch_prev_partition",
        "stream_prev_seq", "stream_prev_partition",
    )
