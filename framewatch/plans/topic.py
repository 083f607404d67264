"""Queries about the frame topic itself: parsing, validity, keys, offsets and timing.

None of these touch pixels beyond their byte length, so they run entirely in
the JVM. Repeated (topic, partition, offset) copies count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.functions import columns as C
from framewatch.operators import detect as D
from framewatch.operators import scan as S
from framewatch.plans import tables
from framewatch.schemas import EVENT_FIELDS
from framewatch.sources.messages import MESSAGE_IDS, MESSAGE_ORDER, frame_events, valid_events

# Offsets per bucket when scanning one topic partition in offset order.
OFFSET_BUCKET = 1 << 20

# DuckDB statements of three queries below, over the table registered as
# the view ``frame_messages``; the tests compare the Spark queries with them.
REPEATED_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS times
FROM frame_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM frame_messages),
n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM o
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

PARTITION_LOAD_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "key",
         coalesce(octet_length(value), 0) AS vbytes, value IS NULL AS vnull
  FROM frame_messages
),
k AS (SELECT topic, "partition", "key", count(*) AS n FROM m WHERE "key" IS NOT NULL GROUP BY ALL),
kk AS (SELECT topic, "partition", count(*) AS n_keys, max(n) AS top_n FROM k GROUP BY ALL),
t AS (
  SELECT topic, "partition", count(*) AS n_messages, sum(vbytes) AS value_bytes,
         count(*) FILTER (WHERE vnull) AS n_null_values,
         min("offset") AS min_offset, max("offset") AS max_offset
  FROM m GROUP BY ALL
)
SELECT t.topic, t."partition", t.n_messages, CAST(t.value_bytes AS BIGINT) AS value_bytes,
       t.n_null_values, coalesce(kk.n_keys, 0) AS n_keys, t.min_offset, t.max_offset,
       coalesce(kk.top_n, 0) / t.n_messages AS top_key_share
FROM t LEFT JOIN kk USING (topic, "partition")
"""


# DuckDB statement of the valid frame events, one row per (topic, partition,
# offset): the six case-sensitive fields with usable types, a date-time
# timestamp read as UTC, positive shape, a known type and base64 data (line
# breaks removed, padding optional) of exactly rows * cols * channels bytes.
# The queries below start from it.
VALID_EVENTS_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp" AS msg_ts FROM frame_messages
), p AS (
  SELECT *, TRY(decode(value)) AS v FROM m
), f AS (
  SELECT *,
    CASE WHEN json_type(v, '$.cameraId') = 'VARCHAR' THEN json_extract_string(v, '$.cameraId') END AS camera_id,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS ts_text,
    CASE WHEN json_type(v, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.rows') AS INTEGER) END AS "rows",
    CASE WHEN json_type(v, '$.cols') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.cols') AS INTEGER) END AS "cols",
    CASE WHEN json_type(v, '$.type') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.type') AS INTEGER) END AS "type",
    CASE WHEN json_type(v, '$.data') = 'VARCHAR'
         THEN replace(replace(json_extract_string(v, '$.data'), chr(13), ''), chr(10), '') END AS data
  FROM p WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN epoch_us(TRY_CAST(replace(rtrim(ts_text, 'Z'), 'T', ' ') AS TIMESTAMP)) // 1000 END AS ts_ms,
    TRY(from_base64(data || repeat('=', (4 - length(data) % 4) % 4))) AS pixels
  FROM f
), valid AS (
  SELECT topic, "partition", "offset" AS seq, "key", value, msg_ts, camera_id, ts_ms, "rows", "cols", "type", pixels
  FROM t
  WHERE camera_id <> '' AND ts_ms IS NOT NULL AND "rows" > 0 AND "cols" > 0 AND "type" IN (0, 16, 24)
    AND octet_length(pixels) = CAST("rows" AS BIGINT) * "cols" * ("type" // 8 + 1)
)
"""

FRAME_COUNTS_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, count(*) AS n_frames, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM valid GROUP BY camera_id
"""

OBSERVED_FRAME_RATE_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, count(*) AS n_frames, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       CASE WHEN count(*) > 1 AND max(ts_ms) <> min(ts_ms)
            THEN (count(*) - 1) * 1000.0 / (max(ts_ms) - min(ts_ms)) END AS fps
FROM valid GROUP BY camera_id
"""

INGEST_LATENCY_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, count(*) AS n_frames, min(lat) AS min_latency_ms, max(lat) AS max_latency_ms,
       avg(lat) AS avg_latency_ms
FROM (SELECT camera_id, epoch_us(msg_ts) // 1000 - ts_ms AS lat FROM valid) GROUP BY camera_id
"""

GROUP_BY_CAMERA_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, count(*) AS n_frames, count(DISTINCT decode("key")) AS n_keys,
       count(*) FILTER (WHERE "key" IS NULL) AS n_null_keys, count(DISTINCT "partition") AS n_partitions
FROM valid GROUP BY camera_id
"""

ORDER_FRAMES_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, seq, "partition",
       row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic) AS frame_no
FROM valid
"""

PAIR_FRAMES_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, seq, "partition", prev_ts_ms, prev_seq, prev_partition,
       CASE WHEN prev_seq IS NOT NULL THEN prev_rows = "rows" AND prev_cols = "cols" END AS same_size
FROM (
  SELECT *,
    lag(ts_ms) OVER w AS prev_ts_ms, lag(seq) OVER w AS prev_seq, lag("partition") OVER w AS prev_partition,
    lag("rows") OVER w AS prev_rows, lag("cols") OVER w AS prev_cols
  FROM valid WINDOW w AS (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic)
)
"""

FRAME_SIZE_CHANGES_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, seq, "partition", prev_rows, prev_cols, "rows", "cols"
FROM (
  SELECT *, lag(seq) OVER w AS prev_seq, lag("rows") OVER w AS prev_rows, lag("cols") OVER w AS prev_cols
  FROM valid WINDOW w AS (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic)
)
WHERE prev_seq IS NOT NULL AND (prev_rows <> "rows" OR prev_cols <> "cols")
"""

FRAME_GAPS_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, prev_ts_ms, ts_ms, seq, "partition", ts_ms - prev_ts_ms AS gap
FROM (
  SELECT *, lag(ts_ms) OVER (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic) AS prev_ts_ms
  FROM valid
)
WHERE ts_ms - prev_ts_ms > 60000
"""

DECODE_FRAMES_SQL = VALID_EVENTS_SQL + """
SELECT "partition", seq, camera_id, ts_ms, "rows", "cols", "type", pixels FROM valid
"""

# The republished topic: payload camera id as key, original value bytes,
# numbered per camera in (ts, seq, partition) order.
WRITE_FRAME_EVENTS_SQL = VALID_EVENTS_SQL + """
SELECT encode(camera_id) AS "key", value, "partition" AS src_partition, seq AS src_offset,
       row_number() OVER (PARTITION BY camera_id ORDER BY ts_ms, seq, "partition", topic) AS order_in_camera
FROM valid
"""

# Every distinct message parsed with the fixed schema; fields that are absent
# or of the wrong JSON type are null, and so are all fields of a value that
# is not a JSON object.
PARSE_FRAME_EVENTS_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM frame_messages),
p AS (SELECT *, TRY(decode(value)) AS v FROM m),
o AS (SELECT *, CASE WHEN coalesce(json_valid(v), false) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS vo FROM p),
f AS (
  SELECT "partition", "offset" AS seq,
    CASE WHEN json_type(vo, '$.cameraId') = 'VARCHAR' THEN json_extract_string(vo, '$.cameraId') END AS camera_id,
    CASE WHEN json_type(vo, '$.timestamp') = 'VARCHAR' THEN json_extract_string(vo, '$.timestamp') END AS ts_text,
    CASE WHEN json_type(vo, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.rows') AS INTEGER) END AS "rows",
    CASE WHEN json_type(vo, '$.cols') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.cols') AS INTEGER) END AS "cols",
    CASE WHEN json_type(vo, '$.type') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.type') AS INTEGER) END AS "type",
    CASE WHEN json_type(vo, '$.data') = 'VARCHAR' THEN json_extract_string(vo, '$.data') END AS data
  FROM o
)
SELECT "partition", seq, camera_id,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
            THEN epoch_us(TRY_CAST(replace(rtrim(ts_text, 'Z'), 'T', ' ') AS TIMESTAMP)) // 1000 END AS ts_ms,
       "rows", "cols", "type", data
FROM f
"""

# Shape and byte lengths of every JSON-object message with the shape fields.
FRAME_GEOMETRY_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM frame_messages),
p AS (SELECT *, TRY(decode(value)) AS v FROM m),
o AS (SELECT *, CASE WHEN coalesce(json_valid(v), false) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS vo FROM p),
f AS (
  SELECT "partition", "offset" AS seq,
    CASE WHEN json_type(vo, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.rows') AS INTEGER) END AS "rows",
    CASE WHEN json_type(vo, '$.cols') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.cols') AS INTEGER) END AS "cols",
    CASE WHEN json_type(vo, '$.type') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.type') AS INTEGER) END AS "type",
    CASE WHEN json_type(vo, '$.data') = 'VARCHAR'
         THEN replace(replace(json_extract_string(vo, '$.data'), chr(13), ''), chr(10), '') END AS data
  FROM o WHERE vo IS NOT NULL
), g AS (
  SELECT *, CASE WHEN "type" IN (0, 16, 24) THEN CAST("type" // 8 + 1 AS INTEGER) END AS channels,
         CAST(octet_length(TRY(from_base64(data || repeat('=', (4 - length(data) % 4) % 4)))) AS BIGINT) AS actual_bytes
  FROM f WHERE "rows" IS NOT NULL AND "cols" IS NOT NULL AND "type" IS NOT NULL AND data IS NOT NULL
)
SELECT "partition", seq, "rows", "cols", "type", channels,
       CAST("rows" AS BIGINT) * "cols" * channels AS expected_bytes, actual_bytes,
       coalesce(CAST("rows" AS BIGINT) * "cols" * channels = actual_bytes, false) AS matches
FROM g
"""

HEAVY_HITTER_CAMERAS_SQL = VALID_EVENTS_SQL + """
, c AS (SELECT camera_id, count(*) AS approx_frames FROM valid GROUP BY camera_id),
n AS (SELECT sum(approx_frames) AS n FROM c)
SELECT camera_id, approx_frames, approx_frames / n AS share FROM c, n WHERE approx_frames >= 0.01 * n
"""

LATE_FRAMES_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, seq, "partition", newest.ts_ms AS newest_ts_ms, newest.ts_ms - ts_ms AS lateness_ms
FROM (
  SELECT *, max({'ts_ms': ts_ms, 'seq': seq, 'partition': "partition"}) OVER (
      PARTITION BY camera_id ORDER BY msg_ts, "partition", seq, topic
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM valid
)
WHERE newest > {'ts_ms': ts_ms, 'seq': seq, 'partition': "partition"}
"""

DEDUPE_REDELIVERED_EVENTS_SQL = VALID_EVENTS_SQL + """
SELECT camera_id, ts_ms, first.seq AS seq, first."partition" AS "partition", copies
FROM (
  SELECT camera_id, ts_ms, min({'partition': "partition", 'seq': seq}) AS first, count(*) AS copies
  FROM valid GROUP BY camera_id, ts_ms, "rows", "cols", "type", pixels
)
"""

# Every message that is not a valid event, with the first check it fails.
QUARANTINE_BAD_EVENTS_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "key", value FROM frame_messages),
p AS (SELECT *, TRY(decode(value)) AS v FROM m),
o AS (SELECT *, is_obj, CASE WHEN is_obj THEN v END AS vo
      FROM (SELECT *, coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS is_obj FROM p)),
f AS (
  SELECT *,
    CASE WHEN json_type(vo, '$.cameraId') = 'VARCHAR' THEN json_extract_string(vo, '$.cameraId') END AS camera_id,
    CASE WHEN json_type(vo, '$.timestamp') = 'VARCHAR' THEN json_extract_string(vo, '$.timestamp') END AS ts_text,
    CASE WHEN json_type(vo, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.rows') AS INTEGER) END AS "rows",
    CASE WHEN json_type(vo, '$.cols') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.cols') AS INTEGER) END AS "cols",
    CASE WHEN json_type(vo, '$.type') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(vo, '$.type') AS INTEGER) END AS "type",
    CASE WHEN json_type(vo, '$.data') = 'VARCHAR'
         THEN replace(replace(json_extract_string(vo, '$.data'), chr(13), ''), chr(10), '') END AS data
  FROM o
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN epoch_us(TRY_CAST(replace(rtrim(ts_text, 'Z'), 'T', ' ') AS TIMESTAMP)) // 1000 END AS ts_ms,
    TRY(from_base64(data || repeat('=', (4 - length(data) % 4) % 4))) AS pixels
  FROM f
), r AS (
  SELECT "partition", "offset", TRY(decode("key")) AS "key",
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
      WHEN NOT is_obj THEN 'not_json'
      WHEN camera_id IS NULL OR camera_id = '' OR ts_text IS NULL OR "rows" IS NULL OR "cols" IS NULL
           OR "type" IS NULL OR data IS NULL THEN 'missing_field'
      WHEN ts_ms IS NULL THEN 'bad_timestamp'
      WHEN "rows" <= 0 OR "cols" <= 0 THEN 'bad_shape'
      WHEN "type" NOT IN (0, 16, 24) THEN 'bad_type'
      WHEN pixels IS NULL THEN 'bad_base64'
      WHEN octet_length(pixels) <> CAST("rows" AS BIGINT) * "cols" * ("type" // 8 + 1) THEN 'length_mismatch'
    END AS reason
  FROM t
)
SELECT "partition", "offset", "key", reason FROM r WHERE reason IS NOT NULL
"""

KEY_MISMATCHES_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "key", value FROM frame_messages),
p AS (SELECT *, TRY(decode(value)) AS v FROM m),
c AS (
  SELECT "partition", "offset" AS seq, TRY(decode("key")) AS key_text,
         CASE WHEN json_type(v, '$.cameraId') = 'VARCHAR' THEN json_extract_string(v, '$.cameraId') END AS camera_id
  FROM p WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT "partition", seq, key_text AS "key", camera_id FROM c
WHERE camera_id <> '' AND (key_text IS NULL OR key_text <> camera_id)
"""

UNKNOWN_EVENT_FIELDS_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "key", value FROM frame_messages),
p AS (SELECT *, TRY(decode(value)) AS v FROM m),
k AS (
  SELECT DISTINCT topic, "partition", "offset", TRY(decode("key")) AS key_text, unnest(json_keys(v)) AS field
  FROM p WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT field, count(*) AS n_messages, count(DISTINCT key_text) AS n_cameras FROM k
WHERE field NOT IN ('cameraId', 'timestamp', 'rows', 'cols', 'type', 'data') GROUP BY field
"""

APPROX_DISTINCT_CAMERAS_HOURLY_SQL = VALID_EVENTS_SQL + """
SELECT (ts_ms // 3600000) * 3600000 AS hour_start_ms, count(DISTINCT camera_id) AS approx_cameras
FROM valid GROUP BY 1
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame_events(tables.messages(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return valid_events(tables.messages(spark, tables_dir), *cols)


def parse_frame_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed with the fixed six-field schema into typed columns."""
    ev = _events(spark, tables_dir)
    ok = F.col("json_keys").isNotNull()
    return ev.select(
        "topic",
        "partition",
        "seq",
        F.when(ok, F.col("camera_id")).alias("camera_id"),
        F.when(ok, F.col("ts_ms")).alias("ts_ms"),
        F.when(ok, F.col("rows")).alias("rows"),
        F.when(ok, F.col("cols")).alias("cols"),
        F.when(ok, F.col("type")).alias("type"),
        F.when(ok, F.col("data")).alias("data"),
    ).distinct().drop("topic")


def rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages with their original columns and the first failing check."""
    ev = _events(spark, tables_dir)
    return ev.where(F.col("reason").isNotNull()).select(
        "topic", "partition", F.col("seq").alias("offset"), "key", "value", "msg_ts", "reason"
    ).distinct()


def quarantine_bad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not valid frame events, with the first reason they fail."""
    return rejects(spark, tables_dir).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), "reason"
    )


def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with their base64 data decoded into pixel bytes."""
    return _valid(spark, tables_dir, "camera_id", "ts_ms", "rows", "cols", "type", "pixels").select(
        "partition", "seq", "camera_id", "ts_ms", "rows", "cols", "type", "pixels"
    )


def frame_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height, width, type, channels and expected and actual byte length per event."""
    ev = _events(spark, tables_dir).where(
        F.col("json_keys").isNotNull()
        & F.col("rows").isNotNull()
        & F.col("cols").isNotNull()
        & F.col("type").isNotNull()
        & F.col("data").isNotNull()
    )
    exp = C.expected_bytes(F.col("rows"), F.col("cols"), F.col("type"))
    act = F.octet_length("pixels").cast("bigint")
    return ev.select(
        "topic",
        "partition",
        "seq",
        "rows",
        "cols",
        "type",
        C.channels(F.col("type")).alias("channels"),
        exp.alias("expected_bytes"),
        act.alias("actual_bytes"),
        F.coalesce(exp == act, F.lit(False)).alias("matches"),
    ).distinct().drop("topic")


def group_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events grouped by the payload camera id, with how keys and partitions spread."""
    v = _valid(spark, tables_dir, "camera_id", "key_text")
    return v.groupBy("camera_id").agg(
        F.count("*").alias("n_frames"),
        F.count_distinct("key_text").alias("n_keys"),
        F.count(F.when(F.col("key_text").isNull(), 1)).alias("n_null_keys"),
        F.count_distinct("partition").alias("n_partitions"),
    )


def order_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's valid frames numbered from 1 in time order."""
    v = _valid(spark, tables_dir, "camera_id", "ts_ms")
    numbered = S.running_number(v, "camera_id", list(MESSAGE_ORDER), "frame_no")
    return numbered.select("camera_id", "ts_ms", "seq", "partition", "frame_no")


def _with_prev(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _valid(spark, tables_dir, "camera_id", "ts_ms", "rows", "cols")
    return D.with_predecessor(v, MESSAGE_ORDER, MESSAGE_IDS)


def pair_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid frame with the frame just before it in its camera's order."""
    p = _with_prev(spark, tables_dir)
    same = F.when(
        F.col("prev_seq").isNotNull(),
        (F.col("prev_rows") == F.col("rows")) & (F.col("prev_cols") == F.col("cols")),
    )
    return p.select(
        "camera_id", "ts_ms", "seq", "partition", "prev_ts_ms", "prev_seq", "prev_partition", same.alias("same_size")
    )


def frame_size_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose predecessor in the camera's order has another size."""
    p = _with_prev(spark, tables_dir)
    changed = (F.col("prev_rows") != F.col("rows")) | (F.col("prev_cols") != F.col("cols"))
    return p.where(F.col("prev_seq").isNotNull() & changed).select(
        "camera_id", "ts_ms", "seq", "partition", "prev_rows", "prev_cols", "rows", "cols"
    )


def frame_gaps(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Consecutive frames of a camera further apart than ``gap_ms``."""
    p = _with_prev(spark, tables_dir)
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return p.where(gap > gap_ms).select(
        "camera_id", "prev_ts_ms", "ts_ms", "seq", "partition", gap.alias("gap")
    )


def frame_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid frames per camera with their first and last event times."""
    v = _valid(spark, tables_dir, "camera_id", "ts_ms")
    return v.groupBy("camera_id").agg(
        F.count("*").alias("n_frames"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )


def observed_frame_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per second of each camera over its own time span."""
    c = frame_counts(spark, tables_dir)
    span = F.col("last_ts_ms") - F.col("first_ts_ms")
    fps = F.when((F.col("n_frames") > 1) & (span != 0), (F.col("n_frames") - 1) * 1000.0 / span)
    return c.withColumn("fps", fps.cast("double"))


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, time from the camera clock to the broker."""
    v = _valid(spark, tables_dir, "camera_id", "ts_ms", "msg_ts")
    lat = C.epoch_ms(F.col("msg_ts")) - F.col("ts_ms")
    return v.select("camera_id", lat.alias("lat")).groupBy("camera_id").agg(
        F.count("*").alias("n_frames"),
        F.min("lat").alias("min_latency_ms"),
        F.max("lat").alias("max_latency_ms"),
        F.avg("lat").alias("avg_latency_ms"),
    )


def dedupe_redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of producer-retry copies, for its first copy.

    Copies are grouped on a SHA-256 digest of the pixels, so only small
    columns are shuffled.
    """
    v = _valid(spark, tables_dir, "camera_id", "ts_ms", "rows", "cols", "type", "pixels")
    keyed = v.select(
        "camera_id", "ts_ms", "rows", "cols", "type", F.sha2("pixels", 256).alias("digest"), "partition", "seq"
    )
    return keyed.groupBy("camera_id", "ts_ms", "rows", "cols", "type", "digest").agg(
        F.min(F.struct("partition", "seq")).alias("first"), F.count("*").alias("copies")
    ).select("camera_id", "ts_ms", "first.seq", "first.partition", "copies")


def repeated_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, partition, offset) held by more than one row, as after a re-read."""
    m = tables.messages(spark, tables_dir)
    return (
        m.groupBy("topic", "partition", "offset")
        .agg(F.count("*").alias("times"))
        .where(F.col("times") > 1)
    )


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that arrived after a newer frame of the same camera."""
    v = _valid(spark, tables_dir, "camera_id", "ts_ms", "msg_ts").withColumn(
        "arrival_ms", C.epoch_ms(F.col("msg_ts"))
    )
    key = F.struct("ts_ms", "seq", "partition")
    scanned = S.prefix_max(
        v, "camera_id", ["arrival_ms", "partition", "seq", "topic"], key, "newest", time_col="arrival_ms"
    )
    late = scanned.where(F.col("newest") > F.struct("ts_ms", "seq", "partition"))
    return late.select(
        "camera_id",
        "ts_ms",
        "seq",
        "partition",
        F.col("newest.ts_ms").alias("newest_ts_ms"),
        (F.col("newest.ts_ms") - F.col("ts_ms")).alias("lateness_ms"),
    )


def key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key differs from the camera id in their payload."""
    ev = _events(spark, tables_dir).where(
        F.col("json_keys").isNotNull() & F.col("camera_id").isNotNull() & (F.col("camera_id") != "")
    )
    bad = ev.where(F.col("key_text").isNull() | (F.col("key_text") != F.col("camera_id")))
    # The parser turns a number or an object into text as well; such an id is not a camera's.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value_text"), "$.cameraId", "variant"))
    bad = bad.where(F.coalesce(kind, F.lit("STRING")) == "STRING")
    return bad.select("topic", "partition", "seq", F.col("key_text").alias("key"), "camera_id").distinct().drop("topic")


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of missing offsets inside each topic partition."""
    offs = tables.messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    nxt = S.next_value(offs, ["topic", "partition"], "offset", "_next", OFFSET_BUCKET)
    gaps = nxt.where(F.col("_next") - F.col("offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes, keys and offset range per topic partition."""
    m = tables.messages(spark, tables_dir).select(
        "topic",
        "partition",
        "offset",
        "key",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("vbytes"),
        F.col("value").isNull().alias("vnull"),
    ).distinct()
    per_key = m.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(F.count("*").alias("n"))
    keys = per_key.groupBy("topic", "partition").agg(
        F.count("*").alias("n_keys"), F.max("n").alias("top_key_n")
    )
    totals = m.groupBy("topic", "partition").agg(
        F.count("*").alias("n_messages"),
        F.sum("vbytes").alias("value_bytes"),
        F.count(F.when(F.col("vnull"), 1)).alias("n_null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    j = totals.join(keys, ["topic", "partition"], "left")
    return j.select(
        "topic",
        "partition",
        "n_messages",
        "value_bytes",
        "n_null_values",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        "min_offset",
        "max_offset",
        (F.coalesce("top_key_n", F.lit(0)) / F.col("n_messages")).cast("double").alias("top_key_share"),
    )


def unknown_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON fields that the event schema does not declare."""
    ev = _events(spark, tables_dir).where(F.col("json_keys").isNotNull())
    fields = ev.select(
        "topic", "partition", "seq", "key_text", F.explode("json_keys").alias("field")
    ).where(~F.col("field").isin(*EVENT_FIELDS)).distinct()
    return fields.groupBy("field").agg(
        F.count("*").alias("n_messages"), F.count_distinct("key_text").alias("n_cameras")
    )


def approx_distinct_cameras_hourly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cameras with valid frames per UTC hour (HyperLogLog++), exact below ten."""
    hour = (F.floor(F.col("ts_ms") / 3_600_000) * 3_600_000).cast("bigint")
    seen = _valid(spark, tables_dir, "camera_id", "ts_ms").select(hour.alias("hour_start_ms"), "camera_id").distinct()
    few = F.when(F.count("*") < 10, F.count("*")).otherwise(F.approx_count_distinct("camera_id", rsd))
    return seen.groupBy("hour_start_ms").agg(few.cast("bigint").alias("approx_cameras"))


def heavy_hitter_cameras(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Cameras sending at least ``share`` of all valid frame events.

    Counts are combined map-side per camera; the total is a one-row aggregate
    joined by broadcast, so no task sees more than one row per camera.
    """
    v = _valid(spark, tables_dir, "camera_id")
    per_cam = v.groupBy("camera_id").agg(F.count("*").alias("approx_frames"))
    total = per_cam.agg(F.sum("approx_frames").alias("n")).withColumn("_k", F.lit(1))
    j = per_cam.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.where(F.col("approx_frames") >= share * F.col("n")).select(
        "camera_id", "approx_frames", (F.col("approx_frames") / F.col("n")).alias("share")
    )
