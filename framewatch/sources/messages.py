"""Frame messages: reading the topic, parsing and validating frame events.

A message carries one JSON frame event in its value. Parsing and every
validity check are built-in Spark expressions, so they run inside whole-stage
code generation next to the scan; no Python is involved until pixels are
touched.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from framewatch.functions import columns as C
from framewatch.schemas import EVENT_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA

# Identity and order of a frame that came from the topic. A message is one
# (topic, partition, offset); a camera's frames are ordered by event time,
# then offset, then partition.
MESSAGE_IDS = ("topic", "partition", "seq")
MESSAGE_ORDER = ("ts_ms", "seq", "partition", "topic")

# Reasons a message is not a valid frame event, in the order they are checked.
REJECT_REASONS = (
    "null_value",
    "not_json",
    "missing_field",
    "bad_timestamp",
    "bad_shape",
    "bad_type",
    "bad_base64",
    "length_mismatch",
)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of archived topic messages (Parquet with the Kafka columns)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def in_passes(messages: DataFrame, passes: int) -> DataFrame:
    """The same stored messages, read in several passes that each decode their own share.

    A Parquet reader holds the dictionary of a row group and besides it a copy of every
    value that it has decoded. Where each message carries a large image, that is twice
    the size of the images. A pass only copies the values of its share.
    """
    share = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(passes))
    return reduce(DataFrame.unionAll, [messages.where(share == i) for i in range(passes)])


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file.

    The stream source lists a folder; a single file is named by a glob that
    matches only itself.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    max_per_trigger: int | None = 1000,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to frame messages as a stream.

    ``fmt="kafka"`` reads a live topic (pass ``kafka.bootstrap.servers`` and
    ``subscribe`` in ``options``); it starts from the earliest offsets and
    bounds each micro-batch with ``maxOffsetsPerTrigger``. Any file format
    with the message columns replays an archived topic, one bounded set of
    files per micro-batch.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if max_per_trigger:
            opts.setdefault("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**opts).load().select(*MESSAGE_SCHEMA.fieldNames())
    if max_per_trigger:
        opts.setdefault("maxFilesPerTrigger", str(max_per_trigger))
    return reader.schema(MESSAGE_SCHEMA).options(**opts).load(stream_path(path))


def deal_messages(messages: DataFrame, folder: str, rows: int) -> None:
    """Store messages as files of at most ``rows`` each, in the order of their offsets.

    :func:`read_message_stream` then takes the files one by one, so a table of any
    size is read in bounded micro-batches.
    """
    in_order = messages.repartitionByRange("offset", "topic", "partition").sortWithinPartitions("offset", "topic", "partition")
    in_order.write.option("maxRecordsPerFile", rows).parquet(folder)


def _reason(value_text: Column, keys: Column, e: Column, ts: Column, pixels: Column) -> Column:
    missing = F.lit(False)
    for f in EVENT_FIELDS:
        missing = missing | e[f].isNull()
    missing = missing | (e["cameraId"] == F.lit(""))
    exp = C.expected_bytes(e["rows"], e["cols"], e["type"])
    # A value with all six fields is a JSON object, so the second parse that
    # lists the keys only runs for the few values with a field missing.
    return (
        F.when(value_text.isNull() | (value_text == F.lit("")), F.lit("null_value"))
        .when(missing & keys.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when((e["rows"] <= 0) | (e["cols"] <= 0), F.lit("bad_shape"))
        .when(~e["type"].isin(0, 16, 24), F.lit("bad_type"))
        .when(pixels.isNull(), F.lit("bad_base64"))
        .when(~F.octet_length(pixels).cast("bigint").eqNullSafe(exp), F.lit("length_mismatch"))
    )


def frame_events(messages: DataFrame, strict: bool = False, counted: str | None = None) -> DataFrame:
    """Parse every message into typed event columns plus a reject reason.

    Output columns: the message columns with ``offset`` as ``seq`` and the
    key as text, then ``camera_id, ts_text, rows, cols, type, data, ts,
    ts_ms, pixels``, ``reason`` (null for a valid event) and ``is_valid``.
    With ``strict`` the first invalid message a task meets fails the job
    (``raise_error`` in the executor) instead of going to the rejects. ``ts`` is the
    event time cut to milliseconds. One output row per input row; repeated
    offsets are not removed here. ``counted`` names an observed metric that counts the
    parsed messages. No filter moves below it, so a filter on validity uses the parsed
    columns instead of parsing and decoding every message again for each check.
    """
    value_text = messages["value"].cast("string")
    # The parser stops at the end of the first object. As the only item of a
    # list, a value with anything after its object is not accepted. An explicit option
    # keeps the optimizer from splitting the parse into one from_json per field,
    # so each value is parsed once.
    listed = F.concat(F.lit("["), value_text, F.lit("]"))
    items = F.from_json(listed, ArrayType(EVENT_SCHEMA), {"mode": "PERMISSIVE"})
    df = messages.select(
        F.col("key").cast("string").alias("key_text"),
        "key",
        "value",
        "topic",
        "partition",
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("msg_ts"),
        value_text.alias("value_text"),
        F.when(F.json_array_length(listed) == 1, F.json_object_keys(value_text)).alias("json_keys"),
        items.alias("items"),
    )
    df = df.withColumn("e", F.when(F.size("items") == 1, F.col("items")[0])).drop("items")
    raw_ts = C.parse_event_ts(F.col("e.timestamp"))
    ts_ms = C.epoch_ms(raw_ts)
    # Line breaks are allowed in the data; the decoder would skip other white space too.
    # Plain searches take a tenth of the time of regular expressions over a whole image.
    spaced = reduce(Column.__or__, [F.col("e.data").contains(c) for c in " \t\v\f"])
    unbroken = reduce(lambda text, c: F.replace(text, F.lit(c), F.lit("")), "\r\n", F.col("e.data"))
    pixels = F.when(~spaced, F.try_to_binary(unbroken, F.lit("base64")))
    df = df.select(
        "*",
        F.col("e.cameraId").alias("camera_id"),
        F.col("e.timestamp").alias("ts_text"),
        F.col("e.rows").alias("rows"),
        F.col("e.cols").alias("cols"),
        F.col("e.type").alias("type"),
        F.col("e.data").alias("data"),
        ts_ms.alias("ts_ms"),
        pixels.alias("pixels"),
    )
    if counted:
        df = df.observe(counted, F.count(F.lit(1)).alias("n_parsed"))
    df = df.withColumn("ts", F.timestamp_millis("ts_ms"))
    reason = _reason(F.col("value_text"), F.col("json_keys"), F.col("e"), F.col("ts_ms"), F.col("pixels"))
    df = df.withColumn("reason", reason)
    valid = _is_valid()
    if strict:
        message = F.concat(
            F.lit("invalid frame event at topic "), F.col("topic"), F.lit(" partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"),
        )
        valid = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return df.withColumn("is_valid", valid).drop("e")


def _is_valid() -> Column:
    """True exactly when ``reason`` is null, as one conjunction.

    Filtering on this runs about twice as fast as filtering on ``reason IS
    NULL``: a conjunction stops at the first failed check, and every null
    (missing field, bad JSON, bad base64) fails its comparison.
    """
    exp = C.expected_bytes(F.col("rows"), F.col("cols"), F.col("type"))
    return F.coalesce(
        (F.col("camera_id") != F.lit(""))
        & F.col("ts_ms").isNotNull()
        & (F.col("rows") > 0)
        & (F.col("cols") > 0)
        & F.col("type").isin(0, 16, 24)
        & (F.octet_length("pixels").cast("bigint") == exp),
        F.lit(False),
    )


def valid_only(events: DataFrame) -> DataFrame:
    """The valid frame events of :func:`frame_events` output."""
    return events.where(F.col("is_valid"))


def valid_events(messages: DataFrame, *cols: str, strict: bool = False) -> DataFrame:
    """Valid frame events, one row per (topic, partition, offset).

    ``cols`` picks the columns to keep (``topic, partition, seq`` are always
    kept). Copies of one offset are equal in every column, so a distinct over
    the kept columns keeps exactly one of them; it is a hash aggregate with a
    map-side combine.
    """
    keep = list(dict.fromkeys(list(MESSAGE_IDS) + list(cols)))
    return valid_only(frame_events(messages, strict)).select(*keep).distinct()

