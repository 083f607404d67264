"""Schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

# Columns of a message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The six-field frame event carried as JSON in a message value. The
# timestamp is read as text and parsed separately, because producers write
# it in more than one form.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("cameraId", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("cols", T.IntegerType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)

EVENT_FIELDS = ("cameraId", "timestamp", "rows", "cols", "type", "data")

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("cols", T.IntegerType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
    ]
)

BOX_TYPE = T.StructType(
    [
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
    ]
)
BOXES_TYPE = T.ArrayType(BOX_TYPE)

POINT_TYPE = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
