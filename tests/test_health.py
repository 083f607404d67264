"""Frozen and covered cameras against a plain walk over the full-size topics."""

import os
from datetime import datetime
import numpy as np
import pytest
from pyspark.sql import functions as F
from framewatch.schemas import MESSAGE_SCHEMA
from framewatch.session import executor_cores
from framewatch.sources.messages import frame_events, in_passes


def message(value, offset):
    return (None, value, "frames", 0, offset, datetime(2026, 3, 2), 0)


def test_passes_share_out_all_messages(spark, work_dir):
    rows = [message(b"%d" % i, i) for i in range(50)] + [message(None, 50), message(b"7", 7)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(os.path.join(work_dir, "messages"))
    stored = spark.read.parquet(os.path.join(work_dir, "messages"))
    read = in_passes(stored, 3).withColumn("pass", F.spark_partition_id())
    assert sorted(r.offset for r in read.collect()) == sorted(r[4] for r in rows)
    assert read.select("pass").distinct().count() >= 3


@pytest.mark.parametrize(
    "master, setting, cores", [("local-cluster[3,2,3000]", None, 2), ("spark://host:7077", "4", 4), ("yarn", None, 1), ("local[8]", None, 1)]
)
def test_cores_of_an_executor(master, setting, cores):
    assert executor_cores(master, setting) == cores


def test_only_line_breaks_may_stand_in_image_data(spark):
    breaks = [r"\r", r"\n", r"\r\n", " ", r"\t", r"\u000b", r"\f"]
    event = '{"cameraId":"a","timestamp":"2026-03-02 08:00:00.000","rows":1,"cols":6,"type":0,"data":"AAAA%sAAAA"}'
    events = frame_events(spark.createDataFrame([message((event % b).encode(), i) for i, b in enumerate(breaks)], MESSAGE_SCHEMA))
    assert [r.reason for r in events.orderBy("seq").collect()] == [None] * 3 + ["bad_base64"] * 4
