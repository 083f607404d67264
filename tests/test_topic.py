"""Topic queries: validity, keys, offsets and orders, against Python walks and DuckDB."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from conftest import tables_dir
from framewatch.plans import archive as AR
from framewatch.plans import topic as TP
from framewatch.schemas import MESSAGE_SCHEMA
from framewatch.sources.messages import frame_events


def _rows(name, table):
    return pq.read_table(os.path.join(tables_dir(name), f"{table}.parquet")).to_pylist()


def _distinct_messages(name):
    seen, out = set(), []
    for r in _rows(name, "frame_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def test_crafted_bad_messages(spark):
    # Messages made up for the test: one per reject reason plus three valid forms.
    ok = '{"cameraId":"c","timestamp":"2026-03-04 10:15:02.47","rows":1,"cols":1,"type":0,"data":"AQ\\u003d\\u003d"}'
    values = [
        (None, "null_value"),
        ("", "null_value"),
        ('{"cameraId":"c","timestamp":"2026', "not_json"),
        ("[1,2]", "not_json"),
        ('{"cameraid":"c","timestamp":"2026-03-04 10:15:02","rows":1,"cols":1,"type":0,"data":"AQ=="}', "missing_field"),
        ('{"cameraId":"","timestamp":"2026-03-04 10:15:02","rows":1,"cols":1,"type":0,"data":"AQ=="}', "missing_field"),
        ('{"cameraId":"c","timestamp":"yesterday","rows":1,"cols":1,"type":0,"data":"AQ=="}', "bad_timestamp"),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02","rows":0,"cols":1,"type":0,"data":""}', "bad_shape"),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02","rows":1,"cols":1,"type":8,"data":"AQ=="}', "bad_type"),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02","rows":1,"cols":1,"type":0,"data":"AQ!!ID"}', "bad_base64"),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02","rows":2,"cols":1,"type":0,"data":"AQ=="}', "length_mismatch"),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02","rows":2147483647,"cols":2147483647,"type":24,"data":"AQ=="}', "length_mismatch"),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02","rows":1,"cols":1,"type":0,"data":"A Q=="}', "bad_base64"),
        (ok + " xyz", "not_json"),
        (ok + "," + ok, "not_json"),
        (ok, None),
        ('{"cameraId":"c","timestamp":"2026-03-04T10:15:02.47Z","rows":1,"cols":2,"type":0,"data":"AQ\\r\\nI=","x":1}', None),
        ('{"cameraId":"c","timestamp":"2026-03-04 10:15:02.0","rows":1,"cols":1,"type":16,"data":"AQID"}', None),
    ]
    rows = [
        (b"c", v.encode() if v is not None else None, "t", 0, i, None, 0) for i, (v, _) in enumerate(values)
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    rows_out = frame_events(df).collect()
    got = {r.seq: (r.reason, r.ts_ms) for r in rows_out}
    for i, (_, reason) in enumerate(values):
        assert got[i][0] == reason, (i, got[i])
    assert all(r.is_valid == (r.reason is None) for r in rows_out)
    assert got[15][1] == 1772619302470
    assert got[16][1] == 1772619302470


def _duck(name):
    con = duckdb.connect()
    for t in ("frame_messages", "collector_configs", "frame_archive", "recordings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir(name), t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (TP.repeated_offsets, TP.REPEATED_OFFSETS_SQL),
        (TP.offset_gaps, TP.OFFSET_GAPS_SQL),
        (TP.partition_load, TP.PARTITION_LOAD_SQL),
        (TP.frame_counts, TP.FRAME_COUNTS_SQL),
        (TP.observed_frame_rate, TP.OBSERVED_FRAME_RATE_SQL),
        (TP.ingest_latency, TP.INGEST_LATENCY_SQL),
        (TP.group_by_camera, TP.GROUP_BY_CAMERA_SQL),
        (TP.order_frames, TP.ORDER_FRAMES_SQL),
        (TP.pair_frames, TP.PAIR_FRAMES_SQL),
        (TP.frame_size_changes, TP.FRAME_SIZE_CHANGES_SQL),
        (TP.frame_gaps, TP.FRAME_GAPS_SQL),
        (TP.approx_distinct_cameras_hourly, TP.APPROX_DISTINCT_CAMERAS_HOURLY_SQL),
        (AR.latest_frames, AR.LATEST_FRAMES_SQL),
        (AR.gray_frames, AR.GRAY_FRAMES_SQL),
        (AR.blur_frames, AR.BLUR_FRAMES_SQL),
        (AR.threshold_frames, AR.THRESHOLD_FRAMES_SQL),
        (AR.frame_deltas, AR.FRAME_DELTAS_SQL),
        (AR.changed_pixel_ratio, AR.CHANGED_PIXEL_RATIO_SQL),
        (AR.mean_brightness, AR.MEAN_BRIGHTNESS_SQL),
        (AR.encode_frame_events, AR.ENCODE_FRAME_EVENTS_SQL),
        (TP.decode_frames, TP.DECODE_FRAMES_SQL),
        (TP.frame_geometry, TP.FRAME_GEOMETRY_SQL),
        (TP.parse_frame_events, TP.PARSE_FRAME_EVENTS_SQL),
        (TP.heavy_hitter_cameras, TP.HEAVY_HITTER_CAMERAS_SQL),
        (TP.late_frames, TP.LATE_FRAMES_SQL),
        (TP.dedupe_redelivered_events, TP.DEDUPE_REDELIVERED_EVENTS_SQL),
        (TP.key_mismatches, TP.KEY_MISMATCHES_SQL),
        (TP.unknown_event_fields, TP.UNKNOWN_EVENT_FIELDS_SQL),
        (TP.quarantine_bad_events, TP.QUARANTINE_BAD_EVENTS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, name, query, sql):
    got = sorted((tuple(r) for r in query(spark, tables_dir(name)).collect()), key=repr)
    want = sorted((tuple(r) for r in _duck(name).execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x == pytest.approx(y)
            else:
                assert x == y


def test_offset_gaps_in_crafted_partition(spark, work_dir):
    rows = [(None, None, "t", 0, o, None, 0) for o in (5, 6, 9, 10, 14, 14)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.write.parquet(os.path.join(work_dir, "frame_messages.parquet"))
    got = sorted(tuple(r) for r in TP.offset_gaps(spark, work_dir).collect())
    assert got == [("t", 0, 7, 8, 2), ("t", 0, 11, 13, 3)]
    assert [tuple(r) for r in TP.repeated_offsets(spark, work_dir).collect()] == [("t", 0, 14, 2)]


def test_time_text_is_utc_in_any_session_zone(spark):
    from framewatch.functions import columns as C

    times = spark.createDataFrame([(1772937000000,), (1772937000470,), (-1,)], "ms long")  # 02:30, skipped by New York's clocks
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in times.select(C.millis_text(times["ms"]), C.short_millis_text(times["ms"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [
        ("2026-03-08 02:30:00.000", "2026-03-08 02:30:00.0"),
        ("2026-03-08 02:30:00.470", "2026-03-08 02:30:00.47"),
        ("1969-12-31 23:59:59.999", "1969-12-31 23:59:59.999"),
    ]


def test_lists_of_commas_only_are_empty(spark):
    from framewatch.functions import columns as C

    lists = spark.createDataFrame([(",,,",), ("",), ("a, b,,",), (",a",), (None,)], "text string")
    got = [tuple(r) for r in lists.select(C.split_list(lists["text"]), C.list_size(lists["text"])).collect()]
    assert got == [([], 0), ([""], 1), (["a", "b"], 2), (["", "a"], 2), (None, None)]
