"""Jobs around reported incidents: collecting their footage, and keeping it when the archive is thinned out."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.plans import tables
from framewatch.session import checkpoint_root, new_work_dir
from framewatch.sinks import files as W
from framewatch.sources import incidents as I
from framewatch.sources.archive import ARCHIVE_IDS, valid_rows
from framewatch.sources.messages import frame_events, valid_only

CUTOFF = "2026-03-06 00:00:00+00:00"

FRAME = ("camera_id", "ts", "rows", "cols", "type", "frame_digest")
EVIDENCE = "incident_id bigint, camera_id string, n_frames bigint, first_ms bigint, last_ms bigint, pixel_bytes bigint, digest string"


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each incident and camera, whose frames follow one another in order.

    Only the running digest is kept, so the number of frames has no limit.
    """
    row, running = None, None

    def done():
        return pa.RecordBatch.from_pylist([row | {"digest": running.hexdigest()}])

    for batch in batches:
        for (incident, camera), some in groupby(batch.to_pylist(), lambda r: (r["incident_id"], r["camera_id"])):
            some = list(some)
            if row is None or (row["incident_id"], row["camera_id"]) != (incident, camera):
                if row is not None:
                    yield done()
                running = hashlib.sha256()
                row = {"incident_id": incident, "camera_id": camera, "n_frames": 0, "first_ms": some[0]["ts_ms"], "last_ms": 0, "pixel_bytes": 0}
            running.update("".join(r["frame_digest"] for r in some).encode())
            row["n_frames"] += len(some)
            row["last_ms"] = some[-1]["ts_ms"]
            row["pixel_bytes"] += sum(r["n_bytes"] for r in some)
    if row is not None:
        yield done()


def evidence_of(frames: DataFrame) -> DataFrame:
    """Size, time span and digest of each incident's frames, camera by camera.

    The digest is the SHA-256 of the frames' own digests in order of time, so any
    frame that is changed, added or taken away later shows. It has to be
    computed in one go; only keys and digests of the frames move for it.
    """
    keys = frames.select("incident_id", "camera_id", F.unix_millis("ts").alias("ts_ms"), "frame_digest", F.octet_length("pixels").cast("bigint").alias("n_bytes"))
    together = keys.repartition("incident_id", "camera_id").sortWithinPartitions("incident_id", "camera_id", "ts_ms", "frame_digest")
    return together.mapInArrow(_evidence, EVIDENCE)


def collect_incident_footage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gather the footage of every reported incident and return what there is of each camera.

    ``<out>/footage`` gets the frames of topic and archive, each once, in order of
    incident, camera and time; ``<out>/unlisted`` gets the incidents whose site has
    no configuration. A camera without frames at the time has a row with zeros.
    """
    out_dir = out_dir or new_work_dir(spark, "incidents")
    millis = lambda c: F.date_trunc("MILLISECOND", c).alias(c)
    incidents, configs = tables.incidents(spark, tables_dir), tables.configs(spark, tables_dir)
    I.unlisted_incidents(incidents, configs).write.mode("overwrite").parquet(os.path.join(out_dir, "unlisted"))
    concerned = I.incident_cameras(incidents, configs).select("incident_id", "camera_id", millis("started_at"), millis("ended_at"))

    columns = ("camera_id", "ts", "rows", "cols", "type", "pixels")
    sent = valid_only(frame_events(tables.messages(spark, tables_dir))).select(*columns)
    stored = valid_rows(tables.archive(spark, tables_dir), *columns).select("camera_id", millis("ts"), *columns[2:])
    chosen = I.footage(sent.unionByName(stored), concerned).withColumn("frame_digest", F.sha2("pixels", 256))
    once = chosen.dropDuplicates(["incident_id", *FRAME])
    path = os.path.join(out_dir, "footage")
    W.in_order(once, ["incident_id", "camera_id"], ["ts", "frame_digest"]).write.mode("overwrite").parquet(path)

    found = concerned.select("incident_id", "camera_id").join(evidence_of(spark.read.parquet(path)), ["incident_id", "camera_id"], "left")
    return found.select(
        "incident_id", "camera_id", F.coalesce("n_frames", F.lit(0)).alias("n_frames"), "first_ms", "last_ms",
        F.coalesce("pixel_bytes", F.lit(0)).alias("pixel_bytes"), "digest",
    )


def expire_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Write the archive without frames older than ``cutoff``, apart from those that show an incident.

    Returns how many frames of each camera and day are recent, held for an incident
    or removed. The thinned archive is the next version of the table in
    ``out_dir`` (see :func:`framewatch.sinks.files.current_version`). The archive
    that was read stays as it is, and a version counts only once it is complete,
    so a run that fails loses nothing. Frames are kept as they were stored,
    damaged ones too; recent frames are copied without a shuffle.
    """
    checkpoint_root(spark)
    out_dir = out_dir or new_work_dir(spark, "thinned-archive")
    archive = tables.archive(spark, tables_dir)
    recent = F.col("ts") >= F.lit(cutoff).cast("timestamp")
    size = F.coalesce(F.octet_length("pixels").cast("bigint"), F.lit(0))
    frames = archive.select(*ARCHIVE_IDS, "ts", size.alias("n_bytes")).distinct()
    concerned = I.incident_cameras(tables.incidents(spark, tables_dir), tables.configs(spark, tables_dir))
    held = I.footage(frames.where(~recent), concerned).select(*ARCHIVE_IDS).distinct().checkpoint()

    kept = archive.where(recent).unionByName(archive.where(~recent).join(held, list(ARCHIVE_IDS), "left_semi").select(*archive.columns))
    judged = frames.join(held.withColumn("_held", F.lit(True)), list(ARCHIVE_IDS), "left")
    is_held = F.col("_held").isNotNull()
    removed = ~recent & ~is_held
    counts = judged.groupBy("camera_id", F.to_date("ts").alias("event_date")).agg(
        F.count_if(recent).alias("n_recent"),
        F.count_if(is_held).alias("n_held"),
        F.count_if(removed).alias("n_removed"),
        F.sum(F.when(removed, F.col("n_bytes")).otherwise(0)).alias("bytes_removed"),
    )
    W.write_version(spark, out_dir, {"counts": counts, "rows": kept})
    return spark.read.parquet(os.path.join(W.current_version(spark, out_dir), "counts"))
