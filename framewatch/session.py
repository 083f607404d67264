"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.resource import ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import DataFrame, SparkSession

# Settings that suit frame tables: rows are wide (one image each), so Arrow
# and Parquet batches are kept small, and AQE re-plans joins and partition
# counts from the sizes it measures at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "framewatch", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for tests and timing runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local master a fresh temporary folder is
    set; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="framewatch-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job under the shared folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds inside. A stream keeps the settings that it was started with."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a new stream's state: one for each core, and no more than shuffles have.

    Every micro-batch opens and commits each partition, with or without data. A
    micro-batch is bounded, so the number follows the cluster and not the table.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def executor_cores(master: str, setting: str | None) -> int:
    """Cores of one executor, from the master's name and ``spark.executor.cores``; 1 where neither tells."""
    cluster = re.match(r"local-cluster\[\s*\d+\s*,\s*(\d+)", master)
    return int(setting or (cluster[1] if cluster else 1))


def one_task_per_executor(df: DataFrame) -> DataFrame:
    """The same rows, made by tasks that each have an executor and its memory to themselves.

    That holds back to the last shuffle. The rows pass through Python, so reduce them
    first. A local master has no executors to share out and runs as before.
    """
    sc = df.sparkSession.sparkContext
    cores = executor_cores(sc.master, sc.getConf().get("spark.executor.cores"))
    if cores == 1 or re.match(r"local(\[|$)", sc.master):
        return df
    profile = ResourceProfileBuilder().require(TaskResourceRequests().cpus(cores)).build
    return df.mapInArrow(lambda batches: batches, df.schema, profile=profile)


_SHIPPED_FLAG = "spark.framewatch.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor of the session.

    Python UDFs refer to the package's functions by module name, so the
    workers need the package on their path. The package is zipped once per
    session and handed to ``SparkContext.addPyFile``.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_FLAG) == "1" or spark.conf.get(_SHIPPED_FLAG, "0") == "1":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="framewatch-pkg-")
    archive = os.path.join(out_dir, "framewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "1")
