"""Writers: snapshots, message files and detection tables.

Every writer is safe to rerun: files are written under a temporary name and
renamed into place, tables are appended only with rows they do not hold yet,
and partition overwrites touch only the partitions being replaced.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def storage_of(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder: a URI (``hdfs://``, ``s3a://``, ``gs://``, ``file:``) or a mounted folder."""
    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return LocalFileSystem(), os.path.abspath("/" + rest.lstrip("/") if colon else folder)
    return FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def write_files(df: DataFrame, out_dir: str, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Write one file per row into ``out_dir``; return the other columns plus ``bytes``.

    The folder may be on any storage that PyArrow knows by its URI, or mounted by
    every executor. Each file is written to a unique temporary name in the same
    folder and moved over the final name, so a retried task or a replayed batch
    leaves one intact file. A failed write removes its temporary file and fails
    the task. The returned rows carry every input column except the content, so
    callers get the index of what was written from the same pass.
    """
    storage, root = storage_of(out_dir)
    storage.create_dir(root, recursive=True)
    keep = [f for f in df.schema.fields if f.name != content_col]
    out_schema = T.StructType(keep + [T.StructField("bytes", T.LongType())])
    keep_names = [f.name for f in keep]

    def write(batches):
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                if os.path.basename(name) != name or name in ("", ".", ".."):
                    raise ValueError(f"file name leaves the output folder: {name!r}")
                tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
                try:
                    with storage.open_output_stream(tmp) as out:
                        out.write(content)
                    storage.move(tmp, f"{root}/{name}")
                except BaseException:
                    if storage.get_file_info(tmp).type != FileType.NotFound:
                        storage.delete_file(tmp)
                    raise
                sizes.append(len(content))
            out = pdf[keep_names].copy()
            out["bytes"] = pd.Series(sizes, dtype="int64", index=out.index)
            yield out

    return df.mapInPandas(write, out_schema)


def in_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` sorted by ``keys`` and ``order`` over all its partitions.

    A key with a large share of the rows is divided between tasks at places in
    its order, so files read by name give every key's rows in order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)


def write_messages(df: DataFrame, path: str, order: list[str], topic: dict | None = None) -> None:
    """Write keyed messages as files, in per-key order, and publish them if ``topic`` is given.

    ``df`` holds ``key, value`` and the ``order`` columns.
    """
    in_order(df, ["key"], order).write.mode("overwrite").parquet(path)
    if topic:
        publish(df.sparkSession.read.parquet(path), order, topic)


def publish(messages: DataFrame, order: list[str], topic: dict) -> None:
    """Send messages to a Kafka topic; ``topic`` holds the servers and the topic's name.

    A topic takes messages in the order of their arrival, so one task sends all
    messages of a key.
    """
    ordered = messages.repartition("key").sortWithinPartitions("key", *order)
    ordered.select("key", "value").write.format("kafka").options(**topic).save()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, so that readers of the target see all its files at once."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, with those above it, on any storage of Spark's."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not in the table at ``path`` yet.

    Only the key columns of the existing table are read (column pruning), so
    reprocessing the same input adds nothing.
    """
    spark = df.sparkSession
    new = df
    if exists(spark, path):
        have = spark.read.parquet(path).select(*keys).distinct()
        new = df.join(have, keys, "left_anti")
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def write_version(spark: SparkSession, table_root: str, parts: dict[str, DataFrame]) -> None:
    """Write the next version of a table that is a folder of versions, on any storage of Spark's.

    The last of ``parts`` completes the version; until then readers see the one before it.
    """
    current = current_version(spark, table_root)
    number = int(current.rpartition("-")[2]) + 1 if current else 0
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(os.path.join(table_root, f"v-{number:012d}", name))


def merge_into_blocks(updates: DataFrame, table_path: str, keys: list[str], blocks: list[str], staging_dir: str) -> None:
    """Upsert ``updates`` into a table partitioned by the ``blocks`` columns.

    Only the blocks that hold an updated key are touched: their current
    rows are read (a semi-join on the partition columns, which dynamic
    partition pruning turns into a scan of those blocks only), merged with
    the updates (rows of an updated key are replaced) and staged in
    ``staging_dir``; the staged blocks then replace the old ones with a
    dynamic partition overwrite. The cost follows the size of the update,
    not of the table.
    """
    spark = updates.sparkSession
    merged = updates
    if exists(spark, table_path):
        touched = updates.select(*blocks).distinct()
        old = spark.read.parquet(table_path).join(touched, blocks, "left_semi")
        kept = old.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*kept.columns))
    merged.write.mode("overwrite").partitionBy(*blocks).parquet(staging_dir)
    overwrite_partitions(spark.read.parquet(staging_dir), table_path, blocks)


def current_version(spark: SparkSession, table_root: str, last_part: str = "rows") -> str | None:
    """Path of the latest complete version, or None."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_root, "v-*", last_part, "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    versions = [f.getPath().getParent().getParent().toString() for f in found]
    return max(versions, default=None)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, on any storage of Spark's."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def event_date(ts_ms_col: str = "ts_ms") -> F.Column:
    """UTC date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms_col) / 86_400_000).cast("int"))
