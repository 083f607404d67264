"""Where the input tables live: one Parquet file or folder per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from framewatch.session import ship_package
from framewatch.sources.archive import read_archive
from framewatch.sources.messages import read_messages


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def messages(spark: SparkSession, tables_dir: str, name: str = "frame_messages") -> DataFrame:
    ship_package(spark)
    return read_messages(spark, table_path(tables_dir, name))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return read_archive(spark, table_path(tables_dir, "frame_archive"))


def configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "collector_configs"))


def recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, "recordings"))


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "incidents"))


def watch_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "watch_zones"))
