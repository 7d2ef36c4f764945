"""Readers for the stored tables of a telemetry data folder.

Raw topic records are always read with the fixed message schema, never an
inferred one, so a file with extra or reordered columns cannot change the
job's types. Other tables are read as stored; Parquet scans receive the
jobs' filters and column lists, so they read only what a job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..config import configure
from ..schemas import MESSAGE_SCHEMA


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Topic records (topic, partition, offset, timestamp, key, value)."""
    return configure(spark).read.schema(MESSAGE_SCHEMA).parquet(path)


def servo_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, table_path(root, "servo_messages"))


def demo_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, table_path(root, "demo_messages"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def servo_positions(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "servo_positions")


def drones(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "drones")


def inspections(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "inspections")


def group_offsets(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "group_offsets")


def filesystem(spark: SparkSession, path: str):
    """The file system of a path, in any store that Spark reads, and the path in its terms."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, in any store that Spark reads."""
    fs, folder = filesystem(spark, path)
    return fs.exists(folder)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table with a fixed schema; empty when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
