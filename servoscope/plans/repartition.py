"""Rewriting topics with another number of partitions, so that consumers can scale out.

A keyed record goes where producers will send the next one with its key, so a
vehicle's records stay together. Records are numbered in one global order by
topic, new partition and old place; offsets follow from the first number of each
partition, and no partition has to be sorted by a single task.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.ranking import number_rows
from ..schemas import COORDINATES
from ..sources import tables

SCHEMA = "source_partition int, source_offset bigint, offset bigint, timestamp timestamp, key binary, value binary, topic string, partition int"
COLUMNS = ["topic", "source_partition", "source_offset", "partition", "offset", "timestamp", "key", "value"]


def producer_hash(key: bytes) -> int:
    """The 32-bit MurmurHash2 by which message producers choose a key's partition."""
    factor, low = 0x5BD1E995, 0xFFFFFFFF
    state, whole = 0x9747B28C ^ len(key), len(key) // 4 * 4
    for at in range(0, whole, 4):
        word = int.from_bytes(key[at : at + 4], "little") * factor & low
        state = (state * factor & low) ^ ((word ^ word >> 24) * factor & low)
    if whole < len(key):
        state = (state ^ int.from_bytes(key[whole:], "little")) * factor & low
    state = (state ^ state >> 13) * factor & low
    return state ^ state >> 15


def repartitioned(messages: DataFrame, partitions: int) -> DataFrame:
    """Each distinct record of ``messages`` once, with its new partition and offset and its old ones."""

    @F.pandas_udf("int")
    def by_key(keys: pd.Series) -> pd.Series:
        chosen = {key: (producer_hash(bytes(key)) & 0x7FFFFFFF) % partitions for key in keys.dropna().unique()}
        return keys.map(chosen).fillna(-1).astype("int32")

    records = messages.dropDuplicates(COORDINATES).withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
    spread = F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(partitions)).cast("int")
    records = records.withColumn("chosen", by_key("key")).withColumn("partition", F.when(F.col("key").isNull(), spread).otherwise(F.col("chosen")))
    numbered = number_rows(records.drop("chosen"), [F.col(c) for c in ("topic", "partition", "source_partition", "source_offset")])
    # One row per topic and new partition.
    first = numbered.groupBy("topic", "partition").agg(F.min("row_number").alias("first"))
    return numbered.join(F.broadcast(first), ["topic", "partition"]).withColumn("offset", F.col("row_number") - F.col("first")).select(*COLUMNS)


def topic_repartition(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Rewrite the reading topics with ``partitions`` partitions into new message folders, and return the new records.

    The source topics stay as they are. Invalid payloads are records like others.
    """
    config.configure(spark)
    topics = tables.servo_positions(spark, root).select("topic")
    path = os.path.join(config.work_dir(spark, "topic_repartition"), "messages")
    messages = tables.servo_messages(spark, root).join(topics, "topic", "left_semi")
    repartitioned(messages, partitions).write.partitionBy("topic", "partition").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
