"""Topic transport: message folders on shared storage, or Kafka when it is installed.

A message folder stores topic records with the Kafka source's columns
(topic, partition, offset, timestamp, key, value) as Parquet, partitioned by
topic, so the same jobs read a folder or a broker. Consumer-group commits
are rows (group_id, topic, partition, committed_offset, committed_at)
appended to a commit log; a group resumes at its latest commit per
partition, the latest time winning and the larger offset breaking ties.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking
from ..schemas import MESSAGE_SCHEMA
from .tables import filesystem, read_or_empty

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "committed_at"]


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """All records of a message folder (batch)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_folder_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Records of a message folder as a stream; each new file is picked up once."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str], max_per_trigger: int | None = None) -> DataFrame:
    """Records of Kafka topics as a stream, earliest offsets first (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])


def write_folder(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a message folder; a failed task is retried by Spark (at-least-once)."""
    rows = messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    with side_by_side(messages.sparkSession, 16):
        rows.write.mode(mode).partitionBy("topic").parquet(path)


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish records (topic, key, value) to Kafka (needs the Kafka connector)."""
    messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def with_offsets(messages: DataFrame, order: list[Column], partition: str = "partition") -> DataFrame:
    """Assign consecutive offsets from 0 within each partition, in ``order`` (partition first)."""
    numbered = ranking.number_rows(messages, order, "_n")
    first = numbered.groupBy(F.col(partition).alias("_p")).agg(F.min("_n").alias("_first"))
    joined = numbered.join(first, F.col(partition) == F.col("_p"), "inner")
    return joined.withColumn("offset", F.col("_n") - F.col("_first")).drop("_n", "_p", "_first")


def latest_commits(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Latest committed offset and time per (group, topic, partition); repeated commit rows change nothing."""
    if group is not None:
        commits = commits.filter(F.col("group_id") == F.lit(group))
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset"),
        F.max("committed_at").alias("last_commit_at"),
    )


def resume(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or after the group's committed position in their partition (all records without a commit)."""
    starts = latest_commits(commits, group).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("committed_offset").alias("_start")
    )
    joined = records.join(starts, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")), "left")
    return joined.filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_t", "_p", "_start")


def next_commits(read: DataFrame, group: str) -> DataFrame:
    """Commit rows after a read: the next offset to read per topic partition."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset", F.current_timestamp().alias("committed_at")
    )


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The commits appended to ``path`` so far; none before the first run."""
    schema = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"
    return read_or_empty(spark, path, schema)


def append_commits(commits: DataFrame, path: str) -> None:
    commits.select(*COMMIT_COLUMNS).write.mode("append").parquet(path)


def in_deliveries(messages: DataFrame, deliveries: int) -> DataFrame:
    """Tag records with a delivery number 0..deliveries-1 in offset order per topic partition.

    Each topic partition is cut into ``deliveries`` contiguous offset ranges,
    so replaying the deliveries in order replays every partition in offset
    order, as a broker would serve it.
    """
    bounds = messages.groupBy(F.col("topic").alias("_t"), F.col("partition").alias("_p")).agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    # One row per topic partition; without the hint, all records could be shuffled into as few tasks.
    joined = messages.join(F.broadcast(bounds), (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")), "inner")
    span = F.col("_hi") - F.col("_lo") + 1
    delivery = F.floor((F.col("offset") - F.col("_lo")) * F.lit(deliveries) / span).cast("int")
    return joined.withColumn("delivery", delivery).drop("_t", "_p", "_lo", "_hi")


@contextmanager
def side_by_side(spark: SparkSession, files: int) -> Iterator[None]:
    """Let tasks keep that many files of a partitioned table open, so that they need not sort rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Landing:
    """A landing folder that a stream watches, filled delivery by delivery.

    All records are written in one pass and without a shuffle to a folder beside
    it, split by their column ``delivery``, in files of at most ``file_rows``. A
    delivery then arrives by a rename, complete at once and without a copy.
    Tasks write up to ``OPEN_FILES`` deliveries side by side, in the order in
    which the records are read; with ``in_order`` they sort them first, for many
    small deliveries.
    """

    OPEN_FILES = 32

    def __init__(self, spark: SparkSession, tagged: DataFrame, base: str, file_rows: int = 100_000, in_order: bool = False) -> None:
        self.spark, self.waiting, self.folder = spark, os.path.join(base, "waiting"), os.path.join(base, "landing")
        columns = [f.name for f in MESSAGE_SCHEMA.fields]
        rows = tagged.select("delivery", *columns)
        if in_order:
            rows = rows.sortWithinPartitions("delivery", "topic", "partition", "offset")
        with side_by_side(spark, 0 if in_order else self.OPEN_FILES):
            rows.write.option("maxRecordsPerFile", file_rows).option("compression", "zstd").partitionBy("delivery").parquet(self.waiting)
        fs, folder = filesystem(spark, self.folder)
        fs.mkdirs(folder)

    def deliver(self, delivery: object) -> None:
        """Let a delivery arrive; nothing happens if it has no records."""
        name = f"delivery={delivery}"
        fs, source = filesystem(self.spark, os.path.join(self.waiting, name))
        if fs.exists(source):
            fs.rename(source, filesystem(self.spark, os.path.join(self.folder, name))[1])

    def remove(self, delivery: object) -> None:
        """Delete a delivery that was processed, so that the stream does not list it again for each new one."""
        fs, folder = filesystem(self.spark, os.path.join(self.folder, f"delivery={delivery}"))
        fs.delete(folder, True)

    def read(self, delivery: object) -> DataFrame:
        """The records of a delivery that has not arrived yet, without a look at the others."""
        return read_or_empty(self.spark, os.path.join(self.waiting, f"delivery={delivery}"), MESSAGE_SCHEMA)

    def stream(self) -> DataFrame:
        """The folder as a stream; the deliveries' folders are no partitions of it."""
        return self.spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(self.folder)
