"""Streaming jobs run end to end over a table of topic records.

Each job lets the table's records arrive in a landing folder in deliveries
(offset order per topic partition, as a broker serves them) while its standing
query runs, stops the query halfway and restarts it from its checkpoint. The
result is read from the table the query maintains, so it shows exactly what
survived the restart.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..functions.timebuckets import minute_keys, utc_date
from ..operators import ingest
from ..operators.rollup import round_mean
from ..schemas import CONTROL_COLUMNS, CONTROL_KEY, CONTROL_SCHEMA, COORDINATES
from ..sources import tables, topics
from ..streaming import servo
from ..streaming.store import ViewStore
from .maintenance import broker_days

DELIVERIES = 4


def replay(spark: SparkSession, landing: topics.Landing, deliveries: list, start: Callable[[DataFrame], StreamingQuery], after: Callable[[object], None] | None = None) -> None:
    """Let ``deliveries`` arrive one by one before a running query, which is stopped and restarted halfway.

    ``after`` is called with each delivery once all its records were processed.
    """
    half = len(deliveries) // 2
    for part in (deliveries[:half], deliveries[half:]):
        query = start(landing.stream())
        try:
            for delivery in part:
                landing.deliver(delivery)
                query.processAllAvailable()
                if after:
                    after(delivery)
        finally:
            query.stop()


def _replayed(spark: SparkSession, root: str, job: str, start: Callable[[DataFrame, ViewStore], StreamingQuery]) -> ViewStore:
    """The store of a query that read all of servo_messages in four deliveries."""
    config.configure(spark)
    store = ViewStore(config.work_dir(spark, job))
    landing = topics.Landing(spark, topics.in_deliveries(tables.servo_messages(spark, root), DELIVERIES), store.root)
    replay(spark, landing, list(range(DELIVERIES)), lambda stream: start(stream, store))
    return store


AT_ONCE = {"processingTime": "0 seconds"}


def servo_detail_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the detail table current from the reading topics as a stream, across a stop and restart."""
    positions = tables.servo_positions(spark, root)
    store = _replayed(spark, root, "servo_detail_stream", lambda stream, s: servo.start_detail(stream, positions, s, AT_ONCE))
    return servo.detail_table(spark, store)


def _views(spark: SparkSession, root: str, job: str, merge_every: int = servo.MERGE_EVERY) -> ViewStore:
    positions = tables.servo_positions(spark, root)
    return _replayed(spark, root, job, lambda stream, s: servo.start_views(stream, positions, s, AT_ONCE, merge_every))


def minute_rollup_stream(spark: SparkSession, root: str, merge_every: int = servo.MERGE_EVERY) -> DataFrame:
    """Maintain the minute rollup from the streaming topics; late readings revise their minute."""
    return servo.rollup_table(spark, _views(spark, root, "minute_rollup_stream", merge_every))


def control_table_stream(spark: SparkSession, root: str, merge_every: int = servo.MERGE_EVERY) -> DataFrame:
    """Maintain the control table from the streaming topics, recomputing only touched minutes."""
    return servo.control_table(spark, _views(spark, root, "control_table_stream", merge_every))


def control_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Change messages (batch_id, before, after) for every inserted or revised control row."""
    return servo.change_feed(spark, _views(spark, root, "control_change_feed"))


def rebuilt_control(messages: DataFrame) -> DataFrame:
    """The control table from change messages alone, as a consumer of the feed keeps it.

    Messages may come in any order and more than once: each control row takes
    the values of its message with the largest ``batch_id``.
    """
    rows = messages.select("batch_id", F.from_json("after", CONTROL_SCHEMA).alias("row")).filter(F.col("row").isNotNull())
    return servo.newest_control(rows.select("row.*", "batch_id")).select(*CONTROL_COLUMNS)


def control_feed_replay(spark: SparkSession, root: str) -> DataFrame:
    """Publish the control table's changes, then rebuild and write the table from nothing but these messages."""
    store = _views(spark, root, "control_feed_replay")
    path = os.path.join(store.root, "rebuilt")
    rebuilt_control(servo.change_feed(spark, store)).write.partitionBy("recordered_date").parquet(path)
    return spark.read.schema(CONTROL_SCHEMA).parquet(path).select(*CONTROL_COLUMNS)


def control_settling_daily(spark: SparkSession, root: str) -> DataFrame:
    """How the control table settles: its rows per event date after each broker day, the new and the revised ones among them.

    The topics stream in by broker day. While the query runs, the view
    ``servo_sys_info_agg`` is counted by name after each day; which rows are
    new or revised comes from the change feed.
    """
    config.configure(spark)
    positions = tables.servo_positions(spark, root)
    messages = tables.servo_messages(spark, root).join(positions.select("topic"), "topic", "left_semi")
    store = ViewStore(config.work_dir(spark, "control_settling_daily"))
    landing = topics.Landing(spark, messages.withColumn("delivery", utc_date(F.col("timestamp"))), store.root)
    counts, ends = [], []

    def look(day: object) -> None:
        ends.append((day, max(v.batch for v in store.versions(spark))))
        found = spark.table("servo_sys_info_agg").groupBy("recordered_date").count().collect()
        counts.extend((day, event_date, n) for event_date, n in found)

    replay(spark, landing, broker_days(messages), lambda stream: servo.start_views(stream, positions, store, AT_ONCE), look)

    known = spark.createDataFrame(counts, "as_of date, recordered_date date, control_rows bigint")
    known = known.join(daily_changes(servo.change_feed(spark, store), ends), ["as_of", "recordered_date"], "left")
    return known.select("as_of", "recordered_date", "control_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "revised")])


def daily_changes(feed: DataFrame, ends: list[tuple[date, int]]) -> DataFrame:
    """How many control rows are new and how many revised per day and event date; ``ends`` has each day's last batch.

    A batch has one change per control row. Only changes of a day with several
    batches are put together per row: the day's first ``before`` against its last ``after``.
    """
    firsts = [0, *[last + 1 for _, last in ends]]
    spans = [(day, first, last) for (day, last), first in zip(ends, firsts) if first <= last]

    def of_days(chosen: list[tuple[date, int, int]]) -> DataFrame:
        days = feed.sparkSession.createDataFrame(chosen, "as_of date, first_batch bigint, last_batch bigint")
        return feed.join(F.broadcast(days), F.col("batch_id").between(F.col("first_batch"), F.col("last_batch")))

    changed = of_days([s for s in spans if s[1] == s[2]])
    changed = changed.select("as_of", F.from_json("after", "recordered_date date")["recordered_date"].alias("recordered_date"), "before", "after")
    several = [s for s in spans if s[1] < s[2]]
    if several:
        key = F.from_json("after", CONTROL_SCHEMA)
        per_row = of_days(several).select("as_of", "batch_id", "before", "after", *[key[c].alias(c) for c in CONTROL_KEY]).groupBy("as_of", *CONTROL_KEY).agg(
            F.min_by(F.struct("before"), "batch_id")["before"].alias("before"), F.max_by("after", "batch_id").alias("after")
        )
        changed = changed.unionByName(per_row.select(*changed.columns))
    return changed.groupBy("as_of", "recordered_date").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("inserted"), F.count(F.when(F.col("before") != F.col("after"), 1)).alias("revised")
    )


def stream_record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic records onward with each (topic, partition, offset) delivered once, across a restart."""
    store = _replayed(spark, root, "stream_record_dedup", lambda stream, s: servo.start_records(stream, s, AT_ONCE))
    return servo.stored(spark, store, "records")


CLOSED_SCHEMA = (
    "vehicle string, position string, id string, recordered_date date, recordered_hour int, recordered_minute int, window_start timestamp, "
    "recordered_avg_angle_momentum decimal(10,2), recordered_avg_angle_speed decimal(10,2), total_iterruption_count bigint, _valid bigint"
)


def watermarked_rollup(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Append-mode minute rollup: each minute is emitted once, after the watermark passes its end.

    Readings arriving after their minute closed are dropped by design; valid
    readings without an event time cannot be placed in a minute and are not
    rolled up.
    """
    valid = F.col("status") == 0
    timed = records.select(
        "vehicle", "position", "id", "status", "timestamp", "iterruption_count", "average_angle_speed", "average_angle_momentum"
    ).withWatermark("timestamp", delay)
    agg = timed.groupBy("vehicle", "position", "id", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.when(valid, 1)).alias("_valid"),
        F.avg(F.when(valid, F.col("average_angle_momentum"))).alias("_m"),
        F.avg(F.when(valid, F.col("average_angle_speed"))).alias("_s"),
        F.sum(F.when(valid, F.col("iterruption_count"))).alias("total_iterruption_count"),
    )
    return agg.select(
        "vehicle",
        "position",
        "id",
        *minute_keys(F.col("w.start")),
        F.col("w.start").alias("window_start"),
        round_mean(F.col("_m")).alias("recordered_avg_angle_momentum"),
        round_mean(F.col("_s")).alias("recordered_avg_angle_speed"),
        "total_iterruption_count",
        "_valid",
    )


def watermarked_rollup_append(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """Emit each minute's rollup once, after a ten-minute event-time watermark closes it."""
    positions = tables.servo_positions(spark, root)

    config.configure_streaming(spark)

    def start(stream: DataFrame, store: ViewStore) -> StreamingQuery:
        records = ingest.parse_records(stream.dropDuplicates(COORDINATES), positions)
        return (
            watermarked_rollup(records, delay)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", os.path.join(store.root, "closed_minutes"))
            .option("checkpointLocation", store.checkpoint("watermarked"))
            .start()
        )

    store = _replayed(spark, root, "watermarked_rollup_append", start)
    closed = spark.read.schema(CLOSED_SCHEMA).parquet(os.path.join(store.root, "closed_minutes"))
    return closed.filter(F.col("_valid") > 0).drop("_valid")
