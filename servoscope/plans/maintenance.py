"""Maintenance of the stored minute rollup: merging new records, compacting, backfilling dates.

The stored rollup keeps counts and sums per sensor minute, one version per
merge (``streaming.servo``). A merge reads and writes only what its records
touch, and finds records it has had before by their offsets, so running it
again changes nothing. Compaction keeps one version per sensor minute. A
backfill recomputes whole dates from all records and overwrites only those
date partitions.
"""

from __future__ import annotations

import os
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.timebuckets import utc_date
from ..operators import ingest, rollup
from ..schemas import COORDINATES, ROLLUP_COLUMNS, ROLLUP_KEY, ROLLUP_SCHEMA
from ..sources import tables, topics
from ..streaming import servo
from ..streaming.store import ViewStore
from . import telemetry

UPSERT_CUTOFF = "2026-03-09 00:00:00"
KEEP_DAYS = 7
BACKFILL_FIRST = "2026-03-05"
BACKFILL_LAST = "2026-03-07"


def broker_days(messages: DataFrame) -> list:
    """The UTC dates on which the broker took records, in order."""
    return [r[0] for r in messages.select(utc_date(F.col("timestamp")).alias("day")).distinct().orderBy("day").collect()]


def merge_records(spark: SparkSession, store: ViewStore, messages: DataFrame, positions: DataFrame, merge_every: int = servo.MERGE_EVERY) -> None:
    """Add the readings of topic records to the stored rollup. Records that were merged before change nothing."""
    batch = 1 + max((v.batch for v in store.versions(spark)), default=-1)
    servo.add_readings(messages, positions, batch, store, merge_every)


def rollup_upsert(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build the stored rollup from records before ``cutoff`` (broker time), then merge in the rest."""
    config.configure(spark)
    store = ViewStore(config.work_dir(spark, "rollup_upsert"))
    messages, positions = tables.servo_messages(spark, root), tables.servo_positions(spark, root)
    before = F.col("timestamp") < F.lit(cutoff).cast("timestamp")
    merge_records(spark, store, messages.filter(before), positions)
    merge_records(spark, store, messages.filter(~before), positions)
    return servo.rollup_table(spark, store)


def rollup_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Build the rollup in one merge per broker day, then compact it.

    Returns the compacted rollup with ``removed``, the number of earlier
    versions of each row that compaction dropped. The view ``servo_rollup``
    serves the same rows before, during and after.
    """
    config.configure(spark)
    store = ViewStore(config.work_dir(spark, "rollup_compaction"))
    messages, positions = tables.servo_messages(spark, root), tables.servo_positions(spark, root)
    by_day = topics.Landing(spark, messages.withColumn("delivery", utc_date(F.col("timestamp"))), store.root)
    for date in broker_days(messages):
        # All versions stay until the compaction.
        merge_records(spark, store, by_day.read(date), positions, merge_every=1 << 30)
        servo.register_views(spark, store)
    compacted = servo.compact_rollup(spark, store)
    servo.register_views(spark, store)
    return compacted


def detail_retention(spark: SparkSession, root: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Ingest day by day while readings older than ``keep_days`` are deleted from the detail table.

    Returns the minute rollup, exact for all readings ever taken in, with
    ``kept_readings``, how many of a row's readings the detail table still holds.
    """
    config.configure(spark)
    store = ViewStore(config.work_dir(spark, "detail_retention"))
    positions = tables.servo_positions(spark, root)
    messages = tables.servo_messages(spark, root).join(positions.select("topic"), "topic", "left_semi")
    by_day = topics.Landing(spark, messages.withColumn("delivery", utc_date(F.col("timestamp"))), store.root)
    for batch, day in enumerate(broker_days(messages)):
        servo.add_and_expire(by_day.read(day), positions, batch, store, day - timedelta(days=keep_days))
    kept = rollup.with_minute_keys(servo.stored(spark, store, "detail").drop("recordered_date")).groupBy(*ROLLUP_KEY).agg(F.count(F.lit(1)).alias("kept"))
    kept = kept.select(*[F.col(c).alias(f"_{c}") for c in ROLLUP_KEY], "kept")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROLLUP_KEY])
    return servo.rollup_table(spark, store).join(kept, same, "left").select(*ROLLUP_COLUMNS, F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept_readings"))


def take_in(spark: SparkSession, store: ViewStore, messages: DataFrame, positions: DataFrame) -> None:
    """Start a store with the detail and quarantine of all ``messages`` and the sums of their minute rollup."""
    records = ingest.distinct_records(ingest.parse_records(messages, positions))
    outcome = F.when(F.col("status") == 0, "valid").otherwise("quarantine")
    rows = records.withColumn("reason", ingest.reason(F.col("status"))).withColumn("outcome", outcome)
    parts = store.apart(spark, store.write(rows, "ingest", 0, "outcome"), "outcome=valid", "outcome=quarantine")
    valid = servo.stored(spark, store, "ingest", parts).filter(F.col("outcome") == "valid")
    store.publish(spark, [*parts, store.write(rollup.minute_sums(valid), "sums", 0, "recordered_date")])


def recover_quarantined(spark: SparkSession, store: ViewStore, positions: DataFrame) -> None:
    """Take the quarantined records that fail for single bad fields into the detail table and the rollup.

    Only the quarantine is read and decoded again. Detail, quarantine and rollup
    change together, when the store's pointer is replaced: a run that fails
    before changes nothing, and one without such records has nothing to do.
    Recovered readings keep their ``status`` in the stored detail.
    """
    versions = store.versions(spark)
    rejected = servo.stored(spark, store, "ingest", versions).filter(F.col("outcome") == "quarantine")
    curable = rejected.filter(F.col("reason") == "bad_field")
    if curable.isEmpty():
        return
    batch = 1 + max(v.batch for v in versions)
    messages = curable.select(*COORDINATES, F.col("broker_time").alias("timestamp"), F.col("vehicle").cast("binary").alias("key"), "value")
    found = ingest.parse_records(messages, positions, keep_good_fields=True)
    found = found.withColumn("reason", F.lit("bad_field")).withColumn("outcome", F.lit("valid"))
    rows = found.unionByName(rejected.filter(F.col("reason") != "bad_field"))
    parts = store.apart(spark, store.write(rows, "ingest", batch, "outcome"), "outcome=valid", "outcome=quarantine")
    recovered = servo.stored(spark, store, "ingest", parts).filter(F.col("outcome") == "valid")
    sums = store.write(rollup.minute_sums(recovered), "sums", batch, "recordered_date")
    kept = [v for v in versions if not v.folder.endswith("outcome=quarantine")]
    store.publish(spark, [*kept, *parts, sums])


def recovered_groups(spark: SparkSession, store: ViewStore) -> DataFrame:
    """The rollup rows that hold recovered readings, with the numbers of ``valid`` and ``recovered`` ones."""
    recovered = servo.stored(spark, store, "ingest").filter((F.col("outcome") == "valid") & (F.col("status") != 0))
    counts = rollup.with_minute_keys(recovered).groupBy(*[F.col(c).alias(f"_{c}") for c in ROLLUP_KEY]).agg(F.count(F.lit(1)).alias("recovered"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROLLUP_KEY])
    joined = servo.rollup_table(spark, store, "readings").join(counts, same)
    return joined.select(*ROLLUP_COLUMNS, (F.col("readings") - F.col("recovered")).alias("valid"), "recovered")


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Recover readings that were rejected for single bad fields, and correct the detail table and minute rollup with them.

    A bad field becomes null; the reading's other fields count. Returns the
    rollup rows that changed or are new.
    """
    config.configure(spark)
    store = ViewStore(config.work_dir(spark, "quarantine_recovery"))
    positions = tables.servo_positions(spark, root)
    take_in(spark, store, tables.servo_messages(spark, root), positions)
    recover_quarantined(spark, store, positions)
    servo.register_detail(spark, store)
    return recovered_groups(spark, store)


def rollup_date_backfill(spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    """Recompute the rollup of event dates ``first``..``last`` from all records; replace only those dates.

    The stored table starts as the rollup of the records the broker had by
    the end of ``last`` (so it lacks later, late arrivals); the backfill
    overwrites just the date partitions in range.
    """
    config.configure(spark)
    readings = telemetry.readings(spark, root, with_broker_time=True)
    table = os.path.join(config.work_dir(spark, "rollup_date_backfill"), "rollup")
    known = F.col("broker_time") < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp")
    rollup.minute_rollup(readings.filter(known)).write.mode("overwrite").partitionBy("recordered_date").parquet(table)
    in_range = F.col("recordered_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    fresh = rollup.minute_rollup(readings).filter(in_range)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("recordered_date").parquet(table)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(table).filter(in_range).select(*ROLLUP_COLUMNS)
