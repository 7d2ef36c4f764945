"""Maintained views over the streaming reading topics: detail, rollup, control table, change feed.

Standing queries on the raw topic records:

* ``start_detail`` decodes each new record and appends it to the ingest table,
  as a valid reading or with the reason why it is none.
* ``start_views`` keeps the minute rollup, the control table and the feed of
  control changes. A batch stores counts and sums of its own readings per
  sensor minute; readers add them up, so nothing read before is read again and
  a reading of any age revises its own minute. The rollup rows of the vehicle
  minutes touched are then computed anew and stored beside the previous ones.
  Both are aligned in one step, which gives each control row together with the
  one it replaces: sensors of one minute multiply its control rows, so these
  are neither shuffled nor joined.
* ``start_records`` passes each record on once.

Records seen before are known from ranges of offsets (``operators.offsets``),
so copies are dropped however late they come, and what has to be remembered
grows with the gaps between records, not with the records.

All tables live in a :class:`~servoscope.streaming.store.ViewStore`. After each
batch the named views are pointed at the new state, so queries by name see
current rows while the stream runs. Small versions are merged as they gather.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import configure
from ..functions.timebuckets import utc_date
from ..operators import align, ingest, offsets, rollup
from ..schemas import (
    CONTROL_COLUMNS, CONTROL_KEY, CONTROL_SCHEMA, INGEST_SCHEMA, MINUTE_KEYS, POSITIONS, QUARANTINE_COLUMNS, READING_COLUMNS, ROLLUP_COLUMNS, ROLLUP_KEY,
    ROLLUP_SCHEMA, TOPIC_PREFIX,
)
from .store import Version, ViewStore, newest

MERGE_EVERY = 20
CONTROL_VERSIONS = f"{CONTROL_SCHEMA}, batch_id bigint"
ROLLUP_VERSIONS = f"{ROLLUP_SCHEMA}, batch_id bigint"
_ROLLUP_VALUES = [c for c in ROLLUP_COLUMNS if c not in ROLLUP_KEY]
CHANGES_SCHEMA = "batch_id bigint, before string, after string"
DETAIL_SCHEMA = (
    "topic string, partition int, offset bigint, position string, vehicle string, id string, iterruption_count int, "
    "average_angle_speed double, average_angle_momentum double, timestamp timestamp, recordered_date date"
)
RECORDS_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def newest_control(rows: DataFrame) -> DataFrame:
    """Each control row as last stored; rows are revised but never removed."""
    return newest(rows, CONTROL_KEY, [c for c in CONTROL_COLUMNS if c not in CONTROL_KEY])


def newest_rollup(rows: DataFrame) -> DataFrame:
    """Each rollup row as it was last aligned."""
    return newest(rows, ROLLUP_KEY, _ROLLUP_VALUES)


# Stored tables: schema, partition column, and how several versions are merged into one.
TABLES: dict[str, tuple[str, list[str], Callable[[DataFrame], DataFrame]]] = {
    "sums": (rollup.SUMS_SCHEMA, ["recordered_date"], rollup.merged_sums),
    "aligned": (ROLLUP_VERSIONS, ["recordered_date"], newest_rollup),
    "control": (CONTROL_VERSIONS, ["recordered_date"], newest_control),
    "changes": (CHANGES_SCHEMA, [], lambda rows: rows),
    "ingest": (INGEST_SCHEMA, ["outcome"], lambda rows: rows),
    "records": (RECORDS_SCHEMA, [], lambda rows: rows),
    "detail": (DETAIL_SCHEMA, ["recordered_date"], lambda rows: rows),
    "seen": (offsets.RANGES_SCHEMA, [], offsets.joined_up),
}


def stored(spark: SparkSession, store: ViewStore, table: str, versions: list[Version] | None = None) -> DataFrame:
    """All stored rows of a table, versions not merged."""
    schema, _, _ = TABLES[table]
    return store.read(spark, table, schema, store.versions(spark) if versions is None else versions).drop("version")


def merged(spark: SparkSession, store: ViewStore, versions: list[Version], table: str, level: int) -> list[Version]:
    """The versions with those of one table and level, or lower, merged into one of the next level."""
    chosen = [v for v in versions if v.table == table and v.level <= level]
    if len(chosen) < 2:
        return versions
    _, partitions, merge = TABLES[table]
    made = store.write(merge(stored(spark, store, table, chosen)), table, max(v.batch for v in chosen), *partitions, level=level + 1)
    return [v for v in versions if v not in chosen] + [made]


def _tidied(spark: SparkSession, store: ViewStore, versions: list[Version], merge_every: int) -> list[Version]:
    """Merge a table's versions of one level once ``merge_every`` have gathered, so a row is rewritten a few times at most."""
    for table in {v.table for v in versions}:
        level = 0
        while sum(v.table == table and v.level == level for v in versions) >= max(2, merge_every):
            versions = merged(spark, store, versions, table, level)
            level += 1
    return versions


def _begin(messages: DataFrame, batch_id: int, store: ViewStore, merge_every: int) -> tuple[list[Version], DataFrame]:
    """Versions to go on from, with the batch's offsets among the seen ones, and the batch's records that are new, each once."""
    spark = messages.sparkSession
    before = _tidied(spark, store, store.versions(spark, before=batch_id), merge_every)
    known = [v for v in before if v.table == "seen"]
    own = offsets.ranges_of(messages)
    if known:
        ranges = stored(spark, store, "seen", known)
        messages = offsets.outside(messages, ranges, offsets.extent(messages))
        own = offsets.joined_up(ranges.unionByName(own))
    return [v for v in before if v.table != "seen"] + [store.write(own, "seen", batch_id)], offsets.once(messages)


# ---------------------------------------------------------------- detail and plain records


def add_detail(messages: DataFrame, positions: DataFrame, batch_id: int, store: ViewStore, merge_every: int = MERGE_EVERY) -> None:
    """Decode the new records of a batch and append them to the ingest table."""
    versions, fresh = _begin(messages, batch_id, store, merge_every)
    records = ingest.distinct_records(ingest.decoded(fresh, positions))
    outcome = F.when(F.col("status") == 0, "valid").otherwise("quarantine")
    rows = records.withColumn("reason", ingest.reason(F.col("status"))).withColumn("outcome", outcome)
    store.publish(messages.sparkSession, [*versions, store.write(rows, "ingest", batch_id, "outcome")])


def detail_table(spark: SparkSession, store: ViewStore) -> DataFrame:
    return stored(spark, store, "ingest").filter(F.col("outcome") == "valid").select(*READING_COLUMNS)


def quarantine_table(spark: SparkSession, store: ViewStore) -> DataFrame:
    return stored(spark, store, "ingest").filter(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


def add_records(messages: DataFrame, batch_id: int, store: ViewStore, merge_every: int = MERGE_EVERY) -> None:
    """Pass the new records of a batch on, each once."""
    versions, fresh = _begin(messages, batch_id, store, merge_every)
    store.publish(messages.sparkSession, [*versions, store.write(fresh, "records", batch_id)])


# ---------------------------------------------------------------- rollup, control, changes


def _sums(messages: DataFrame, positions: DataFrame, batch_id: int, store: ViewStore, merge_every: int) -> list[Version]:
    """Versions with the sums of the batch's new readings as the last one."""
    versions, fresh = _begin(messages, batch_id, store, merge_every)
    sums = rollup.sums_of_records(ingest.decoded(fresh, positions))
    return [*versions, store.write(sums, "sums", batch_id, "recordered_date")]


def add_readings(messages: DataFrame, positions: DataFrame, batch_id: int, store: ViewStore, merge_every: int = MERGE_EVERY) -> None:
    """Add the new readings of a batch to the stored rollup; earlier records are not read."""
    store.publish(messages.sparkSession, _sums(messages, positions, batch_id, store, merge_every))


def add_and_expire(
    messages: DataFrame, positions: DataFrame, batch_id: int, store: ViewStore, oldest: date, merge_every: int = MERGE_EVERY
) -> None:
    """Add a batch to the stored rollup and detail, then delete the detail of event dates before ``oldest``.

    The rollup needs no detail to take in later readings, so it stays exact for
    deleted dates too. Readings without an event time are kept.
    """
    spark = messages.sparkSession
    versions, fresh = _begin(messages, batch_id, store, merge_every)
    readings = ingest.valid_readings(ingest.distinct_records(ingest.decoded(fresh, positions)))
    detail = store.write(readings.withColumn("recordered_date", utc_date(F.col("timestamp"))), "detail", batch_id, "recordered_date")
    sums = rollup.minute_sums(stored(spark, store, "detail", [detail]).select(*READING_COLUMNS))
    versions = [*versions, detail, store.write(sums, "sums", batch_id, "recordered_date")]
    store.publish(spark, versions)
    store.drop_days(spark, "detail", versions, oldest)


def _same_minute(minutes: DataFrame, *extra: str) -> tuple[DataFrame, F.Column]:
    """Vehicle minutes under other names, and the condition that a row belongs to one of them."""
    renamed = minutes.select(*[F.col(c).alias(f"_t_{c}") for c in ["vehicle", *MINUTE_KEYS]], *extra)
    cond = F.col("vehicle").eqNullSafe(F.col("_t_vehicle"))
    for c in MINUTE_KEYS:
        cond = cond & (F.col(c) == F.col(f"_t_{c}"))
    return renamed, cond


def _on_minutes(rows: DataFrame, minutes: DataFrame) -> DataFrame:
    """The rows of the given vehicle minutes, each minute's in one place, so that grouping by sensor and by minute shuffles them once."""
    return rows.join(*_same_minute(minutes), "left_semi").repartition("vehicle", *MINUTE_KEYS)


def _before_and_after(versions: DataFrame, batch_id: int) -> DataFrame:
    """The control rows that follow from a batch, as structs: ``after``, and ``before`` as of the batches before it (null for a new row).

    ``versions`` are the stored rollup rows of the vehicle minutes that the batch touched.
    """
    values, batch = F.struct(*_ROLLUP_VALUES), F.col("batch_id")
    paired = versions.groupBy(*ROLLUP_KEY).agg(
        F.max_by(values, F.when(batch == batch_id, batch)).alias("now"), F.max_by(values, F.when(batch < batch_id, batch)).alias("before")
    )
    rows = align.align_positions(paired.select(*ROLLUP_KEY, "now.*", "before"), "before")
    known = reduce(and_, [F.col(f"{code}.before").isNotNull() for _, code in POSITIONS])
    before = F.when(known, F.struct(*align.control_columns("before.")))
    return rows.select(F.struct(*align.control_columns()).alias("after"), before.alias("before"))


def _changes(rows: DataFrame, batch_id: int) -> DataFrame:
    """The new and the revised ones among control rows, as JSON."""
    as_json = [F.to_json(c, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias(c) for c in ("before", "after")]
    return rows.filter(~F.col("before").eqNullSafe(F.col("after"))).select(F.lit(batch_id).cast("bigint").alias("batch_id"), *as_json)


def update_views(messages: DataFrame, positions: DataFrame, batch_id: int, store: ViewStore, merge_every: int = MERGE_EVERY) -> None:
    """Add a batch of topic records to rollup, control table and change feed. A repeated batch changes nothing."""
    spark = messages.sparkSession
    versions = _sums(messages, positions, batch_id, store, merge_every)
    touched = stored(spark, store, "sums", versions[-1:]).filter(F.col("recordered_date").isNotNull()).select("vehicle", *MINUTE_KEYS).distinct()
    # The days a batch touches limit what is read of the stored tables.
    dates = store.days(spark, versions[-1])
    if dates:
        in_days, batch = F.col("recordered_date").isin(dates), F.lit(batch_id).cast("bigint").alias("batch_id")
        minutes = _on_minutes(stored(spark, store, "sums", versions).filter(in_days), touched)
        now = rollup.rollup_from_sums(rollup.merged_sums(minutes)).select("*", batch)
        versions = [*versions, store.write(now, "aligned", batch_id, "recordered_date")]
        rows = _before_and_after(_on_minutes(stored(spark, store, "aligned", versions).filter(in_days), touched), batch_id)
        control = store.write(rows.select("after.*", batch), "control", batch_id, "recordered_date")
        versions = [*versions, control, store.write(_changes(rows, batch_id), "changes", batch_id)]
    store.publish(spark, versions)


def rollup_table(spark: SparkSession, store: ViewStore, *extra: str) -> DataFrame:
    """The minute rollup as of the last batch."""
    return rollup.rollup_from_sums(rollup.merged_sums(stored(spark, store, "sums")), *extra)


def control_table(spark: SparkSession, store: ViewStore) -> DataFrame:
    """The control table as of the last batch.

    A batch stores all control rows of the vehicle minutes it touches, so those
    of earlier batches are out of date there. Only the minutes stored more than
    once are looked up; the control rows stay where they are read.
    """
    rows = stored(spark, store, "control")
    times = rows.groupBy("vehicle", *MINUTE_KEYS).agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last"))
    revised, same = _same_minute(times.filter(F.col("_first") < F.col("_last")), "_last")
    return rows.join(revised, same & (F.col("batch_id") < F.col("_last")), "left_anti").select(*CONTROL_COLUMNS)


def change_feed(spark: SparkSession, store: ViewStore) -> DataFrame:
    return stored(spark, store, "changes")


def compact_rollup(spark: SparkSession, store: ViewStore) -> DataFrame:
    """Rewrite the stored rollup with one version per sensor minute.

    Readers see the same rows before and after. Returns the rollup with
    ``removed``, the number of earlier versions of a row that were dropped.
    """
    versions = store.versions(spark)
    compacted = merged(spark, store, versions, "sums", max((v.level for v in versions), default=0))
    store.publish(spark, compacted)
    rows = rollup.rollup_from_sums(stored(spark, store, "sums"), "removed")
    return rows if compacted != versions else rows.withColumn("removed", F.lit(0).cast("bigint"))


def register_views(spark: SparkSession, store: ViewStore) -> None:
    """Point the views ``servo_rollup`` and ``servo_sys_info_agg`` at the current state."""
    rollup_table(spark, store).createOrReplaceTempView("servo_rollup")
    control_table(spark, store).createOrReplaceTempView("servo_sys_info_agg")


def register_detail(spark: SparkSession, store: ViewStore) -> None:
    """Point the views ``servo_detail`` and ``servo_quarantine`` at the current state."""
    detail_table(spark, store).createOrReplaceTempView("servo_detail")
    quarantine_table(spark, store).createOrReplaceTempView("servo_quarantine")


# ---------------------------------------------------------------- standing queries


def _start(messages: DataFrame, store: ViewStore, name: str, trigger: dict | None, update: Callable[[DataFrame, int], None], after: Callable[[], None]) -> StreamingQuery:
    configure(messages.sparkSession)

    def run(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id)
        after()

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", store.checkpoint(name))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_detail(messages: DataFrame, positions: DataFrame, store: ViewStore, trigger: dict | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the detail and quarantine tables current from a stream of topic records."""
    session = messages.sparkSession
    return _start(messages, store, "detail", trigger, lambda batch, n: add_detail(batch, positions, n, store, merge_every), lambda: register_detail(session, store))


def change_messages(changes: DataFrame) -> DataFrame:
    """Change rows as unkeyed UTF-8 JSON messages for the topic of the control table."""
    value = F.to_json(F.struct("batch_id", "before", "after"), {"ignoreNullFields": "false"})
    return changes.select(F.lit(f"{TOPIC_PREFIX}agg").alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def start_views(
    messages: DataFrame, positions: DataFrame, store: ViewStore, trigger: dict | None = None, merge_every: int = MERGE_EVERY,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Maintain rollup, control table and change feed from a stream of topic records, readable by name throughout.

    ``publish`` gets the change messages (topic, key, value) of each batch, for
    a broker say (``topics.write_kafka``). They are sent before the batch ends,
    so a batch that runs again sends them again.
    """
    session = messages.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        update_views(batch, positions, batch_id, store, merge_every)
        if publish:
            now = [v for v in store.versions(session) if v.table == "changes" and v.batch == batch_id]
            publish(change_messages(stored(session, store, "changes", now)))

    return _start(messages, store, "views", trigger, update, lambda: register_views(session, store))


def start_records(messages: DataFrame, store: ViewStore, trigger: dict | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Pass a stream of topic records on without copies."""
    return _start(messages, store, "records", trigger, lambda batch, n: add_records(batch, n, store, merge_every), lambda: None)
