"""Turn raw topic records into typed readings and quarantined records.

``parse_records`` is a narrow, per-row projection: it never shuffles, so it
runs where the records are read and only the small typed columns travel on.

Copies of a record (same topic, partition and offset) are identical rows;
``distinct_records`` collapses them with a hash aggregation that groups on
the coordinates and the columns copies share. The split into valid readings
and quarantine happens after that aggregation, on its aggregated status
code. This order matters for the plan: a filter on a column computed by the
parse would be pushed down into the parse projections by the optimizer and
would re-evaluate the JSON parse once per use, whereas a filter on an
aggregate's result stays above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from ..schemas import COORDINATES, READING_COLUMNS

# Quarantine reasons, in the order they are tested; the first that applies
# wins. A record's status is 0 when valid, else the 1-based index of its reason.
REASONS = ["empty", "not_utf8", "not_json", "not_object", "bad_field"]
BAD_FIELD = 1 + REASONS.index("bad_field")

FIELD_COLUMNS = ["id", "iterruption_count", "average_angle_speed", "average_angle_momentum", "timestamp"]
_MEASURES = ["iterruption_count", "average_angle_speed", "average_angle_momentum", "timestamp"]


def position_topics(positions: DataFrame) -> DataFrame:
    """(topic, position) of the four servo topics."""
    return positions.select("topic", "position")


def spread(records: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    Decoding is CPU-bound. A large input already arrives in many splits, so
    this is a no-op there; a small input stored as a few unsplittable Parquet
    row groups is hashed on its coordinates over every slot before the parse
    instead of being decoded by one task (hashing, unlike round-robin, needs
    no sort to stay deterministic when a task is retried).
    """
    if records.isStreaming:
        return records
    slots = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < slots:
        return records.repartition(slots, *COORDINATES)
    return records


def parse_records(messages: DataFrame, positions: DataFrame, keep_good_fields: bool = False) -> DataFrame:
    """Decode and type every record row on a position topic.

    Output columns: topic, partition, offset, broker_time, position, vehicle,
    status (0 valid, else the index of the first failing reason), value (raw
    bytes, kept only for invalid records) and the five reading fields (null
    unless valid). With ``keep_good_fields``, a record that fails for single
    bad fields keeps its others. Record copies are not removed here.
    """
    return decoded(spread(messages), positions, keep_good_fields)


def decoded(messages: DataFrame, positions: DataFrame, keep_good_fields: bool = False) -> DataFrame:
    """:func:`parse_records` for records that lie in enough partitions."""
    records = messages.join(position_topics(positions), "topic", "inner")
    stage = records.select(
        *COORDINATES,
        F.col("timestamp").alias("broker_time"),
        "position",
        P.utf8_or_replaced(F.col("key")).alias("vehicle"),
        "value",
        P.utf8_text(F.col("value")).alias("_text"),
    )
    stage = stage.withColumn("_envelope", P.json_envelope(F.col("_text")))
    stage = stage.select(
        "*",
        P.holds_one_json_value(F.col("_envelope")).alias("_one_value"),
        *P.field_parts(F.col("_envelope"), base="$[0]"),
    ).drop("_envelope")
    fields = P.typed_fields()
    stage = stage.select(
        *COORDINATES,
        "broker_time",
        "position",
        "vehicle",
        "value",
        "_text",
        "_one_value",
        *[value.alias(name) for name, value in fields.items()],
        *[P.absent(F.col(f"_{name}_kind")).alias(f"_{name}_absent") for name in fields],
    )
    status = (
        F.when(P.is_empty(F.col("value")), 1)
        .when(F.col("_text").isNull(), 2)
        .when(~F.coalesce(F.col("_one_value"), F.lit(False)), 3)
        .when(~P.starts_as_object(F.col("_text")), 4)
        .when(~_all([F.col(f"_{name}_absent") | F.col(name).isNotNull() for name in fields]), 5)
        .otherwise(0)
    )
    stage = stage.withColumn("status", status)
    valid = F.col("status") == 0
    readable = F.col("status").isin(0, BAD_FIELD) if keep_good_fields else valid
    return stage.select(
        *COORDINATES,
        "broker_time",
        "position",
        "vehicle",
        "status",
        F.when(~valid, F.col("value")).alias("value"),
        *[F.when(readable, F.col(name)).alias(name) for name in fields],
    )


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def reason(status: Column) -> Column:
    """Reason text of a status code; null for a valid record."""
    out = None
    for code, text in enumerate(REASONS, start=1):
        out = F.when(status == code, text) if out is None else out.when(status == code, text)
    return out


def distinct_records(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), copies being identical rows.

    Groups on the coordinates plus the columns every copy shares; ``keys``
    adds columns the caller's partitioning is built on (they must also be
    equal across copies), so the aggregation reuses that partitioning.
    Measures are carried with ``max``, which is exact for identical copies.
    """
    keys = list(keys or [])
    present = set(records.columns)
    shared = [c for c in ("broker_time", "position", "vehicle", "id", "value") if c in present and c not in keys]
    measures = [c for c in _MEASURES if c in present and c not in keys]
    return records.groupBy(*keys, *COORDINATES, *shared).agg(
        F.max("status").alias("status"), *[F.max(c).alias(c) for c in measures]
    )


def valid_readings(records: DataFrame) -> DataFrame:
    """Typed readings of the valid records, in the detail table's columns.

    Apply to the output of ``distinct_records`` (see the module notes).
    """
    return records.filter(F.col("status") == 0).select(*READING_COLUMNS)


def quarantine(records: DataFrame) -> DataFrame:
    """Invalid records with the first reason they fail and their raw value."""
    return records.filter(F.col("status") > 0).select(*COORDINATES, reason(F.col("status")).alias("reason"), "value")
