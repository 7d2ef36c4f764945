"""Data-quality jobs over the raw topic records: copies, retries, lost offsets, schema drift.

Each job works on the raw records and their coordinates, not the parsed
readings, so it sees exactly what the topics hold. Conditional rows (a
record that holds a JSON object, a timestamp that is a string) are emitted
by exploding a zero-or-one element array rather than by a filter: a filter
on a parsed value would be pushed down into the parse and re-run it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions import payload as P
from ..functions.timebuckets import utc_date
from ..operators import sequence
from ..schemas import COORDINATES, INGEST_SCHEMA
from ..sources import tables
from . import telemetry

HEAVY_SHARE = 0.05
HEAVY_FLOOR = 0.04

# Independent statements of three results in plain SQL (DuckDB dialect), over
# the raw tables registered as views under their own names.
RECORD_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM servo_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

PAYLOAD_RETRIES_SQL = """
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value
    FROM servo_messages
    WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT topic, value, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM records
GROUP BY topic, value
HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH present AS (
    SELECT DISTINCT topic, "partition", "offset" FROM servo_messages
    UNION
    SELECT DISTINCT topic, "partition", "offset" FROM demo_messages
), ordered AS (
    SELECT topic, "partition", "offset",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
    FROM present
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM ordered
WHERE prev IS NOT NULL AND "offset" - prev > 1
"""


def record_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records (topic, partition, offset) that appear as more than one row, with their number of copies."""
    m = tables.servo_messages(spark, root)
    return m.groupBy(*COORDINATES).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def payload_retries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads sent more than once as distinct records of a topic (producer retries).

    Two passes keep the shuffle small: first only (topic, payload hash,
    coordinates) travel, to find hashes shared by several records; then
    only the payloads of those candidates are grouped byte-exactly.
    """
    m = tables.servo_messages(spark, root).filter(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    hashed = m.select(*COORDINATES, "timestamp", "value", F.xxhash64("value").alias("_h"))
    candidates = (
        hashed.groupBy("topic", "_h").agg(F.countDistinct("partition", "offset").alias("_n")).filter(F.col("_n") >= 2)
    ).select("topic", "_h")
    shared = hashed.join(candidates, ["topic", "_h"], "left_semi")
    records = shared.groupBy("topic", "value", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return records.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).filter(F.col("records") >= 2)


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing between the first and last record of each topic partition."""
    both = tables.servo_messages(spark, root).select("topic", "partition", "offset").union(
        tables.demo_messages(spark, root).select("topic", "partition", "offset")
    )
    present = both.distinct()
    bucket = F.floor(F.col("offset") / F.lit(1 << 20))
    seq = sequence.with_previous(present, ["topic", "partition"], ["offset"], bucket, ["offset"])
    gaps = seq.filter(F.col("prev_offset").isNotNull() & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def _documents(messages: DataFrame) -> DataFrame:
    """Coordinates and JSON document of every record row holding exactly one JSON object (else null doc)."""
    stage = messages.select(*COORDINATES, P.utf8_text(F.col("value")).alias("_text"))
    stage = stage.withColumn("_envelope", P.json_envelope(F.col("_text")))
    is_object = P.holds_one_json_value(F.col("_envelope")) & P.starts_as_object(F.col("_text"))
    return stage.select(*COORDINATES, F.when(is_object, P.json_document(F.col("_envelope"))).alias("doc"))


def field_presence_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and top-level field name: records holding the field, and how many hold JSON null."""
    docs = _documents(tables.servo_messages(spark, root))
    fields = docs.lateralJoin(spark.tvf.variant_explode(F.col("doc").outer())).select(
        *COORDINATES, F.col("key").alias("field"), F.is_variant_null(F.col("value")).alias("is_null")
    )
    per_record = fields.groupBy("topic", "field", "partition", "offset").agg(F.max("is_null").alias("is_null"))
    return per_record.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("is_null"), 1)).alias("with_null")
    )


def timestamp_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: the textual shapes of the timestamp field (digits as 9) and their last six characters."""
    docs = _documents(tables.servo_messages(spark, root))
    ts = P.field(F.col("doc"), "timestamp")
    text = F.when(P.json_kind(ts) == "STRING", P.field_text(ts))
    shaped = docs.select(
        *COORDINATES,
        F.explode(
            F.when(
                text.isNotNull(),
                F.array(F.struct(F.regexp_replace(text, "[0-9]", "9").alias("shape"), F.substring(text, -6, 6).alias("offset_text"))),
            )
        ).alias("s"),
    )
    per_record = shaped.groupBy("topic", "partition", "offset").agg(F.max("s").alias("s"))
    return per_record.groupBy("topic", F.col("s.shape").alias("shape"), F.col("s.offset_text").alias("offset_text")).agg(
        F.count(F.lit(1)).alias("records")
    )


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per topic, reason and broker day, with their share of that topic-day's records."""
    path = os.path.join(config.work_dir(spark, "quarantine_summary"), "ingest")
    telemetry.write_ingest(telemetry.parsed_records(spark, root), path)
    records = spark.read.schema(INGEST_SCHEMA).parquet(path).select("topic", "reason", utc_date(F.col("broker_time")).alias("day"))
    totals = records.groupBy(F.col("topic").alias("_t"), F.col("day").alias("_d")).agg(F.count(F.lit(1)).alias("_all"))
    bad = records.filter(F.col("reason").isNotNull()).groupBy("topic", "reason", "day").agg(F.count(F.lit(1)).alias("records"))
    joined = bad.join(totals, (F.col("topic") == F.col("_t")) & (F.col("day") == F.col("_d")), "inner")
    return joined.select("topic", "reason", "day", "records", (F.col("records") / F.col("_all")).alias("share"))


def heavy_hitter_vehicles(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Vehicles sending at least five percent of all records, counted in one bounded-memory pass.

    Each vehicle's distinct records are estimated with a HyperLogLog sketch
    (fixed size per vehicle, merged map-side), so repeated copies of a record
    count once and no record coordinates are shuffled. N is the sum of the
    vehicles' estimates. Vehicles are kept above a threshold halfway between
    the four and five percent marks, which absorbs the sketch error.
    """
    from ..functions.payload import utf8_or_replaced

    m = tables.servo_messages(spark, root)
    per_vehicle = m.groupBy(utf8_or_replaced(F.col("key")).alias("vehicle")).agg(
        F.approx_count_distinct(F.struct(*COORDINATES), 0.01).alias("est_records")
    )
    total = per_vehicle.agg(F.sum("est_records")).scalar()
    threshold = (share + HEAVY_FLOOR) / 2
    return per_vehicle.filter(F.col("est_records") >= total * F.lit(threshold)).select("vehicle", "est_records")


def sensor_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, position and arrival day: records, valid readings, quarantine share, out-of-range readings, ids.

    Days are UTC dates of the broker time, the only time every record has,
    so valid and quarantined records of a day add up to all its records.
    One pass over the written ingest table, one aggregation per servo day.
    """
    from .sensors import COUNT_RANGE, MOMENTUM_RANGE, SPEED_RANGE, _out_of_range

    path = os.path.join(config.work_dir(spark, "sensor_health_daily"), "ingest")
    telemetry.write_ingest(telemetry.parsed_records(spark, root), path)
    records = spark.read.schema(INGEST_SCHEMA).parquet(path)
    valid = F.col("outcome") == "valid"
    out_of_range = (
        _out_of_range(F.col("iterruption_count"), *COUNT_RANGE)
        | _out_of_range(F.col("average_angle_speed"), *SPEED_RANGE)
        | _out_of_range(F.col("average_angle_momentum"), *MOMENTUM_RANGE)
    )
    per_day = records.groupBy("vehicle", "position", utc_date(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(valid, 1)).alias("valid_readings"),
        F.count(F.when(~valid, 1)).alias("quarantined"),
        F.count(F.when(valid & out_of_range, 1)).alias("out_of_range_readings"),
        F.countDistinct(F.when(valid, F.col("id"))).alias("sensor_ids"),
    )
    return per_day.withColumn("quarantine_share", F.col("quarantined") / F.col("records")).select(
        "vehicle", "position", "day", "records", "valid_readings", "quarantined", "quarantine_share",
        "out_of_range_readings", "sensor_ids",
    )
