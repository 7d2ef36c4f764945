"""Jobs that join telemetry with the fleet registry and the inspection log.

Registry lookups are point-in-time: a control row gets the registration in
force at its minute. Registrations of one drone key are turned into
validity intervals first (a window over that key's few registrations), so
each control row matches at most one interval and no "latest per row"
aggregation over the large side is needed. The inspection lookups use an
as-of scan in hour buckets (``operators.sequence``) instead of joining each
inspection with a vehicle's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import gaps
from ..functions.timebuckets import epoch_minute, start_of_bucket
from ..operators import history, sequence
from ..schemas import CONTROL_KEY, ID_COLUMNS, MINUTE_KEYS, PAIR_NAMES, POSITIONS, gap_column
from ..sources import tables
from . import telemetry

SPEED_ALERT = 10.0

# Independent statements of two registry results in plain SQL (DuckDB dialect).
VEHICLE_REGISTRY_CONFLICTS_SQL = """
SELECT drone_key, count(*) AS registrations, list_sort(list(drone_id)) AS drone_ids,
       min(commissioned_at) AS first_commissioned, max(commissioned_at) AS last_commissioned
FROM drones
GROUP BY drone_key
HAVING count(*) >= 2
"""

UNKNOWN_VEHICLE_KEYS_SQL = """
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS vehicle
    FROM servo_messages
    WHERE key IS NOT NULL AND topic IN (SELECT topic FROM servo_positions)
)
SELECT vehicle, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM records
WHERE vehicle NOT IN (SELECT drone_key FROM drones)
GROUP BY vehicle
"""


def registration_intervals(drones: DataFrame) -> DataFrame:
    """Per registration: the interval [valid_from, valid_to) in which it is the one in force.

    The registration in force at time t is the one of its key with the
    latest commissioned_at at or before t, the larger drone_id breaking
    ties; ``valid_to`` is the next registration's commissioned_at (null for
    the last), so tied registrations other than the winner get an empty
    interval.
    """
    w = Window.partitionBy("drone_key").orderBy("commissioned_at", "drone_id")
    return drones.select(
        "drone_key",
        "drone_id",
        "model",
        "site",
        F.col("commissioned_at").alias("valid_from"),
        F.lead("commissioned_at").over(w).alias("valid_to"),
    )


def enrich_control(control: DataFrame, drones: DataFrame) -> DataFrame:
    """Control rows with the drone_id, model and site of the registration in force at their minute."""
    intervals = registration_intervals(drones)
    rows = control.withColumn("_minute_start", start_of_bucket(*[F.col(c) for c in MINUTE_KEYS]))
    cond = (
        (F.col("vehicle") == F.col("drone_key"))
        & (F.col("valid_from") <= F.col("_minute_start"))
        & (F.col("valid_to").isNull() | (F.col("_minute_start") < F.col("valid_to")))
    )
    return rows.join(intervals, cond, "left").drop("drone_key", "valid_from", "valid_to", "_minute_start")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    control = telemetry.control_of(telemetry.readings(spark, root))
    return enrich_control(control, tables.drones(spark, root))


def registry_enriched_control(spark: SparkSession, root: str) -> DataFrame:
    """Every control row with the drone registration in force at that minute."""
    return _enriched(spark, root).select(*CONTROL_KEY, "drone_id", "model", "site")


def site_daily_summary(spark: SparkSession, root: str, speed_limit: float = SPEED_ALERT) -> DataFrame:
    """Per home site and day: active vehicles, aligned minutes, mean worst speed gap and alert rows."""
    from ..schemas import SPEED_GAPS

    e = _enriched(spark, root)
    site_norm = F.coalesce(F.lower(F.trim(F.col("site"))), F.lit("unknown"))
    return e.groupBy(site_norm.alias("site_norm"), "recordered_date").agg(
        F.countDistinct("vehicle").alias("vehicles"),
        F.count(F.lit(1)).alias("control_rows"),
        F.avg(gaps.max_speed_gap().cast("double")).alias("mean_max_speed_gap"),
        F.count(F.when(gaps.any_above(SPEED_GAPS, speed_limit), 1)).alias("alert_rows"),
    )


def model_pair_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per airframe model and position pair: rows, mean and largest speed gap."""
    e = _enriched(spark, root)
    entries = [F.struct(F.lit(p).alias("pair"), F.col(gap_column(p, "speed")).alias("gap")) for p in PAIR_NAMES]
    long = e.select(F.coalesce(F.col("model"), F.lit("unknown")).alias("model_name"), F.inline(F.array(*entries)))
    return long.filter(F.col("gap").isNotNull()).groupBy("model_name", "pair").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("gap").cast("double")).alias("mean_speed_gap"),
        F.max("gap").alias("max_speed_gap"),
    )


def inspection_vehicles(inspections: DataFrame, drones: DataFrame) -> DataFrame:
    """Inspections with the drone key (vehicle) of the inspected drone; null when unregistered."""
    keys = drones.select(F.col("drone_id").alias("_drone_id"), F.col("drone_key").alias("vehicle"))
    return inspections.join(keys, F.col("drone_id") == F.col("_drone_id"), "left").drop("_drone_id")


def last_control_before_inspection(spark: SparkSession, root: str) -> DataFrame:
    """For each inspection, the inspected drone's latest control row at or before the inspection."""
    control = telemetry.control_of(telemetry.readings(spark, root))
    insp = inspection_vehicles(tables.inspections(spark, root), tables.drones(spark, root))
    minute = start_of_bucket(*[F.col(c) for c in MINUTE_KEYS])
    events = control.select("vehicle", minute.alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("inspection_id")).union(
        insp.filter(F.col("vehicle").isNotNull()).select(
            "vehicle", F.col("inspected_at").alias("t"), F.lit(1).alias("kind"), "inspection_id"
        )
    )
    events = events.withColumn("_control_t", F.when(F.col("kind") == 0, F.col("t")))
    scanned = sequence.running_max(
        events, ["vehicle"], ["t", "kind"], F.floor(epoch_minute(F.col("t")) / 60), "_control_t", "latest_minute"
    )
    found = scanned.filter((F.col("kind") == 1) & F.col("latest_minute").isNotNull()).select(
        F.col("vehicle").alias("_v"), F.col("inspection_id").alias("_i"), "latest_minute"
    )
    rows = control.withColumn("_m", minute)
    candidates = found.join(rows, (F.col("_v") == F.col("vehicle")) & (F.col("latest_minute") == F.col("_m")), "inner")
    order = [F.col(c).asc_nulls_first() for c in ID_COLUMNS]
    best = candidates.withColumn("_rank", F.row_number().over(Window.partitionBy("_i").orderBy(*order))).filter(
        F.col("_rank") == 1
    )
    picked = best.select(
        F.col("_i").alias("inspection_id"),
        "vehicle",
        *MINUTE_KEYS,
        *ID_COLUMNS,
        "total_iterruption_count",
        gaps.max_speed_gap().alias("max_speed_gap"),
    )
    return insp.select("inspection_id").join(picked, "inspection_id", "left")


def readings_outside_service(spark: SparkSession, root: str) -> DataFrame:
    """Readings of registered drones taken when no registration of that key was in service."""
    r = telemetry.readings(spark, root).filter(F.col("vehicle").isNotNull() & F.col("timestamp").isNotNull())
    d = tables.drones(spark, root).select("drone_key", "commissioned_at", "retired_at")
    registered = r.join(d.select("drone_key").distinct(), F.col("vehicle") == F.col("drone_key"), "left_semi")
    in_service = (
        (F.col("vehicle") == F.col("drone_key"))
        & (F.col("timestamp") >= F.col("commissioned_at"))
        & (F.col("retired_at").isNull() | (F.col("timestamp") < F.col("retired_at")))
    )
    outside = registered.join(d, in_service, "left_anti")
    return outside.select("topic", "partition", "offset", "vehicle", "timestamp")


def vehicle_registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Drone keys registered more than once."""
    d = tables.drones(spark, root)
    return d.groupBy("drone_key").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.array_sort(F.collect_list("drone_id")).alias("drone_ids"),
        F.min("commissioned_at").alias("first_commissioned"),
        F.max("commissioned_at").alias("last_commissioned"),
    ).filter(F.col("registrations") >= 2)


def unknown_vehicle_keys(spark: SparkSession, root: str) -> DataFrame:
    """Message keys of the reading topics that match no registered drone, with their traffic."""
    from ..functions.payload import utf8_or_replaced

    m = tables.servo_messages(spark, root).filter(F.col("key").isNotNull())
    keyed = m.select("topic", "partition", "offset", "timestamp", utf8_or_replaced(F.col("key")).alias("vehicle"))
    unknown = keyed.join(tables.drones(spark, root).select("drone_key"), F.col("vehicle") == F.col("drone_key"), "left_anti")
    records = unknown.groupBy("vehicle", "topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return records.groupBy("vehicle").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def normalized_position(position) -> F.Column:
    """Position text trimmed, lower-cased, spaces to underscores; null unless one of the four."""
    norm = F.regexp_replace(F.lower(F.trim(position)), " ", "_")
    return F.when(norm.isin(*[name for name, _ in POSITIONS]), norm)


def finite_value(c: F.Column) -> F.Column:
    """The value where it is a finite number, else null."""
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


# Speeds are squared relative to a usual one, which keeps their spread exact.
USUAL_SPEED = 60.0


def reading_measures(readings: DataFrame) -> DataFrame:
    """Per reading, the terms whose sums give counts, means and spread of a servo's history."""
    speed, momentum, count = finite_value(F.col("average_angle_speed")), finite_value(F.col("average_angle_momentum")), F.col("iterruption_count")
    known = lambda c: F.when(c.isNotNull(), 1).otherwise(0)
    return readings.select(
        "vehicle", F.col("position").alias("position_norm"), "timestamp", F.col("timestamp").alias("last_reading"),
        F.lit(1).alias("readings"), known(count).alias("count_n"), count.cast("bigint").alias("count_sum"),
        known(speed).alias("speed_n"), (speed - USUAL_SPEED).alias("speed_sum"), ((speed - USUAL_SPEED) * (speed - USUAL_SPEED)).alias("speed_squares"),
        known(momentum).alias("momentum_n"), momentum.alias("momentum_sum"),
    )


MEASURES = ["readings", "count_n", "count_sum", "speed_n", "speed_sum", "speed_squares", "momentum_n", "momentum_sum"]


def history_means(prefix: str = "") -> list[F.Column]:
    """mean_count, mean_speed, speed_stddev (sample) and mean_momentum from summed measures; null without values."""
    c = lambda name: F.col(prefix + name)
    spread = F.greatest(c("speed_squares") - c("speed_sum") * c("speed_sum") / c("speed_n"), F.lit(0.0))
    return [
        F.try_divide(c("count_sum"), c("count_n")).alias("mean_count"),
        (F.try_divide(c("speed_sum"), c("speed_n")) + USUAL_SPEED).alias("mean_speed"),
        F.when(c("speed_n") > 1, F.sqrt(spread / (c("speed_n") - 1))).alias("speed_stddev"),
        F.try_divide(c("momentum_sum"), c("momentum_n")).alias("mean_momentum"),
    ]


def inspection_features(spark: SparkSession, root: str) -> DataFrame:
    """Per inspection: statistics of the inspected servo's readings before the inspection time, from running sums."""
    insp = tables.inspections(spark, root).select("inspection_id", "drone_id", normalized_position(F.col("position")).alias("position_norm"), "inspected_at")
    lookups = inspection_vehicles(insp, tables.drones(spark, root)).filter(F.col("vehicle").isNotNull() & F.col("position_norm").isNotNull())
    totals = history.totals_before(
        reading_measures(telemetry.readings(spark, root)), lookups, ["vehicle", "position_norm"], "timestamp", "inspected_at",
        ["inspection_id", "vehicle"], MEASURES, ("last_reading",),
    )
    per_inspection = totals.groupBy(F.col("inspection_id").alias("_i")).agg(*[F.sum(c).alias(c) for c in MEASURES], F.max("last_reading").alias("last_reading"))
    joined = insp.join(per_inspection, F.col("inspection_id") == F.col("_i"), "left")
    return joined.select(
        "inspection_id", "drone_id", "position_norm", "inspected_at",
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"), *history_means(), "last_reading",
    )


def gap_fault_evidence(spark: SparkSession, root: str, thresholds: int = 10) -> DataFrame:
    """Does disagreement reveal faulty servos? Precision and recall of speed-gap thresholds 0.50, 1.00, ... against inspections.

    An inspection's evidence is the mean speed gap between its servo and the
    other three in all earlier minutes; inspections without any are left out.
    """
    control = telemetry.control_of(telemetry.readings(spark, root))
    ended = start_of_bucket(*[F.col(c) for c in MINUTE_KEYS]) + F.expr("INTERVAL 1 MINUTE")
    own = lambda code: F.array_compact(F.array(*[F.col(gap_column(p, "speed")) for p in PAIR_NAMES if code in p.split("_")]))
    sides = [F.struct(F.lit(name).alias("position_norm"), own(code).alias("gaps")) for name, code in POSITIONS]
    long = control.select("vehicle", ended.alias("ended"), F.inline(F.array(*sides)))
    total = F.aggregate("gaps", F.lit(0).cast("decimal(18,2)"), lambda a, b: (a + b).cast("decimal(18,2)"))
    measured = long.select("vehicle", "position_norm", "ended", total.alias("gap_sum"), F.size("gaps").alias("gap_count")).filter(F.col("gap_count") > 0)
    insp = tables.inspections(spark, root).select("inspection_id", "drone_id", normalized_position(F.col("position")).alias("position_norm"), "inspected_at", "servo_fault")
    lookups = inspection_vehicles(insp, tables.drones(spark, root).select("drone_id", "drone_key").distinct()).filter(F.col("vehicle").isNotNull() & F.col("position_norm").isNotNull())
    totals = history.totals_before(measured, lookups, ["vehicle", "position_norm"], "ended", "inspected_at", ["inspection_id", "vehicle", "servo_fault"], ["gap_sum", "gap_count"], inclusive=True)
    evidence = totals.groupBy("inspection_id", "servo_fault").agg(F.sum("gap_sum").alias("gap_sum"), F.sum("gap_count").alias("gap_count"))
    faulty = F.col("servo_fault") == 1
    limits = [f"{k / 2:.2f}" for k in range(1, thresholds + 1)]
    above = lambda limit: F.col("gap_sum") > F.lit(limit).cast("decimal(11,2)") * F.col("gap_count").cast("decimal(20,0)")
    counted = evidence.agg(
        F.count(F.lit(1)).alias("inspections"), F.count(F.when(faulty, 1)).alias("faulty"),
        *[F.count(F.when(above(x), 1)).alias(f"flagged_{k}") for k, x in enumerate(limits)],
        *[F.count(F.when(above(x) & faulty, 1)).alias(f"hits_{k}") for k, x in enumerate(limits)],
    )
    rows = [F.struct(F.lit(x).cast("decimal(11,2)").alias("threshold"), F.col(f"flagged_{k}").alias("flagged"), F.col(f"hits_{k}").alias("hits")) for k, x in enumerate(limits)]
    return counted.select("inspections", "faulty", F.inline(F.array(*rows))).select(
        "threshold", "inspections", "faulty", "flagged", "hits",
        F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "faulty").alias("recall"),
    )
