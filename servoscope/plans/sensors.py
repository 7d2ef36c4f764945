"""Jobs over the detail table of valid readings: sensor processes, flights and statistics.

Every job reads the written detail table (``telemetry.readings``), so its
filters and column lists reach the Parquet scan. Groups are per sensor
process hour, per vehicle minute or per position and day. Where an order
over a vehicle's whole history is needed (restarts, silences, flights), the
order is computed in hour buckets (``operators.sequence``); no task receives
a hot vehicle's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import gaps
from ..functions.timebuckets import MICROS_PER_MINUTE, epoch_minute, minute_start, start_of_bucket, utc_date, utc_hour
from ..operators import sequence
from ..schemas import COORDINATES, MINUTE_KEYS, PAIRS, POSITIONS, SPEED_GAPS
from . import telemetry

FLIGHT_BREAK_SECONDS = 300
REPORTING_GAP_SECONDS = 10
LATE_SECONDS = 60
SPEED_RANGE = (50.0, 75.0)
MOMENTUM_RANGE = (1.0, 2.0)
COUNT_RANGE = (0, 10)
DRIFT_BASE_DAY = "2026-03-02"


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def _hour_bucket(ts: Column) -> Column:
    return F.floor(epoch_minute(ts) / F.lit(60))


def _readings(spark: SparkSession, root: str, **kw) -> DataFrame:
    return telemetry.readings(spark, root, **kw)


def sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor process (vehicle, position, id): readings, first and last time, minutes, interruptions."""
    r = _readings(spark, root).filter(F.col("id").isNotNull())
    return r.groupBy("vehicle", "position", "id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.countDistinct(epoch_minute(F.col("timestamp"))).alias("minutes"),
        F.sum("iterruption_count").alias("interruptions"),
    )


def id_changes(readings: DataFrame) -> DataFrame:
    """Each reading of a vehicle position whose sensor id differs from that of the reading before.

    Readings are first reduced to one row per minute with its first and last
    reading. Changes between minutes follow from these rows alone; only minutes
    that hold several ids are ordered reading by reading.
    """
    place = ["vehicle", "position"]
    r = readings.filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *place, epoch_minute(F.col("timestamp")).alias("m"), "id", F.struct("timestamp", *COORDINATES, "id").alias("at")
    )
    minutes = r.groupBy(*place, "m").agg(F.min("at").alias("at"), F.max("at").alias("last"), (F.min("id") != F.max("id")).alias("mixed"))
    between = minutes.select(*place, "at", F.lag("last").over(Window.partitionBy(*place).orderBy("m")).alias("before"))
    mixed = minutes.filter("mixed").select(*[F.col(c).alias(f"_{c}") for c in [*place, "m"]])
    same = F.col("vehicle").eqNullSafe(F.col("_vehicle")) & (F.col("position") == F.col("_position")) & (F.col("m") == F.col("_m"))
    inside = r.join(mixed, same, "left_semi").select(*place, "at", F.lag("at").over(Window.partitionBy(*place, "m").orderBy("at")).alias("before"))
    return between.unionByName(inside).filter(F.col("at.id") != F.col("before.id"))


def sensor_restart_events(spark: SparkSession, root: str) -> DataFrame:
    """Each time a vehicle position switches to a new sensor id (a servo restart or a new flight)."""
    return id_changes(_readings(spark, root)).select(
        "vehicle",
        "position",
        F.col("at.timestamp").alias("first_new_time"),
        F.col("at.id").alias("new_id"),
        F.col("before.id").alias("old_id"),
        F.col("before.timestamp").alias("last_old_time"),
    )


def reporting_gaps(spark: SparkSession, root: str, seconds: float = REPORTING_GAP_SECONDS) -> DataFrame:
    """Silences longer than ten seconds between consecutive readings of one sensor process."""
    r = _readings(spark, root).filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    r = r.select("vehicle", "position", "id", "timestamp", *COORDINATES)
    seq = sequence.with_previous(
        r, ["vehicle", "position", "id"], ["timestamp", *COORDINATES], _hour_bucket(F.col("timestamp")), ["timestamp"]
    )
    gap = _seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return seq.filter(F.col("prev_timestamp").isNotNull() & (gap > F.lit(seconds))).select(
        "vehicle",
        "position",
        "id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def flights_of(readings: DataFrame, break_seconds: int = FLIGHT_BREAK_SECONDS) -> DataFrame:
    """Flights of each vehicle: a silence of more than ``break_seconds`` (over a minute) between readings ends one.

    Such a silence can't lie inside a minute, so readings are first reduced to
    one row per vehicle minute, and only these rows are put in order.
    """
    bit = F.lit(0)
    for k, (name, _) in enumerate(POSITIONS):
        bit = F.when(F.col("position") == name, 1 << k).otherwise(bit)
    minutes = readings.filter(F.col("timestamp").isNotNull()).groupBy("vehicle", epoch_minute(F.col("timestamp")).alias("m")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"),
        F.bit_or(bit).alias("positions"), F.collect_set("id").alias("ids"),
    )
    day = F.floor(F.col("m") / F.lit(1440))
    seq = sequence.with_previous(minutes, ["vehicle"], ["m"], day, ["last"])
    begins = F.col("prev_last").isNull() | (_seconds_between(F.col("first"), F.col("prev_last")) > F.lit(break_seconds))
    labelled = sequence.running_max(seq.withColumn("_start", F.when(begins, F.col("first"))), ["vehicle"], ["m"], day, "_start", "flight_start")
    every = (1 << len(POSITIONS)) - 1
    return labelled.groupBy("vehicle", F.col("flight_start").alias("start_time")).agg(
        F.max("last").alias("end_time"),
        F.sum("n").alias("readings"),
        F.bit_count(F.bit_or("positions")).cast("int").alias("positions"),
        F.size(F.array_distinct(F.flatten(F.collect_set("ids")))).cast("bigint").alias("sensor_ids"),
        F.count(F.when(F.col("positions") == every, 1)).alias("complete_minutes"),
    )


def flight_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Cut each vehicle's readings into flights (five minutes of silence end one) and summarise them."""
    return flights_of(_readings(spark, root))


def flight_disagreement_summary(spark: SparkSession, root: str, speed_limit: float = 10.0) -> DataFrame:
    """Per flight: control rows inside its time range, worst gaps and alert rows.

    The time-range join is an equi-join on (vehicle, minute): each flight is
    expanded to the minutes it spans, so no flight is compared with every
    control row of its vehicle.
    """
    readings = _readings(spark, root)
    flights = flights_of(readings)
    control = telemetry.control_of(readings)
    rows = control.select(
        F.col("vehicle").alias("_rv"),
        F.unix_micros(start_of_bucket(*[F.col(c) for c in MINUTE_KEYS])).alias("_rm"),
        gaps.max_speed_gap().alias("row_speed"),
        gaps.max_momentum_gap().alias("row_momentum"),
        gaps.any_above(SPEED_GAPS, speed_limit).alias("alert"),
    )
    first = F.unix_micros(minute_start(F.col("start_time")))
    last = F.unix_micros(F.col("end_time"))
    spans = flights.select(
        "vehicle",
        "start_time",
        F.explode(F.sequence(first, last - F.pmod(last - first, F.lit(MICROS_PER_MINUTE)), F.lit(MICROS_PER_MINUTE))).alias(
            "minute_micros"
        ),
    )
    matched = spans.join(rows, F.col("vehicle").eqNullSafe(F.col("_rv")) & (F.col("minute_micros") == F.col("_rm")), "inner")
    per_flight = matched.groupBy(F.col("vehicle").alias("_fv"), F.col("start_time").alias("_fs")).agg(
        F.count(F.lit(1)).alias("control_rows"),
        F.max("row_speed").alias("max_speed_gap"),
        F.max("row_momentum").alias("max_momentum_gap"),
        F.count(F.when(F.col("alert"), 1)).alias("alert_rows"),
    )
    joined = flights.join(
        per_flight, F.col("vehicle").eqNullSafe(F.col("_fv")) & (F.col("start_time") == F.col("_fs")), "left"
    )
    return joined.select(
        "vehicle",
        "start_time",
        "end_time",
        F.coalesce(F.col("control_rows"), F.lit(0)).cast("bigint").alias("control_rows"),
        "max_speed_gap",
        "max_momentum_gap",
        F.coalesce(F.col("alert_rows"), F.lit(0)).cast("bigint").alias("alert_rows"),
    )


def sensor_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sensor ids reporting under more than one (vehicle, position)."""
    r = _readings(spark, root).filter(F.col("id").isNotNull())
    return r.groupBy("id").agg(
        F.countDistinct(F.struct("vehicle", "position")).alias("places"),
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_set("position")).alias("positions"),
    ).filter(F.col("places") >= 2)


def late_arrivals(spark: SparkSession, root: str, seconds: float = LATE_SECONDS) -> DataFrame:
    """Valid readings that reached the broker more than a minute after their event time."""
    r = _readings(spark, root, with_broker_time=True).filter(F.col("timestamp").isNotNull())
    delay = _seconds_between(F.col("broker_time"), F.col("timestamp"))
    return r.filter(delay > F.lit(seconds)).select(
        *COORDINATES,
        "vehicle",
        "position",
        "id",
        F.col("timestamp").alias("event_time"),
        "broker_time",
        delay.alias("delay_seconds"),
    )


def _out_of_range(c: Column, low, high) -> Column:
    return F.coalesce(~finite(c.cast("double")) & c.isNotNull() | (c < F.lit(low)) | (c > F.lit(high)), F.lit(False))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings with a value outside what a working servo sensor reports."""
    r = _readings(spark, root)
    flagged = r.select(
        *COORDINATES,
        "vehicle",
        "id",
        _out_of_range(F.col("iterruption_count"), *COUNT_RANGE).alias("count_flag"),
        _out_of_range(F.col("average_angle_speed"), *SPEED_RANGE).alias("speed_flag"),
        _out_of_range(F.col("average_angle_momentum"), *MOMENTUM_RANGE).alias("momentum_flag"),
    )
    return flagged.filter(F.col("count_flag") | F.col("speed_flag") | F.col("momentum_flag"))


def interruptions_cube(spark: SparkSession, root: str) -> DataFrame:
    """Interruptions and readings by vehicle, position and day, with vehicle-day, day and overall subtotals."""
    r = _readings(spark, root).filter(F.col("timestamp").isNotNull()).withColumn("day", utc_date(F.col("timestamp")))
    agg = r.rollup("day", "vehicle", "position").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("iterruption_count").alias("interruptions"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return agg.select(level.cast("int").alias("level"), "vehicle", "position", "day", "readings", "interruptions")


def interruption_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Readings per position and interruption count, with the share of the position's readings."""
    counts = _readings(spark, root).groupBy("position", "iterruption_count").agg(F.count(F.lit(1)).alias("readings"))
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(Window.partitionBy("position")))


def _stats(prefix: str, c: Column) -> list[Column]:
    v = F.when(finite(c), c)
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.min(v).alias(f"{prefix}_min"),
        F.max(v).alias(f"{prefix}_max"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.stddev_samp(v).alias(f"{prefix}_stddev"),
    ]


def daily_position_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily speed and momentum count, min, max, mean and sample standard deviation per position."""
    r = _readings(spark, root).filter(F.col("timestamp").isNotNull())
    return r.groupBy("position", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *_stats("speed", F.col("average_angle_speed")),
        *_stats("momentum", F.col("average_angle_momentum")),
    )


def _speed_readings(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root).filter(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & finite(F.col("average_angle_speed"))
    )


def exact_speed_median_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact median speed per sensor process and UTC hour (a group is one sensor hour)."""
    r = _speed_readings(spark, root)
    return r.groupBy(
        "vehicle", "position", "id", utc_date(F.col("timestamp")).alias("day"), utc_hour(F.col("timestamp")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("readings"), F.median("average_angle_speed").alias("median"))


def sliding_windows(readings: DataFrame) -> DataFrame:
    """Five-minute windows sliding every minute, per vehicle and position (works on streams too)."""
    speed = F.when(finite(F.col("average_angle_speed")), F.col("average_angle_speed"))
    return readings.groupBy("vehicle", "position", F.window("timestamp", "5 minutes", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(speed).alias("mean_speed"),
        F.max("iterruption_count").alias("max_iterruption_count"),
    ).select(
        "vehicle",
        "position",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "mean_speed",
        "max_iterruption_count",
    )


def sliding_speed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed and peak interruptions per vehicle and position over sliding five-minute windows."""
    return sliding_windows(_readings(spark, root).filter(F.col("timestamp").isNotNull()))


def sensor_speed_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, day and position pair: Pearson correlation of the minute mean speeds."""
    r = _readings(spark, root).filter(F.col("timestamp").isNotNull() & finite(F.col("average_angle_speed")))
    per_minute = r.groupBy("vehicle", epoch_minute(F.col("timestamp")).alias("m")).agg(
        *[F.avg(F.when(F.col("position") == name, F.col("average_angle_speed"))).alias(code) for name, code in POSITIONS]
    )
    pairs = [
        F.struct(F.lit(f"{a}_{b}").alias("pair"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in PAIRS
    ]
    long = per_minute.select(
        "vehicle", F.date_from_unix_date(F.floor(F.col("m") / 1440).cast("int")).alias("day"), F.inline(F.array(*pairs))
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("vehicle", "day", "pair").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.corr("x", "y").alias("_corr"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    usable = (F.col("minutes") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("vehicle", "day", "pair", "minutes", F.when(usable, F.col("_corr")).alias("correlation"))


def speed_zscore_outliers(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """Readings more than three standard deviations from their sensor's hourly mean speed."""
    r = _speed_readings(spark, root)
    w = Window.partitionBy("vehicle", "position", "id", utc_date(F.col("timestamp")), utc_hour(F.col("timestamp")))
    stats = r.select(
        *COORDINATES,
        "vehicle",
        "id",
        F.col("average_angle_speed").alias("speed"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("average_angle_speed").over(w).alias("mean"),
        F.stddev_samp("average_angle_speed").over(w).alias("stddev"),
    )
    z = (F.col("speed") - F.col("mean")) / F.col("stddev")
    return stats.filter((F.col("_n") >= 3) & (F.col("stddev") > 0)).withColumn("z", z).filter(F.abs(F.col("z")) > limit).drop("_n")


def distribution_drift_daily(spark: SparkSession, root: str, base_day: str = DRIFT_BASE_DAY, bins: int = 10) -> DataFrame:
    """Per position and day: population stability index of the speed distribution against the base day."""
    low, high = SPEED_RANGE
    width = (high - low) / bins
    r = _readings(spark, root).filter(F.col("timestamp").isNotNull() & finite(F.col("average_angle_speed")))
    b = F.least(F.greatest(F.floor((F.col("average_angle_speed") - low) / width), F.lit(0)), F.lit(bins - 1))
    daily = r.groupBy("position", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.array(*[F.sum(F.when(b == i, 1).otherwise(0)) for i in range(bins)]).alias("counts"),
    )
    shares = daily.select(
        "position",
        "day",
        "readings",
        F.transform("counts", lambda c: F.greatest(c / F.col("readings"), F.lit(0.0001))).alias("p"),
    )
    base = shares.filter(F.col("day") == F.lit(base_day).cast("date")).select("position", F.col("p").alias("q"))
    joined = shares.join(base, "position", "left")
    q = F.coalesce(F.col("q"), F.array_repeat(F.lit(0.0001), bins))
    psi = F.aggregate(
        F.arrays_zip(F.col("p").alias("p"), q.alias("q")),
        F.lit(0.0),
        lambda acc, e: acc + (e["p"] - e["q"]) * F.log(e["p"] / e["q"]),
    )
    return joined.select("position", "day", "readings", psi.alias("psi"))


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of speed per position and day (bounded-memory sketch)."""
    r = _readings(spark, root).filter(F.col("timestamp").isNotNull() & finite(F.col("average_angle_speed")))
    q = F.percentile_approx("average_angle_speed", [0.5, 0.9, 0.99], 10000)
    return r.groupBy("position", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("position", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sensor processes per day (HyperLogLog++), with exact reading counts."""
    r = _readings(spark, root).filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return r.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("id", 0.01).alias("approx_ids")
    )
