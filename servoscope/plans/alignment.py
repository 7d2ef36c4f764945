"""Jobs over the minute rollup and the control table: coverage, fan-out and disagreement.

All of them start from the detail table of valid readings (see
``telemetry.ingest_tables``), roll it up per sensor minute and, where they
need it, align the four positions into control rows. Grouping keys are
vehicle-level (vehicle, minute or hour), so a hot vehicle is spread over its
many minutes, and the only per-group lists are bounded by the sensors of
one vehicle minute.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import gaps
from ..functions.timebuckets import start_of_bucket
from ..operators import align, ranking, rollup
from ..schemas import CONTROL_KEY, ID_COLUMNS, MINUTE_KEYS, MOMENTUM_GAPS, PAIR_NAMES, POSITIONS, ROLLUP_KEY, ROLLUP_SCHEMA, SPEED_GAPS, gap_column
from ..sources import tables
from . import telemetry

SPEED_ALERT = 10.00
MOMENTUM_ALERT = 0.50


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.rollup_of(telemetry.readings(spark, root))


def _control(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.control_of(telemetry.readings(spark, root))


def _timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("recordered_date").isNotNull() & F.col("recordered_hour").isNotNull() & F.col("recordered_minute").isNotNull())


def align_positions(spark: SparkSession, root: str) -> DataFrame:
    """The four positions' minute rollups side by side, one row per vehicle minute and id combination.

    The step before the control table's gaps: each position's id, rounded
    means and interruption total, for inspecting what a control row compares.
    """
    aligned = align.align_positions(telemetry.rollup_of(telemetry.readings(spark, root)))
    parts = ["id", "recordered_avg_angle_momentum", "recordered_avg_angle_speed", "total_iterruption_count"]
    return aligned.select(
        "vehicle",
        *MINUTE_KEYS,
        *[F.col(f"{code}.{p}").alias(f"{code}_{p.replace('recordered_', '')}") for _, code in POSITIONS for p in parts],
    )


def silent_position_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle minutes that one to three positions reported: the control table drops them."""
    all_positions = F.array(*[F.lit(name) for name, _ in sorted(POSITIONS)])
    per_minute = _timed(_rollup(spark, root)).groupBy("vehicle", *MINUTE_KEYS).agg(
        F.collect_set("position").alias("present")
    )
    return per_minute.select(
        "vehicle",
        *MINUTE_KEYS,
        F.size("present").cast("int").alias("positions_present"),
        F.array_sort(F.array_except(all_positions, F.col("present"))).alias("missing"),
    ).filter(F.col("positions_present").between(1, 3))


def fanout_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle minutes where some position reports under several ids, and the control rows they produce."""
    counts = [
        F.count(F.when(F.col("position") == name, F.lit(1))).cast("int").alias(f"{code}_ids") for name, code in POSITIONS
    ]
    per_minute = _timed(_rollup(spark, root)).groupBy("vehicle", *MINUTE_KEYS).agg(*counts)
    cols = [f"{code}_ids" for _, code in POSITIONS]
    product = F.lit(1).cast("bigint")
    for c in cols:
        product = product * F.col(c)
    return per_minute.filter(F.least(*cols) >= 1).filter(F.greatest(*cols) > 1).select(
        "vehicle", *MINUTE_KEYS, *cols, product.alias("control_rows")
    )


def control_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: minutes with any reading against minutes reaching the control table.

    A minute reaches the control table when all four positions have a rollup
    row in it, so the table's id combinations need not be built.
    """
    present = [F.bool_or(F.col("position") == name).cast("int") for name, _ in POSITIONS]
    minutes = _timed(_rollup(spark, root)).groupBy("vehicle", *MINUTE_KEYS).agg(F.least(*present).alias("complete"))
    return (
        minutes.groupBy("vehicle", "recordered_date")
        .agg(F.count("*").alias("active_minutes"), F.sum("complete").alias("control_minutes"))
        .withColumn("coverage", F.col("control_minutes") / F.col("active_minutes"))
    )


def pair_gaps_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per control row, pair and metric (momentum or speed)."""
    control = _control(spark, root)
    entries = [
        F.struct(F.lit(p).alias("pair"), F.lit(m).alias("metric"), F.col(gap_column(p, m)).alias("gap"))
        for p in PAIR_NAMES
        for m in ("momentum", "speed")
    ]
    return control.select(*CONTROL_KEY, F.inline(F.array(*entries))).select(
        "vehicle", *MINUTE_KEYS, *ID_COLUMNS, "pair", "metric", "gap"
    )


def worst_pair_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """For every control row, the pair that disagrees most in speed, and by how much."""
    control = _control(spark, root)
    return control.select(*CONTROL_KEY, gaps.worst_pair("speed").alias("worst_pair"), gaps.max_speed_gap().alias("worst_gap"))


def top_speed_gap_minutes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per vehicle, the k control rows with the largest speed gap between any two servos.

    Ranked per vehicle hour, then per vehicle day, then per vehicle, so a
    vehicle sending a large share of all rows is cut down in parallel.
    """
    control = _control(spark, root).withColumn("max_speed_gap", gaps.max_speed_gap())
    order = [
        F.col("max_speed_gap").desc(),
        *[F.col(c).asc() for c in MINUTE_KEYS],
        *[F.col(c).asc_nulls_first() for c in ID_COLUMNS],
    ]
    ranked = ranking.top_k(
        control.filter(F.col("max_speed_gap").isNotNull()),
        group=["vehicle"],
        finer=[["vehicle", "recordered_date", "recordered_hour"], ["vehicle", "recordered_date"]],
        order=order,
        k=k,
    )
    return ranked.select("vehicle", F.col("rank").cast("int"), *MINUTE_KEYS, *ID_COLUMNS, "max_speed_gap")


def gap_threshold_alerts(spark: SparkSession, root: str, speed_limit: float = SPEED_ALERT, momentum_limit: float = MOMENTUM_ALERT) -> DataFrame:
    """Control rows where some pair disagrees beyond the speed or momentum threshold; written as an alert table."""
    import os

    from .. import config

    control = _control(spark, root)
    alerts = control.select(*CONTROL_KEY, gaps.breaches(speed_limit, momentum_limit).alias("breaches")).filter(
        F.size("breaches") > 0
    )
    path = os.path.join(config.work_dir(spark, "gap_threshold_alerts"), "alerts")
    alerts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("vehicle", *MINUTE_KEYS, *ID_COLUMNS, "breaches")


def hourly_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and hour: control rows, largest and mean gaps of speed and momentum."""
    control = _control(spark, root)
    speed = F.array(*[F.col(c) for c in SPEED_GAPS])
    momentum = F.array(*[F.col(c) for c in MOMENTUM_GAPS])
    per_row = control.select(
        "vehicle",
        "recordered_date",
        "recordered_hour",
        gaps.max_speed_gap().alias("row_max_speed"),
        gaps.max_momentum_gap().alias("row_max_momentum"),
        F.aggregate(speed, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))).alias("speed_sum"),
        F.size(F.filter(speed, lambda x: x.isNotNull())).alias("speed_n"),
        F.aggregate(momentum, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))).alias("momentum_sum"),
        F.size(F.filter(momentum, lambda x: x.isNotNull())).alias("momentum_n"),
    )
    agg = per_row.groupBy("vehicle", "recordered_date", "recordered_hour").agg(
        F.count(F.lit(1)).alias("control_rows"),
        F.max("row_max_speed").alias("max_speed_gap"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.max("row_max_momentum").alias("max_momentum_gap"),
        F.sum("momentum_sum").alias("momentum_sum"),
        F.sum("momentum_n").alias("momentum_n"),
    )
    return agg.select(
        "vehicle",
        "recordered_date",
        "recordered_hour",
        "control_rows",
        "max_speed_gap",
        F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).alias("mean_speed_gap"),
        "max_momentum_gap",
        F.when(F.col("momentum_n") > 0, F.col("momentum_sum") / F.col("momentum_n")).alias("mean_momentum_gap"),
    )


def rolling_gap_mean(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Per control row, the mean of the vehicle's largest speed gaps over the trailing ten minutes.

    Computed without a per-vehicle window, which would put a hot vehicle's
    whole history in one task.
    """
    control = _control(spark, root)
    minute_index = (F.unix_micros(start_of_bucket(*[F.col(c) for c in MINUTE_KEYS])) / F.lit(60_000_000)).cast("bigint")
    rows = control.select(*CONTROL_KEY, gaps.max_speed_gap().cast("double").alias("m"), minute_index.alias("t"))
    # Pre-aggregate per vehicle minute, then hand each minute's totals to the
    # windows that contain it: every group is one vehicle minute.
    per_minute = rows.groupBy("vehicle", "t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("m_sum"), F.count("m").alias("m_n")
    )
    spread = per_minute.select(
        "vehicle", F.explode(F.sequence(F.col("t"), F.col("t") + F.lit(minutes - 1))).alias("t"), "n", "m_sum", "m_n"
    )
    windows = spread.groupBy(F.col("vehicle").alias("_wv"), F.col("t").alias("_wt")).agg(
        F.sum("n").alias("window_rows"), F.sum("m_sum").alias("_m_sum"), F.sum("m_n").alias("_m_n")
    )
    joined = rows.join(windows, F.col("vehicle").eqNullSafe(F.col("_wv")) & (F.col("t") == F.col("_wt")), "inner")
    return joined.select(
        *CONTROL_KEY,
        "window_rows",
        F.when(F.col("_m_n") > 0, F.col("_m_sum") / F.col("_m_n")).alias("rolling_mean"),
    )


def rollup_newest_first(spark: SparkSession, root: str, position: str = "front_right") -> DataFrame:
    """One position's rollup numbered newest minute first, as the per-position rollup views are ordered."""
    roll = _rollup(spark, root).filter(F.col("position") == position).drop("position")
    order = [
        *[F.col(c).desc_nulls_first() for c in MINUTE_KEYS],
        F.col("vehicle").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    ]
    numbered = ranking.number_rows(roll, order)
    return numbered.select(
        "row_number",
        "vehicle",
        "id",
        *MINUTE_KEYS,
        "recordered_avg_angle_momentum",
        "recordered_avg_angle_speed",
        "total_iterruption_count",
    )


def deviation_history(minutes: DataFrame) -> DataFrame:
    """Weekly median of how far each position's speed lies from the mean of the other three, and its change from the week before.

    Only minutes in which all four positions have a speed count. A position
    with several sensor ids in a minute counts with their mean.
    """
    timed = minutes.filter(reduce(and_, [F.col(c).isNotNull() for c in [*MINUTE_KEYS, "recordered_avg_angle_speed"]]))
    speed = F.col("recordered_avg_angle_speed").cast("double")
    levels = timed.groupBy("vehicle", *MINUTE_KEYS).agg(*[F.avg(F.when(F.col("position") == name, speed)).alias(code) for name, code in POSITIONS])
    whole = levels.filter(reduce(and_, [F.col(code).isNotNull() for _, code in POSITIONS]))
    total = reduce(add, [F.col(code) for _, code in POSITIONS])
    sides = [F.struct(F.lit(name).alias("position"), (F.col(code) - (total - F.col(code)) / 3).alias("deviation")) for name, code in POSITIONS]
    week = F.date_trunc("week", F.col("recordered_date")).cast("date").alias("week")
    # A vehicle's week has at most 10,080 minutes, so an exact median is cheap.
    weekly = whole.select("vehicle", week, F.inline(F.array(*sides))).groupBy("vehicle", "position", "week").agg(
        F.count(F.lit(1)).alias("minutes"), F.median("deviation").alias("median_deviation")
    )
    earlier = F.lag("median_deviation").over(Window.partitionBy("vehicle", "position").orderBy("week"))
    return weekly.withColumn("change", F.col("median_deviation") - earlier)


def servo_deviation_history(spark: SparkSession, root: str) -> DataFrame:
    """Which servo of a drone is the odd one out, and since when, over the kept rollup and the new readings together."""
    new = telemetry.rollup_of(telemetry.readings(spark, root))
    kept = spark.read.schema(ROLLUP_SCHEMA).parquet(tables.table_path(root, "stored_rollup"))
    again = new.select(*[F.col(c).alias(f"_{c}") for c in ROLLUP_KEY])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROLLUP_KEY])
    return deviation_history(kept.join(again, same, "left_anti").unionByName(new))
