"""Per-minute rollup of readings: one row per vehicle, position, sensor id and UTC minute.

Plan shape: the rollup is a hash aggregation with a map-side partial step,
so a sensor minute that receives a flood of readings reaches its reducer as
one partial row per map task. The alignment (``operators.align``) groups the
rollup rows, a few per vehicle minute, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timebuckets import minute_keys
from . import ingest
from ..schemas import MINUTE_KEYS, ROLLUP_COLUMNS, ROLLUP_KEY


def round_mean(mean: Column) -> Column:
    """A mean rounded half away from zero to two places; null when not finite.

    A mean too large for decimal(10,2) also gives null instead of failing the job.
    """
    finite = ~F.isnan(mean) & (F.abs(mean) != F.lit(float("inf")))
    return F.when(finite, mean.try_cast("decimal(10,2)"))


def rounded_mean(values: Column) -> Column:
    """Rounded mean of a group's values; ``avg`` skips nulls and is null for no values."""
    return round_mean(F.avg(values))


def with_minute_keys(rows: DataFrame) -> DataFrame:
    return rows.select("*", *minute_keys(F.col("timestamp")))


def rollup_groups(rows: DataFrame) -> DataFrame:
    """Aggregate valid, distinct readings that carry minute keys."""
    return rows.groupBy(*ROLLUP_KEY).agg(
        rounded_mean(F.col("average_angle_momentum")).alias("recordered_avg_angle_momentum"),
        rounded_mean(F.col("average_angle_speed")).alias("recordered_avg_angle_speed"),
        F.sum("iterruption_count").alias("total_iterruption_count"),
    ).select(*ROLLUP_COLUMNS)


def minute_rollup(readings: DataFrame) -> DataFrame:
    """Roll valid, distinct readings (the detail table) up per (vehicle, position, id, UTC minute).

    Null vehicle, id or minute each form their own group; distinct records
    with equal payloads each count.
    """
    return rollup_groups(with_minute_keys(readings))


# What is kept of a sensor minute so that later readings can be added without the earlier ones.
SUMS_SCHEMA = (
    "vehicle string, position string, id string, recordered_date date, recordered_hour int, recordered_minute int, "
    "readings bigint, momentum_count bigint, momentum_sum double, speed_count bigint, speed_sum double, interruptions bigint, removed bigint"
)
_SUMS = ["readings", "momentum_count", "momentum_sum", "speed_count", "speed_sum", "interruptions"]


def sums_of_records(records: DataFrame) -> DataFrame:
    """:func:`minute_sums` of the valid ones among decoded records, each there once.

    Invalid records have no values to add. They are told apart inside the
    aggregation, since a filter would decode each record once more.
    """
    return minute_sums(records, F.col("status") == 0).filter(F.col("readings") > 0)


def minute_sums(readings: DataFrame, counted: Column | None = None) -> DataFrame:
    """Counts and sums per sensor minute, from which the rollup follows (:func:`rollup_from_sums`)."""
    return with_minute_keys(readings).groupBy(*ROLLUP_KEY).agg(
        F.count(F.lit(1) if counted is None else F.when(counted, 1)).alias("readings"),
        F.count("average_angle_momentum").alias("momentum_count"),
        F.sum("average_angle_momentum").alias("momentum_sum"),
        F.count("average_angle_speed").alias("speed_count"),
        F.sum("average_angle_speed").alias("speed_sum"),
        F.sum("iterruption_count").alias("interruptions"),
        F.lit(0).cast("bigint").alias("removed"),
    )


def merged_sums(parts: DataFrame) -> DataFrame:
    """One row per sensor minute from rows that each hold some of its readings; ``removed`` tells how many others it replaces."""
    return parts.groupBy(*ROLLUP_KEY).agg(*[F.sum(c).alias(c) for c in _SUMS], (F.count(F.lit(1)) - 1).alias("removed"))


def rollup_from_sums(sums: DataFrame, *extra: str) -> DataFrame:
    """Rollup rows of merged sums, with the columns ``extra`` after them."""
    mean = lambda name: round_mean(F.try_divide(f"{name}_sum", f"{name}_count"))
    return sums.select(
        *ROLLUP_KEY,
        mean("momentum").alias("recordered_avg_angle_momentum"),
        mean("speed").alias("recordered_avg_angle_speed"),
        F.col("interruptions").alias("total_iterruption_count"),
        *extra,
    )


def minute_rollup_from_records(records: DataFrame) -> DataFrame:
    """Minute rollup straight from parsed records (``ingest.parse_records``).

    Three aggregations, each combined map-side before its shuffle, so no
    hot key reaches one task whole: record copies collapse on their
    coordinates (a record copied a million times leaves each map task once),
    then the rollup's partial sums travel per sensor minute. Only the valid
    readings of distinct records reach the rollup.
    """
    return minute_rollup(ingest.valid_readings(ingest.distinct_records(records)))


def newest_order() -> list[Column]:
    """Newest minute first (nulls first), then vehicle and id."""
    return [*[F.desc_nulls_first(c) for c in MINUTE_KEYS], F.asc_nulls_first("vehicle"), F.asc_nulls_first("id")]


def newest_first(rollup: DataFrame) -> DataFrame:
    return rollup.orderBy(*newest_order())
