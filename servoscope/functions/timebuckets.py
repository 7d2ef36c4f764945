"""UTC calendar buckets of event times.

The buckets are computed from the epoch microseconds with integer
arithmetic, so they are UTC whatever the session time zone is, and they
stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def epoch_minute(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC (null for a null time)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_micros(epoch_minute(ts) * F.lit(MICROS_PER_MINUTE))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_minute(ts) / F.lit(1440)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(epoch_minute(ts) / F.lit(60)), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(epoch_minute(ts), F.lit(60)).cast("int")


def minute_keys(ts: Column) -> list[Column]:
    """The rollup's three bucket columns: UTC date, hour and minute."""
    return [
        utc_date(ts).alias("recordered_date"),
        utc_hour(ts).alias("recordered_hour"),
        utc_minute(ts).alias("recordered_minute"),
    ]


def start_of_bucket(date: Column, hour: Column, minute: Column) -> Column:
    """Start instant of a (date, hour, minute) bucket."""
    minutes = F.unix_date(date).cast("bigint") * F.lit(1440) + hour * F.lit(60) + minute
    return F.timestamp_micros(minutes * F.lit(MICROS_PER_MINUTE))
