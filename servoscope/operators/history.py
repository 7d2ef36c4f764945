"""Totals of a key's history up to given times, without joining every row to every later time.

Rows are summed per key and hour. Running totals over these few hourly rows
give the history before the hour of each time asked for; only the rows of that
one hour are compared with the time itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(_HOUR)).cast("bigint")


def totals_before(
    rows: DataFrame, lookups: DataFrame, key: list[str], time: str, at: str, identity: list[str],
    sums: list[str], largest: tuple[str, ...] = (), inclusive: bool = False,
) -> DataFrame:
    """Per lookup: its ``identity`` and ``at``, the sums of ``sums`` and the maxima of ``largest`` over its key's rows before ``at``.

    ``identity`` and ``at`` together tell lookups apart. With ``inclusive``, rows
    at that very time count too. Lookups without such rows are left out; null
    keys and times never match.
    """
    whole = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in largest]
    timed = rows.select(*key, time, *sums, *largest).filter(F.col(time).isNotNull()).withColumn("_hour", _hour(F.col(time)))
    wanted = lookups.select(*[F.col(c).alias(f"_l_{c}") for c in dict.fromkeys([*key, *identity])], F.col(at).alias("_at"), _hour(F.col(at)).alias("_l_hour")).distinct()
    same = F.col("_hour") == F.col("_l_hour")
    for c in key:
        same = same & (F.col(c) == F.col(f"_l_{c}"))

    marks = wanted.select(*[F.col(f"_l_{c}").alias(c) for c in key], F.col("_l_hour").alias("_hour"), F.lit(0).alias("_data")).distinct()
    hourly = timed.groupBy(*key, "_hour").agg(*whole).withColumn("_data", F.lit(1)).unionByName(marks, allowMissingColumns=True)
    earlier = Window.partitionBy(*key).orderBy("_hour", "_data").rowsBetween(Window.unboundedPreceding, -1)
    running = [F.sum(c).over(earlier).alias(c) for c in sums] + [F.max(c).over(earlier).alias(c) for c in largest]
    hours_before = hourly.select(*key, "_hour", "_data", *running).filter(F.col("_data") == 0)

    in_time = F.col(time) <= F.col("_at") if inclusive else F.col(time) < F.col("_at")
    parts = hours_before.join(wanted, same).unionByName(timed.join(wanted, same & in_time), allowMissingColumns=True)
    names = [F.col(f"_l_{c}").alias(c) for c in identity]
    found = parts.groupBy(*names, F.col("_at").alias(at)).agg(*whole)
    return found.filter(reduce(or_, [F.col(c).isNotNull() for c in [*sums, *largest]]))
