"""Order-dependent operators over long per-key histories, computed in time buckets.

A window partitioned by vehicle alone would hand a hot vehicle's whole
history to one task. These operators instead run the window inside
(key, bucket) groups, summarise each bucket in one row, carry state across
buckets with a window over those summaries (one row per bucket, so tiny),
and join the carried state back. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_on_keys(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join per-bucket state onto rows; null keys match null keys."""
    renamed = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in summary.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    renamed = renamed.withColumnRenamed("_bucket", "_s_bucket")
    joined = rows.join(renamed, cond & (F.col("_bucket") == F.col("_s_bucket")), "left")
    return joined.drop(*[f"_s_{k}" for k in keys], "_s_bucket")


def with_previous(df: DataFrame, key: list[str], order: list[str], bucket: Column, carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the key in ``order``.

    The first row of a key gets nulls. ``bucket`` must be monotone in ``order``
    (for example the hour of the time being ordered on).
    """
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(*order)
    for c in carry:
        rows = rows.withColumn(prefix + c, F.lag(c).over(inner))
    rows = rows.withColumn("_first", F.row_number().over(inner) == 1)
    last = rows.groupBy(*key, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    carried = last.select(
        *key,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(*key).orderBy("_bucket")).alias("_carried"),
    )
    joined = _join_on_keys(rows, carried, key)
    for c in carry:
        joined = joined.withColumn(prefix + c, F.when(F.col("_first"), F.col("_carried")[c]).otherwise(F.col(prefix + c)))
    return joined.drop("_bucket", "_first", "_carried")


def running_max(df: DataFrame, key: list[str], order: list[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` over the key's rows up to and including this one."""
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.max(value).over(inner))
    per_bucket = rows.groupBy(*key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    before = per_bucket.select(
        *key,
        "_bucket",
        F.max("_bucket_max")
        .over(Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    joined = _join_on_keys(rows, before, key)
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_before"))).drop("_bucket", "_local", "_before")
