"""Exponentially weighted moving average over long per-key series, exact and distributed.

The recurrence e_k = a * x_k + (1 - a) * e_(k-1), e_1 = x_1, is a chain of
affine maps e -> A * e + B. The series of a key is cut into time buckets
(such as one sensor day). Rows are hash-partitioned on (key, bucket) and
sorted; pandas then computes, batch by batch and vectorised, each row's
zero-start average B_i and factor A_i = (1 - a)^i within its bucket, the
state of a bucket carried across Arrow batches. The buckets' own maps are
chained in order per key (one small row per bucket) to get the average
entering each bucket; finally e_i = A_i * e_in + B_i. No task ever holds a
key's whole history, and memory is bounded by an Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_root


def _local_maps_sorted(alpha: float, key: list[str], value: str, string_keys: list[str]):
    """Zero-start average B and factor exponent per row, for rows sorted by (key, bucket, order).

    A (key, bucket) group may span Arrow batches; the state of the group a
    batch ends in (its length, zero-start average and first value) is
    carried into the next batch.
    """
    decay = 1.0 - alpha
    group_cols = [*key, "_bucket"]

    def run(batches):
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            ident = pdf[group_cols].copy()
            for c in string_keys:
                ident[c] = ident[c].fillna("\u0000null")
            change = (ident != ident.shift()).any(axis=1)
            change.iloc[0] = True
            seg = change.cumsum()
            x = pdf[value].astype("float64")
            y = x.groupby(seg).ewm(alpha=alpha, adjust=False).mean().reset_index(level=0, drop=True).sort_index()
            j = (pdf.groupby(seg).cumcount() + 1).astype("float64")
            first = x.groupby(seg).transform("first")
            b = y - decay**j * first
            n = j
            first_x = first
            head = tuple(ident.iloc[0])
            if carry is not None and carry[0] == head:
                cont = seg == seg.iloc[0]
                b = b + (decay**j) * carry[2] * cont
                n = j + carry[1] * cont
                first_x = first.where(~cont, carry[3])
            out = pdf.drop(columns=[value])
            out["_a"] = decay**n
            out["_b"] = b
            out["_first_x"] = first_x
            carry = (tuple(ident.iloc[-1]), float(n.iloc[-1]), float(b.iloc[-1]), float(first_x.iloc[-1]))
            yield out

    return run


def _chain(alpha: float, key: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket", kind="mergesort")
        first = pdf["_first_x"].iloc[0]
        e = first
        entering = np.empty(len(pdf))
        for i, (a, b) in enumerate(zip(pdf["_last_a"].to_numpy(), pdf["_last_b"].to_numpy())):
            entering[i] = e
            e = a * e + b
        return pd.DataFrame({**{k: pdf[k].to_numpy() for k in key}, "_bucket": pdf["_bucket"].to_numpy(), "_e_in": entering})

    return run


def ewma(df: DataFrame, key: list[str], order: list[str], bucket, value: str, alpha: float, out: str = "ewma") -> DataFrame:
    """Add ``out``: the EWMA of ``value`` per ``key`` in ``order``; ``bucket`` must be monotone in ``order``."""
    rows = df.withColumn("_bucket", bucket)
    pass_through = [c for c in rows.columns if c != value]
    local_schema = rows.select(*pass_through).schema.add("_a", "double").add("_b", "double").add("_first_x", "double")
    # Checkpointed (to the shared checkpoint folder) because both the bucket
    # summaries and the final rows read it; otherwise the pandas step would run twice.
    checkpoint_root(df.sparkSession)
    string_keys = [f.name for f in rows.schema.fields if f.name in key and f.dataType.typeName() == "string"]
    sorted_rows = rows.repartition(*key, "_bucket").sortWithinPartitions(*key, "_bucket", *order)
    local = sorted_rows.mapInPandas(_local_maps_sorted(alpha, key, value, string_keys), schema=local_schema).checkpoint(
        eager=True
    )
    last = local.groupBy(*key, "_bucket").agg(
        F.max_by(F.struct("_a", "_b"), F.struct(*order)).alias("_last"), F.min_by("_first_x", F.struct(*order)).alias("_first_x")
    ).select(*key, "_bucket", F.col("_last._a").alias("_last_a"), F.col("_last._b").alias("_last_b"), "_first_x")
    key_schema = rows.select(*key, "_bucket").schema.add("_e_in", "double")
    entering = last.groupBy(*key).applyInPandas(_chain(alpha, key), schema=key_schema)
    renamed = entering.select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("_bucket").alias("_k_bucket"), "_e_in")
    cond = F.col("_bucket") == F.col("_k_bucket")
    for k in key:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = local.join(renamed, cond, "inner")
    return joined.withColumn(out, F.col("_a") * F.col("_e_in") + F.col("_b")).drop(
        "_a", "_b", "_first_x", "_bucket", "_k_bucket", "_e_in", *[f"_k_{k}" for k in key]
    )
