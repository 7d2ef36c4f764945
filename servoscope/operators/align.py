"""Align the four positions' minute rollups and measure how far servos disagree.

The alignment is the inner join of the four positions' rollups on vehicle
and minute (null vehicle matching null vehicle). It is computed in one pass
over the combined rollup: group by (vehicle, minute), gather each
position's rollup rows of that minute, and expand the four lists. An empty
list drops the minute and several ids in a position multiply the rows,
exactly as the four-way inner join does, but the rollup is read and
shuffled once instead of four times, and the lists are combined map-side
first. A group holds only the rollup rows of one vehicle minute: a few per
position, however many readings the minute received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CONTROL_COLUMNS, MINUTE_KEYS, PAIRS, POSITIONS, gap_column

_PARTS = ["id", "recordered_avg_angle_momentum", "recordered_avg_angle_speed", "total_iterruption_count"]


def align_positions(rollup: DataFrame, *extra: str) -> DataFrame:
    """One row per vehicle minute and combination of one rollup row per position.

    Output: vehicle, the minute keys, and one struct column per position code
    (bl, br, fl, fr) holding that position's id, rounded means and total, and
    the columns ``extra``. Rollup rows with a null minute never align.
    """
    part = F.struct(*[F.col(c) for c in [*_PARTS, *extra]])
    timed = F.col("recordered_date").isNotNull() & F.col("recordered_hour").isNotNull() & F.col("recordered_minute").isNotNull()
    # The null-minute test sits inside the aggregate on purpose: as a filter
    # on grouping columns the optimizer would push it below the rollup into
    # the payload parse, where it would re-evaluate the parse per row.
    gathered = rollup.groupBy("vehicle", *MINUTE_KEYS).agg(
        *[F.collect_list(F.when((F.col("position") == name) & timed, part)).alias(code) for name, code in POSITIONS]
    )
    for _, code in POSITIONS:
        gathered = gathered.withColumn(code, F.explode(code))
    return gathered


def control_columns(within: str = "") -> list[Column]:
    """The control table's columns from an aligned row: vehicle, minute, 12 gaps, total and 4 ids.

    Gaps are absolute differences of the already rounded means (decimal(11,2),
    null if either side is null); the total is null if any position's is.
    ``within`` leads to means and totals that lie in a struct of their own.
    """

    def value(code: str, name: str) -> Column:
        return F.col(f"{code}.{within}{name}")

    gaps = {
        gap_column(f"{a}_{b}", metric): F.abs(value(a, f"recordered_avg_angle_{metric}") - value(b, f"recordered_avg_angle_{metric}"))
        for metric in ("momentum", "speed")
        for a, b in PAIRS
    }
    total = None
    for _, code in POSITIONS:
        term = value(code, "total_iterruption_count")
        total = term if total is None else total + term
    ids = {f"{code}_id": F.col(f"{code}.id") for _, code in POSITIONS}
    found = {**{c: F.col(c) for c in ["vehicle", *MINUTE_KEYS]}, **gaps, "total_iterruption_count": total, **ids}
    return [found[c].alias(c) for c in CONTROL_COLUMNS]


def control_rows(aligned: DataFrame) -> DataFrame:
    """Project aligned rows to the control table (:func:`control_columns`)."""
    return aligned.select(*control_columns())


def control_table(rollup: DataFrame) -> DataFrame:
    """Control table from a combined minute rollup (all four positions)."""
    return control_rows(align_positions(rollup))
