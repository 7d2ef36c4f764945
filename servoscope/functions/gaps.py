"""Column expressions over the control table's twelve gap columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MOMENTUM_GAPS, PAIR_NAMES, SPEED_GAPS, gap_column


def largest(columns: list[str]) -> Column:
    """Largest non-null value of the columns; null when all are null."""
    return F.greatest(*[F.col(c) for c in columns])


def max_speed_gap() -> Column:
    return largest(SPEED_GAPS)


def max_momentum_gap() -> Column:
    return largest(MOMENTUM_GAPS)


def worst_pair(metric: str = "speed") -> Column:
    """Name of the pair with the largest non-null gap; ties go to the earlier pair."""
    top = largest([gap_column(p, metric) for p in PAIR_NAMES])
    out = None
    for pair in PAIR_NAMES:
        hit = F.col(gap_column(pair, metric)) == top
        out = F.when(hit, F.lit(pair)) if out is None else out.when(hit, F.lit(pair))
    return out


def breaches(speed_limit: float, momentum_limit: float) -> Column:
    """Names '<pair>_momentum' / '<pair>_speed' of gaps strictly above their limit, in column order."""
    entries = [
        F.when(F.col(gap_column(p, "momentum")) > F.lit(momentum_limit), F.lit(f"{p}_momentum")) for p in PAIR_NAMES
    ] + [F.when(F.col(gap_column(p, "speed")) > F.lit(speed_limit), F.lit(f"{p}_speed")) for p in PAIR_NAMES]
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def any_above(columns: list[str], limit: float) -> Column:
    """True when some column is non-null and strictly above ``limit``."""
    return F.coalesce(largest(columns) > F.lit(limit), F.lit(False))
