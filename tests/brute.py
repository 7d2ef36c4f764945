"""Brute-force pandas versions of the rollup and the control table, for tests."""

from __future__ import annotations

import itertools
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

POSITIONS = [("back_left", "bl"), ("back_right", "br"), ("front_left", "fl"), ("front_right", "fr")]
PAIRS = [("bl", "br"), ("bl", "fr"), ("bl", "fl"), ("br", "fl"), ("br", "fr"), ("fr", "fl")]


def round2(mean):
    if mean is None or (isinstance(mean, float) and (math.isnan(mean) or math.isinf(mean))):
        return None
    return Decimal(repr(mean)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def near_tie(mean) -> bool:
    if mean is None or not math.isfinite(mean):
        return False
    mean = float(mean)
    frac = abs(mean * 100) % 1
    return abs(frac - 0.5) < 1e-6


def rollup(readings: pd.DataFrame) -> list[dict]:
    """One dict per (vehicle, position, id, minute) with exact means kept alongside."""
    groups: dict = {}
    for r in readings.itertuples(index=False):
        ts = r.timestamp
        if ts is None or pd.isna(ts):
            minute = (None, None, None)
        else:
            minute = (ts.date(), ts.hour, ts.minute)
        key = (r.vehicle, r.position, r.id, *minute)
        g = groups.setdefault(key, {"m": [], "s": [], "c": []})
        # NaN is a value (it makes the mean not finite); only None is missing.
        if r.average_angle_momentum is not None:
            g["m"].append(r.average_angle_momentum)
        if r.average_angle_speed is not None:
            g["s"].append(r.average_angle_speed)
        if r.iterruption_count is not None:
            g["c"].append(int(r.iterruption_count))
    out = []
    for key, g in groups.items():
        mm = sum(g["m"]) / len(g["m"]) if g["m"] else None
        ms = sum(g["s"]) / len(g["s"]) if g["s"] else None
        out.append(
            {
                "vehicle": key[0], "position": key[1], "id": key[2],
                "recordered_date": key[3], "recordered_hour": key[4], "recordered_minute": key[5],
                "momentum": round2(mm), "speed": round2(ms),
                "momentum_tie": near_tie(mm), "speed_tie": near_tie(ms),
                "total": sum(g["c"]) if g["c"] else None,
            }
        )
    return out


def control(rollup_rows: list[dict]) -> list[dict]:
    by_minute: dict = {}
    for r in rollup_rows:
        if r["recordered_date"] is None:
            continue
        key = (r["vehicle"], r["recordered_date"], r["recordered_hour"], r["recordered_minute"])
        by_minute.setdefault(key, {}).setdefault(r["position"], []).append(r)
    out = []
    for key, per in by_minute.items():
        lists = [per.get(name, []) for name, _ in POSITIONS]
        for combo in itertools.product(*lists):
            parts = {code: row for (_, code), row in zip(POSITIONS, combo)}
            row = {"vehicle": key[0], "recordered_date": key[1], "recordered_hour": key[2], "recordered_minute": key[3]}
            for metric in ("momentum", "speed"):
                for a, b in PAIRS:
                    x, y = parts[a][metric], parts[b][metric]
                    row[f"{a}_{b}_avg_angle_{metric}_diff"] = None if x is None or y is None else abs(x - y)
            totals = [parts[c]["total"] for _, c in POSITIONS]
            row["total_iterruption_count"] = None if any(t is None for t in totals) else sum(totals)
            for _, c in POSITIONS:
                row[f"{c}_id"] = parts[c]["id"]
            out.append(row)
    return out
