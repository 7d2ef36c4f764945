"""Reading-based jobs against brute-force pandas versions built from the plain parser."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from servoscope.plans import alignment, fleet, models, sensors

from . import brute
from .plain_parse import parse_table


def _finite(x):
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def _minute(ts):
    return None if ts is None else (ts.date(), ts.hour, ts.minute)


def test_silent_and_fanout_minutes(spark, odd, ref_rollup):
    per = defaultdict(lambda: defaultdict(int))
    for r in ref_rollup:
        if r["recordered_date"] is None:
            continue
        per[(r["vehicle"], r["recordered_date"], r["recordered_hour"], r["recordered_minute"])][r["position"]] += 1
    names = ["back_left", "back_right", "front_left", "front_right"]
    want_silent = {k: (len(v), sorted(set(names) - set(v))) for k, v in per.items() if 1 <= len(v) <= 3}
    got = {
        (r.vehicle, r.recordered_date, r.recordered_hour, r.recordered_minute): (r.positions_present, list(r.missing))
        for r in alignment.silent_position_minutes(spark, odd).collect()
    }
    assert got == want_silent
    want_fan = {}
    for k, v in per.items():
        counts = [v.get(n, 0) for n in names]
        if min(counts) >= 1 and max(counts) > 1:
            want_fan[k] = (*counts, int(np.prod(counts)))
    got = {
        (r.vehicle, r.recordered_date, r.recordered_hour, r.recordered_minute): (r.bl_ids, r.br_ids, r.fl_ids, r.fr_ids, r.control_rows)
        for r in alignment.fanout_minutes(spark, odd).collect()
    }
    assert got == want_fan


def test_sensor_sessions(spark, odd, ref):
    want = {}
    for key, g in ref[ref["id"].notna()].groupby(["vehicle", "position", "id"], dropna=False):
        ts = [t for t in g["ts"] if t is not None]
        counts = [c for c in g["iterruption_count"] if c is not None]
        want[key] = (
            len(g),
            min(ts) if ts else None,
            max(ts) if ts else None,
            len({_minute(t) for t in ts}),
            sum(counts) if counts else None,
        )
    got = {
        (r.vehicle, r.position, r.id): (r.readings, r.first_time, r.last_time, r.minutes, r.interruptions)
        for r in sensors.sensor_sessions(spark, odd).collect()
    }
    want = {tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in k): v for k, v in want.items()}
    assert got == want


def _ordered(ref, key):
    rows = ref[ref["id"].notna() & ref["ts"].notna()].copy()
    rows["vkey"] = rows["vehicle"].map(lambda v: "\x00null" if v is None else v)
    return rows.sort_values([*key, "ts", "topic", "partition", "offset"], kind="mergesort")


def test_sensor_restart_events(spark, odd, ref):
    rows = _ordered(ref, ["vkey", "position"])
    want = set()
    for _, g in rows.groupby(["vkey", "position"], sort=False):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None and r.id != prev.id:
                want.add((r.vehicle, r.position, r.ts, r.id, prev.id, prev.ts))
            prev = r
    got = {
        (r.vehicle, r.position, pd.Timestamp(r.first_new_time), r.new_id, r.old_id, pd.Timestamp(r.last_old_time))
        for r in sensors.sensor_restart_events(spark, odd).collect()
    }
    assert got == want


def test_reporting_gaps(spark, odd, ref):
    rows = _ordered(ref, ["vkey", "position", "id"])
    want = set()
    for _, g in rows.groupby(["vkey", "position", "id"], sort=False):
        ts = list(g["ts"])
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 10:
                want.add((g["vehicle"].iloc[0], g["position"].iloc[0], g["id"].iloc[0], a, b, round((b - a).total_seconds(), 6)))
    got = {
        (r.vehicle, r.position, r.id, pd.Timestamp(r.gap_start), pd.Timestamp(r.gap_end), round(r.gap_seconds, 6))
        for r in sensors.reporting_gaps(spark, odd).collect()
    }
    assert got == want


def _flights(ref):
    rows = ref[ref["ts"].notna()].copy()
    rows["vkey"] = rows["vehicle"].map(lambda v: "\x00null" if v is None else v)
    rows = rows.sort_values(["vkey", "ts", "topic", "partition", "offset"], kind="mergesort")
    flights = []
    for _, g in rows.groupby("vkey", sort=False):
        current = []
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None and (r.ts - prev).total_seconds() > 300:
                flights.append(current)
                current = []
            current.append(r)
            prev = r.ts
        flights.append(current)
    return flights


def test_flight_sessions(spark, odd, ref):
    want = set()
    for f in _flights(ref):
        minutes = defaultdict(set)
        for r in f:
            minutes[_minute(r.ts)].add(r.position)
        want.add(
            (
                f[0].vehicle, f[0].ts, f[-1].ts, len(f), len({r.position for r in f}),
                len({r.id for r in f if r.id is not None}), sum(1 for v in minutes.values() if len(v) == 4),
            )
        )
    got = {
        (r.vehicle, pd.Timestamp(r.start_time), pd.Timestamp(r.end_time), r.readings, r.positions, r.sensor_ids, r.complete_minutes)
        for r in sensors.flight_sessions(spark, odd).collect()
    }
    assert got == want


def test_late_and_out_of_range(spark, odd, data_dir):
    root = odd
    messages = pd.read_parquet(os.path.join(root, "servo_messages.parquet"))
    positions = pd.read_parquet(os.path.join(root, "servo_positions.parquet"))
    table = parse_table(messages, positions)
    valid = table[table["reason"].isna()]
    want_late = set()
    for r in valid.itertuples(index=False):
        if r.timestamp is None:
            continue
        broker = pd.Timestamp(r.broker_time).tz_convert(None)
        delay = (broker - pd.Timestamp(r.timestamp)).total_seconds()
        if delay > 60:
            want_late.add((r.topic, r.partition, r.offset, round(delay, 6)))
    got = {(r.topic, r.partition, r.offset, round(r.delay_seconds, 6)) for r in sensors.late_arrivals(spark, root).collect()}
    assert got == want_late

    def out(v, lo, hi):
        return v is not None and (not _finite(float(v)) or v < lo or v > hi)

    want = set()
    for r in valid.itertuples(index=False):
        flags = (out(r.iterruption_count, 0, 10), out(r.average_angle_speed, 50, 75), out(r.average_angle_momentum, 1, 2))
        if any(flags):
            want.add((r.topic, r.partition, r.offset, *flags))
    got = {
        (r.topic, r.partition, r.offset, r.count_flag, r.speed_flag, r.momentum_flag)
        for r in sensors.out_of_range_readings(spark, root).collect()
    }
    assert got == want


def test_daily_stats_histogram_and_median(spark, odd, ref):
    timed = ref[ref["ts"].notna()]
    got = {(r.position, r.day): r for r in sensors.daily_position_stats(spark, odd).collect()}
    for (pos, day), g in timed.groupby([timed["position"], timed["ts"].map(lambda t: t.date())]):
        r = got[(pos, day)]
        assert r.readings == len(g)
        s = [x for x in g["average_angle_speed"] if _finite(x)]
        assert r.speed_n == len(s)
        if s:
            assert r.speed_min == min(s) and r.speed_max == max(s)
            assert r.speed_mean == pytest.approx(sum(s) / len(s))
        if len(s) >= 2:
            assert r.speed_stddev == pytest.approx(float(np.std(s, ddof=1)))
    assert len(got) == timed.groupby([timed["position"], timed["ts"].map(lambda t: t.date())]).ngroups

    hist = {(r.position, r.iterruption_count): (r.readings, r.share) for r in sensors.interruption_histogram(spark, odd).collect()}
    total = ref.groupby("position").size()
    for (pos, cnt), n in ref.groupby(["position", ref["iterruption_count"].map(lambda c: -999 if c is None else c)]).size().items():
        key = (pos, None if cnt == -999 else cnt)
        assert hist[key][0] == n and hist[key][1] == pytest.approx(n / total[pos])

    rows = ref[ref["id"].notna() & ref["ts"].notna() & ref["average_angle_speed"].map(_finite)]
    got = {
        (r.vehicle, r.position, r.id, r.day, r.hour): (r.readings, r.median)
        for r in sensors.exact_speed_median_hourly(spark, odd).collect()
    }
    n = 0
    for (v, p, i, d, h), g in rows.groupby(
        [rows["vehicle"].map(lambda x: "\x00null" if x is None else x), "position", "id", rows["ts"].map(lambda t: t.date()), rows["ts"].map(lambda t: t.hour)]
    ):
        key = (None if v == "\x00null" else v, p, i, d, h)
        assert got[key][0] == len(g)
        assert got[key][1] == pytest.approx(float(np.median(list(g["average_angle_speed"]))))
        n += 1
    assert n == len(got)


def test_control_derived_jobs(spark, odd, ref_control):
    speed_cols = [f"{p}_avg_angle_speed_diff" for p in brute_pairs()]
    got = {_ckey(r): (r.worst_pair, r.worst_gap) for r in alignment.worst_pair_per_minute(spark, odd).collect()}
    assert len(got) == len(ref_control)
    for row in ref_control:
        vals = [row[c] for c in speed_cols]
        present = [(v, i) for i, v in enumerate(vals) if v is not None]
        want = (None, None)
        if present:
            top = max(v for v, _ in present)
            first = min(i for v, i in present if v == top)
            want = (brute_pairs()[first], top)
        assert got[_ckey_dict(row)] == want

    alerts = {_ckey(r): list(r.breaches) for r in alignment.gap_threshold_alerts(spark, odd).collect()}
    want_alerts = {}
    for row in ref_control:
        b = [f"{p}_momentum" for p in brute_pairs() if row[f"{p}_avg_angle_momentum_diff"] is not None and row[f"{p}_avg_angle_momentum_diff"] > Decimal("0.50")]
        b += [f"{p}_speed" for p in brute_pairs() if row[f"{p}_avg_angle_speed_diff"] is not None and row[f"{p}_avg_angle_speed_diff"] > Decimal("10.00")]
        if b:
            want_alerts[_ckey_dict(row)] = b
    assert alerts == want_alerts

    top = alignment.top_speed_gap_minutes(spark, odd).collect()
    by_vehicle = defaultdict(list)
    for row in ref_control:
        m = [row[c] for c in speed_cols if row[c] is not None]
        if m:
            by_vehicle[row["vehicle"]].append((max(m), row))
    want_top = set()
    for v, items in by_vehicle.items():
        def sort_key(item):
            gap, row = item
            ids = tuple((row[c] is not None, row[c] or "") for c in ("bl_id", "br_id", "fl_id", "fr_id"))
            return (-gap, row["recordered_date"], row["recordered_hour"], row["recordered_minute"], ids)
        for rank, (gap, row) in enumerate(sorted(items, key=sort_key)[:10], start=1):
            want_top.add((v, rank, row["recordered_date"], row["recordered_hour"], row["recordered_minute"], gap))
    assert {(r.vehicle, r.rank, r.recordered_date, r.recordered_hour, r.recordered_minute, r.max_speed_gap) for r in top} == want_top

    rolling = {_ckey(r): (r.window_rows, r.rolling_mean) for r in alignment.rolling_gap_mean(spark, odd).collect()}
    import datetime as dt

    def t_of(row):
        return dt.datetime.combine(row["recordered_date"], dt.time(row["recordered_hour"], row["recordered_minute"]))

    per_vehicle = defaultdict(list)
    for row in ref_control:
        m = [row[c] for c in speed_cols if row[c] is not None]
        per_vehicle[row["vehicle"]].append((t_of(row), float(max(m)) if m else None))
    for row in ref_control:
        t = t_of(row)
        window = [m for (u, m) in per_vehicle[row["vehicle"]] if t - dt.timedelta(minutes=9) <= u <= t]
        ms = [m for m in window if m is not None]
        n, mean = rolling[_ckey_dict(row)]
        assert n == len(window)
        assert (mean is None and not ms) or mean == pytest.approx(sum(ms) / len(ms))


def brute_pairs():
    return [f"{a}_{b}" for a, b in brute.PAIRS]


def _ckey(r):
    return (r.vehicle, r.recordered_date, r.recordered_hour, r.recordered_minute, r.bl_id, r.br_id, r.fl_id, r.fr_id)


def _ckey_dict(row):
    return (row["vehicle"], row["recordered_date"], row["recordered_hour"], row["recordered_minute"], row["bl_id"], row["br_id"], row["fl_id"], row["fr_id"])


def test_registry_enrichment_and_inspection_lookup(spark, odd, ref_control):
    import datetime as dt

    drones = pd.read_parquet(os.path.join(odd, "drones.parquet"))
    got = {_ckey(r): (r.drone_id, r.model, r.site) for r in fleet.registry_enriched_control(spark, odd).collect()}
    assert len(got) == len(ref_control)
    for row in ref_control:
        start = pd.Timestamp(dt.datetime.combine(row["recordered_date"], dt.time(row["recordered_hour"], row["recordered_minute"]))).tz_localize("UTC")
        cands = drones[(drones["drone_key"] == row["vehicle"]) & (drones["commissioned_at"] <= start)] if row["vehicle"] is not None else drones.iloc[0:0]
        if len(cands):
            best = cands.sort_values(["commissioned_at", "drone_id"]).iloc[-1]
            want = (int(best["drone_id"]), best["model"], best["site"])
            want = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in want)
        else:
            want = (None, None, None)
        assert got[_ckey_dict(row)] == want

    insp = pd.read_parquet(os.path.join(odd, "inspections.parquet"))
    got = {r.inspection_id: r for r in fleet.last_control_before_inspection(spark, odd).collect()}
    assert set(got) == set(insp["inspection_id"])
    for i in insp.itertuples(index=False):
        keys = set(drones.loc[drones["drone_id"] == i.drone_id, "drone_key"])
        cands = []
        for row in ref_control:
            if row["vehicle"] in keys:
                start = pd.Timestamp(dt.datetime.combine(row["recordered_date"], dt.time(row["recordered_hour"], row["recordered_minute"]))).tz_localize("UTC")
                if start <= i.inspected_at:
                    ids = tuple((row[c] is not None, row[c] or "") for c in ("bl_id", "br_id", "fl_id", "fr_id"))
                    cands.append((-start.value, ids, row))
        r = got[i.inspection_id]
        if not cands:
            assert r.vehicle is None and r.recordered_date is None
        else:
            best = min(cands, key=lambda c: (c[0], c[1]))[2]
            assert (r.vehicle, r.recordered_date, r.recordered_hour, r.recordered_minute, r.bl_id) == (
                best["vehicle"], best["recordered_date"], best["recordered_hour"], best["recordered_minute"], best["bl_id"]
            )


def test_readings_outside_service(spark, odd, ref):
    drones = pd.read_parquet(os.path.join(odd, "drones.parquet"))
    keys = set(drones["drone_key"])
    want = set()
    for r in ref.itertuples(index=False):
        if r.vehicle is None or r.ts is None or r.vehicle not in keys:
            continue
        t = pd.Timestamp(r.ts).tz_localize("UTC")
        regs = drones[drones["drone_key"] == r.vehicle]
        inside = any((t >= c) and (pd.isna(x) or t < x) for c, x in zip(regs["commissioned_at"], regs["retired_at"]))
        if not inside:
            want.add((r.topic, r.partition, r.offset))
    got = {(r.topic, r.partition, r.offset) for r in fleet.readings_outside_service(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("batch_rows", [None, 7])
def test_ewma_matches_recurrence(spark, odd, ref, batch_rows):
    # Tiny Arrow batches make sensor days span batches, exercising the carried state.
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(conf)
    if batch_rows:
        spark.conf.set(conf, str(batch_rows))
    try:
        _check_ewma(spark, odd, ref)
    finally:
        spark.conf.set(conf, previous)


def _check_ewma(spark, odd, ref):
    rows = ref[ref["id"].notna() & ref["ts"].notna() & ref["average_angle_speed"].map(_finite)].copy()
    rows["vkey"] = rows["vehicle"].map(lambda v: "\x00null" if v is None else v)
    rows = rows.sort_values(["vkey", "position", "id", "ts", "topic", "partition", "offset"], kind="mergesort")
    want = {}
    for _, g in rows.groupby(["vkey", "position", "id"], sort=False):
        e = None
        for r in g.itertuples(index=False):
            e = r.average_angle_speed if e is None else 0.1 * r.average_angle_speed + 0.9 * e
            want[(r.topic, r.partition, r.offset)] = e
    got = {(r.topic, r.partition, r.offset): r.ewma for r in models.ewma_speed(spark, odd).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_approximate_jobs_within_bounds(spark, odd, ref):
    rows = ref[ref["ts"].notna() & ref["average_angle_speed"].map(_finite)]
    got = {(r.position, r.day): r for r in sensors.approx_speed_percentiles(spark, odd).collect()}
    for (pos, day), g in rows.groupby([rows["position"], rows["ts"].map(lambda t: t.date())]):
        s = sorted(g["average_angle_speed"])
        n = len(s)
        r = got[(pos, day)]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = s.index(v) + 1
            hi = n - s[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n)) <= 0.01 * n + 1 or lo <= q * n <= hi

    ids = ref[ref["id"].notna() & ref["ts"].notna()]
    got = {r.day: r for r in sensors.approx_distinct_sensors(spark, odd).collect()}
    for day, g in ids.groupby(ids["ts"].map(lambda t: t.date())):
        exact = g["id"].nunique()
        assert got[day].readings == len(g)
        assert abs(got[day].approx_ids - exact) <= round(0.05 * exact)
