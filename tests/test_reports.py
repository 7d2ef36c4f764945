"""Report jobs over rollup, control rows, registry and raw records, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from servoscope.plans import alignment, fleet, models, quality, sensors

from . import brute
from .plain_parse import parse_table

PAIRS = [f"{a}_{b}" for a, b in brute.PAIRS]


def _finite(x):
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def _vk(v):
    return "\x00null" if v is None else v


def _start(row):
    return dt.datetime.combine(row["recordered_date"], dt.time(row["recordered_hour"], row["recordered_minute"]))


def test_coverage_long_form_and_hourly(spark, odd, ref_rollup, ref_control):
    active = defaultdict(set)
    for r in ref_rollup:
        if r["recordered_date"] is not None:
            active[(r["vehicle"], r["recordered_date"])].add((r["recordered_hour"], r["recordered_minute"]))
    aligned = defaultdict(set)
    for r in ref_control:
        aligned[(r["vehicle"], r["recordered_date"])].add((r["recordered_hour"], r["recordered_minute"]))
    got = {(r.vehicle, r.recordered_date): (r.active_minutes, r.control_minutes, r.coverage) for r in alignment.control_coverage_daily(spark, odd).collect()}
    assert got == {k: (len(v), len(aligned[k]), len(aligned[k]) / len(v)) for k, v in active.items()}

    long = alignment.pair_gaps_long(spark, odd).collect()
    assert len(long) == 12 * len(ref_control)
    assert Counter((r.pair, r.metric) for r in long) == Counter({(p, m): len(ref_control) for p in PAIRS for m in ("momentum", "speed")})

    per_hour = defaultdict(list)
    for r in ref_control:
        per_hour[(r["vehicle"], r["recordered_date"], r["recordered_hour"])].append(r)
    got = {(r.vehicle, r.recordered_date, r.recordered_hour): r for r in alignment.hourly_gap_summary(spark, odd).collect()}
    assert len(got) == len(per_hour)
    for k, rows in per_hour.items():
        s = [r[f"{p}_avg_angle_speed_diff"] for r in rows for p in PAIRS if r[f"{p}_avg_angle_speed_diff"] is not None]
        m = [r[f"{p}_avg_angle_momentum_diff"] for r in rows for p in PAIRS if r[f"{p}_avg_angle_momentum_diff"] is not None]
        g = got[k]
        assert g.control_rows == len(rows)
        assert g.max_speed_gap == (max(s) if s else None)
        assert g.max_momentum_gap == (max(m) if m else None)
        assert (g.mean_speed_gap is None and not s) or g.mean_speed_gap == pytest.approx(float(sum(s)) / len(s))
        assert (g.mean_momentum_gap is None and not m) or g.mean_momentum_gap == pytest.approx(float(sum(m)) / len(m))


def test_rollup_newest_first_numbering(spark, odd, ref_rollup):
    rows = [r for r in ref_rollup if r["position"] == "front_right"]

    def neg(x):
        return (0,) if x is None else (1, -x.toordinal() if isinstance(x, dt.date) else -x)

    def key(r):
        return (neg(r["recordered_date"]), neg(r["recordered_hour"]), neg(r["recordered_minute"]),
                (r["vehicle"] is not None, r["vehicle"] or ""), (r["id"] is not None, r["id"] or ""))

    want = [(r["vehicle"], r["id"], r["recordered_date"], r["recordered_hour"], r["recordered_minute"]) for r in sorted(rows, key=key)]
    got = sorted(alignment.rollup_newest_first(spark, odd).collect(), key=lambda r: r.row_number)
    assert [r.row_number for r in got] == list(range(1, len(want) + 1))
    assert [(r.vehicle, r.id, r.recordered_date, r.recordered_hour, r.recordered_minute) for r in got] == want


def _registration(drones, vehicle, start):
    if vehicle is None:
        return None
    c = drones[(drones["drone_key"] == vehicle) & (drones["commissioned_at"] <= pd.Timestamp(start).tz_localize("UTC"))]
    if not len(c):
        return None
    return c.sort_values(["commissioned_at", "drone_id"]).iloc[-1]


def test_site_and_model_summaries(spark, odd, ref_control):
    drones = pd.read_parquet(os.path.join(odd, "drones.parquet"))
    sites = defaultdict(list)
    models_ = defaultdict(list)
    for r in ref_control:
        reg = _registration(drones, r["vehicle"], _start(r))
        site = None if reg is None or reg["site"] is None else reg["site"]
        site_norm = "unknown" if site is None else site.strip().lower()
        sites[(site_norm, r["recordered_date"])].append(r)
        model = "unknown" if reg is None or reg["model"] is None else reg["model"]
        for p in PAIRS:
            g = r[f"{p}_avg_angle_speed_diff"]
            if g is not None:
                models_[(model, p)].append(g)
    got = {(r.site_norm, r.recordered_date): r for r in fleet.site_daily_summary(spark, odd).collect()}
    assert set(got) == set(sites)
    for k, rows in sites.items():
        worst = [max(v) for v in ([r[f"{p}_avg_angle_speed_diff"] for p in PAIRS if r[f"{p}_avg_angle_speed_diff"] is not None] for r in rows) if v]
        g = got[k]
        assert g.control_rows == len(rows)
        assert g.vehicles == len({r["vehicle"] for r in rows if r["vehicle"] is not None})
        assert g.alert_rows == sum(1 for r in rows if any((r[f"{p}_avg_angle_speed_diff"] or 0) > Decimal("10.00") for p in PAIRS))
        assert (g.mean_max_speed_gap is None and not worst) or g.mean_max_speed_gap == pytest.approx(float(sum(worst)) / len(worst))
    got = {(r.model_name, r.pair): (r.rows, r.max_speed_gap, r.mean_speed_gap) for r in fleet.model_pair_gap_summary(spark, odd).collect()}
    assert set(got) == set(models_)
    for k, v in models_.items():
        assert got[k][0] == len(v) and got[k][1] == max(v) and got[k][2] == pytest.approx(float(sum(v)) / len(v))


def test_sensor_id_conflicts_cube_and_windows(spark, odd, ref):
    places = defaultdict(set)
    counts = Counter()
    for r in ref.itertuples(index=False):
        if r.id is not None:
            places[r.id].add((r.vehicle, r.position))
            counts[r.id] += 1
    want = {i: (len(p), counts[i], sorted({q for _, q in p})) for i, p in places.items() if len(p) >= 2}
    got = {r.id: (r.places, r.readings, list(r.positions)) for r in sensors.sensor_id_conflicts(spark, odd).collect()}
    assert got == want

    timed = ref[ref["ts"].notna()]
    cube = Counter()
    inter = defaultdict(list)
    for r in timed.itertuples(index=False):
        day = r.ts.date()
        for level, key in ((0, (r.vehicle, r.position, day)), (1, (r.vehicle, None, day)), (2, (None, None, day)), (3, (None, None, None))):
            cube[(level, *key)] += 1
            if r.iterruption_count is not None:
                inter[(level, *key)].append(r.iterruption_count)
    got = {(r.level, r.vehicle, r.position, r.day): (r.readings, r.interruptions) for r in sensors.interruptions_cube(spark, odd).collect()}
    assert got == {k: (n, sum(inter[k]) if inter[k] else None) for k, n in cube.items()}

    windows = defaultdict(list)
    for r in timed.itertuples(index=False):
        m = r.ts.floor("min")
        for back in range(5):
            windows[(r.vehicle, r.position, m - pd.Timedelta(minutes=back))].append(r)
    got = {(r.vehicle, r.position, pd.Timestamp(r.window_start)): r for r in sensors.sliding_speed_windows(spark, odd).collect()}
    assert len(got) == len(windows)
    for k, rows in windows.items():
        g = got[k]
        speeds = [r.average_angle_speed for r in rows if _finite(r.average_angle_speed)]
        counts_ = [r.iterruption_count for r in rows if r.iterruption_count is not None]
        assert g.readings == len(rows)
        assert (g.mean_speed is None and not speeds) or g.mean_speed == pytest.approx(sum(speeds) / len(speeds))
        assert g.max_iterruption_count == (max(counts_) if counts_ else None)


def test_zscores_drift_and_correlation(spark, odd, ref):
    rows = ref[ref["id"].notna() & ref["ts"].notna() & ref["average_angle_speed"].map(_finite)]
    want = set()
    for _, g in rows.groupby([rows["vehicle"].map(_vk), "position", "id", rows["ts"].map(lambda t: (t.date(), t.hour))]):
        s = np.array(list(g["average_angle_speed"]), dtype=float)
        if len(s) < 3 or s.std(ddof=1) == 0:
            continue
        z = (s - s.mean()) / s.std(ddof=1)
        for (r, zz) in zip(g.itertuples(index=False), z):
            if abs(zz) > 3 + 1e-9:
                want.add((r.topic, r.partition, r.offset))
    got = {(r.topic, r.partition, r.offset) for r in sensors.speed_zscore_outliers(spark, odd).collect()}
    assert want <= got and len(got - want) <= 1

    timed = ref[ref["ts"].notna() & ref["average_angle_speed"].map(_finite)]

    def bins(values):
        idx = np.clip(np.floor((np.array(values) - 50) / 2.5), 0, 9).astype(int)
        share = np.bincount(idx, minlength=10) / len(values)
        return np.maximum(share, 0.0001)

    got = {(r.position, r.day): (r.readings, r.psi) for r in sensors.distribution_drift_daily(spark, odd).collect()}
    for pos, g in timed.groupby("position"):
        base = g[g["ts"].map(lambda t: t.date()) == dt.date(2026, 3, 2)]
        q = bins(list(base["average_angle_speed"])) if len(base) else np.full(10, 0.0001)
        for day, d in g.groupby(g["ts"].map(lambda t: t.date())):
            p = bins(list(d["average_angle_speed"]))
            assert got[(pos, day)][0] == len(d)
            assert got[(pos, day)][1] == pytest.approx(float(np.sum((p - q) * np.log(p / q))), abs=1e-9)

    x = defaultdict(list)
    for r in timed.itertuples(index=False):
        x[(_vk(r.vehicle), r.position, r.ts.floor("min"))].append(r.average_angle_speed)
    code = {"back_left": "bl", "back_right": "br", "front_left": "fl", "front_right": "fr"}
    series = defaultdict(dict)
    for (v, p, m), vals in x.items():
        series[(v, m)][code[p]] = sum(vals) / len(vals)
    pairs = defaultdict(list)
    for (v, m), per in series.items():
        for a, b in brute.PAIRS:
            if a in per and b in per:
                pairs[(v, m.date(), f"{a}_{b}")].append((per[a], per[b]))
    got = {(_vk(r.vehicle), r.day, r.pair): (r.minutes, r.correlation) for r in sensors.sensor_speed_correlation(spark, odd).collect()}
    assert set(got) == set(pairs)
    for k, xy in pairs.items():
        a = np.array([p[0] for p in xy])
        b = np.array([p[1] for p in xy])
        n, c = got[k]
        assert n == len(xy)
        if len(xy) < 3 or a.var() == 0 or b.var() == 0:
            assert c is None or len(xy) >= 3
        else:
            assert c == pytest.approx(float(np.corrcoef(a, b)[0, 1]), abs=1e-6)


def test_inspection_features(spark, odd, ref):
    insp = pd.read_parquet(os.path.join(odd, "inspections.parquet"))
    drones = pd.read_parquet(os.path.join(odd, "drones.parquet"))
    got = {r.inspection_id: r for r in fleet.inspection_features(spark, odd).collect()}
    assert set(got) == set(insp["inspection_id"])
    for i in insp.itertuples(index=False):
        pos = None if i.position is None else i.position.strip().lower().replace(" ", "_")
        pos = pos if pos in ("back_left", "back_right", "front_left", "front_right") else None
        keys = set(drones.loc[drones["drone_id"] == i.drone_id, "drone_key"])
        cut = i.inspected_at.tz_convert(None)
        rows = [r for r in ref.itertuples(index=False) if r.vehicle in keys and r.position == pos and r.ts is not None and r.ts < cut]
        g = got[i.inspection_id]
        assert g.position_norm == pos
        assert g.readings == len(rows)
        speeds = [r.average_angle_speed for r in rows if _finite(r.average_angle_speed)]
        assert (g.mean_speed is None and not speeds) or g.mean_speed == pytest.approx(sum(speeds) / len(speeds))


def test_payload_profiles_and_quarantine_summary(spark, odd):
    messages = pd.read_parquet(os.path.join(odd, "servo_messages.parquet"))
    seen = set()
    fields = Counter()
    nulls = Counter()
    shapes = Counter()
    for r in messages.itertuples(index=False):
        k = (r.topic, r.partition, r.offset)
        if k in seen or r.value is None:
            continue
        seen.add(k)
        try:
            text = bytes(r.value).decode("utf-8")
            pairs = json.loads(text, object_pairs_hook=lambda p: p, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)) or not text.lstrip(" \t\n\r").startswith("{"):
            continue
        last = dict(pairs)
        for name in {n for n, _ in pairs}:
            fields[(r.topic, name)] += 1
            if last[name] is None:
                nulls[(r.topic, name)] += 1
        ts = last.get("timestamp")
        if isinstance(ts, str):
            shapes[(r.topic, re.sub("[0-9]", "9", ts), ts[-6:])] += 1
    got = {(r.topic, r.field): (r.records, r.with_null) for r in quality.field_presence_profile(spark, odd).collect()}
    assert got == {k: (n, nulls[k]) for k, n in fields.items()}
    got = {(r.topic, r.shape, r.offset_text): r.records for r in quality.timestamp_shape_profile(spark, odd).collect()}
    assert got == dict(shapes)

    positions = pd.read_parquet(os.path.join(odd, "servo_positions.parquet"))
    table = parse_table(messages, positions)
    table["day"] = table["broker_time"].map(lambda t: pd.Timestamp(t).tz_convert("UTC").date())
    totals = table.groupby(["topic", "day"]).size()
    bad = table[table["reason"].notna()].groupby(["topic", "reason", "day"]).size()
    got = {(r.topic, r.reason, r.day): (r.records, r.share) for r in quality.quarantine_summary(spark, odd).collect()}
    assert got == {k: (n, pytest.approx(n / totals[(k[0], k[2])])) for k, n in bad.items()}


def test_heavy_hitters_within_bounds(spark, odd):
    messages = pd.read_parquet(os.path.join(odd, "servo_messages.parquet"))
    distinct = messages.drop_duplicates(["topic", "partition", "offset"])
    vehicles = distinct["key"].map(lambda k: None if k is None else bytes(k).decode("utf-8", "replace"))
    counts = Counter(vehicles)
    n = len(distinct)
    got = {r.vehicle: r.est_records for r in quality.heavy_hitter_vehicles(spark, odd).collect()}
    for v, c in counts.items():
        if c >= 0.05 * n:
            assert v in got
        if c < 0.04 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - counts[v]) <= 0.01 * n


def test_model_jobs_are_well_formed(spark, odd):
    scores = models.servo_anomaly_scores(spark, odd)
    assert scores.filter("anomaly_score < 0").count() == 0
    profiles = models.minute_profile_clusters(spark, odd).collect()
    assert {r.profile for r in profiles} <= set(range(models.PROFILES))
    changes = models.speed_changepoints(spark, odd).collect()
    assert all(abs(r.shift) > models.CHANGE_MIN_SHIFT for r in changes)


def _auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fault_classifier_auc(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    probs = {r.inspection_id: r.fault_probability for r in models.servo_fault_classifier(spark, root).collect()}
    insp = pd.read_parquet(os.path.join(root, "inspections.parquet"))
    test = insp[insp["inspection_id"] % 5 == 0]
    assert set(probs) == set(test["inspection_id"])
    assert all(0.0 <= p <= 1.0 for p in probs.values())
    features = {r.inspection_id: r.readings for r in fleet.inspection_features(spark, root).collect()}
    rows = [(int(r.servo_fault), probs[r.inspection_id]) for r in test.itertuples(index=False) if features[r.inspection_id] >= 50]
    labels = [y for y, _ in rows]
    if min(labels.count(0), labels.count(1)) >= 10:
        assert _auc(labels, [p for _, p in rows]) >= 0.75


def test_flight_disagreement_summary(spark, odd, ref, ref_control):
    from .test_analytics import _flights

    flights = _flights(ref)
    got = {(r.vehicle, r.start_time): r for r in sensors.flight_disagreement_summary(spark, odd).collect()}
    assert len(got) == len(flights)
    by_vehicle = defaultdict(list)
    for row in ref_control:
        by_vehicle[row["vehicle"]].append(row)
    for f in flights:
        start, end = f[0].ts, f[-1].ts
        rows = [r for r in by_vehicle[f[0].vehicle] if start.floor("min") <= pd.Timestamp(_start(r)) <= end]
        g = got[(f[0].vehicle, start.to_pydatetime())]
        assert g.control_rows == len(rows)
        speeds = [r[f"{p}_avg_angle_speed_diff"] for r in rows for p in PAIRS if r[f"{p}_avg_angle_speed_diff"] is not None]
        assert g.max_speed_gap == (max(speeds) if speeds else None)
        assert g.alert_rows == sum(1 for r in rows if any((r[f"{p}_avg_angle_speed_diff"] or 0) > Decimal("10.00") for p in PAIRS))


def test_fault_risk_ranks_every_servo_once(spark, odd):
    drones = pd.read_parquet(os.path.join(odd, "drones.parquet"))
    rows = models.fault_risk_scoring(spark, odd).collect()
    assert len(rows) == 4 * len(drones)
    assert sorted(r.risk_rank for r in rows) == list(range(1, len(rows) + 1))
    assert all(0.0 <= r.fault_probability <= 1.0 for r in rows)
    ordered = sorted(rows, key=lambda r: r.risk_rank)
    assert all(a.fault_probability >= b.fault_probability for a, b in zip(ordered, ordered[1:]))


def test_sensor_health_daily(spark, odd):
    messages = pd.read_parquet(os.path.join(odd, "servo_messages.parquet"))
    positions = pd.read_parquet(os.path.join(odd, "servo_positions.parquet"))
    table = parse_table(messages, positions)

    def out(v, lo, hi):
        return v is not None and (not _finite(float(v)) or v < lo or v > hi)

    want = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in table.itertuples(index=False):
        k = (r.vehicle, r.position, pd.Timestamp(r.broker_time).tz_convert("UTC").date())
        w = want[k]
        w[0] += 1
        if r.reason is None:
            w[1] += 1
            if out(r.iterruption_count, 0, 10) or out(r.average_angle_speed, 50, 75) or out(r.average_angle_momentum, 1, 2):
                w[3] += 1
            if r.id is not None:
                w[4].add(r.id)
        else:
            w[2] += 1
    got = {
        (r.vehicle, r.position, r.day): (r.records, r.valid_readings, r.quarantined, r.out_of_range_readings, r.sensor_ids, r.quarantine_share)
        for r in quality.sensor_health_daily(spark, odd).collect()
    }
    assert got == {k: (a, b, c, d, len(e), pytest.approx(c / a)) for k, (a, b, c, d, e) in want.items()}
