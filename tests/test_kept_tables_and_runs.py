"""Stored tables behind the views, consumers over several runs, and what follows from the control table over time."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from servoscope.plans import alignment, fleet, maintenance, streams, telemetry
from servoscope.schemas import CONTROL_COLUMNS, CONTROL_KEY, POSITIONS, ROLLUP_COLUMNS
from servoscope.sources import tables

from . import brute


def same(got, want) -> bool:
    rows = lambda df: Counter(repr(tuple(r)) for r in df.collect())
    return rows(got) == rows(want.select(*got.columns))


def test_position_views_list_detail_and_rollup(spark, odd):
    found = telemetry.position_views(spark, odd)
    readings = telemetry.readings(spark, odd)
    rollup = telemetry.rollup_of(readings)
    for position, _ in POSITIONS:
        own = readings.filter(F.col("position") == position)
        for kind in ("parsed", "parsed_general"):
            rows = found.filter(F.col("view") == f"servo_sys_info_{position}_{kind}")
            assert same(rows.select("vehicle", "id", "iterruption_count", "average_angle_speed", "average_angle_momentum", "timestamp"), own)
            assert rows.filter("row_number is not null").isEmpty()
        rows = found.filter(F.col("view") == f"servo_sys_info_{position}_parsed_agg")
        assert same(rows.select(*[c for c in ROLLUP_COLUMNS if c != "position"]), rollup.filter(F.col("position") == position))
        ordered = rows.orderBy("row_number").collect()
        assert [r.row_number for r in ordered] == list(range(1, len(ordered) + 1))
        newest = lambda v: (v is not None, -(v.toordinal() if isinstance(v, dt.date) else v or 0))
        text = lambda v: (v is not None, v or "")
        key = lambda r: (newest(r.recordered_date), newest(r.recordered_hour), newest(r.recordered_minute), text(r.vehicle), text(r.id))
        assert [key(r) for r in ordered] == sorted(map(key, ordered))
        assert set(ordered[0].columns) == set(rollup.columns) - {"position"}
    assert "Scan parquet" in spark.table("servo_sys_info_back_left_parsed_agg")._jdf.queryExecution().executedPlan().toString().replace("FileScan", "Scan")


def test_the_control_table_is_rebuilt_from_shuffled_and_repeated_messages(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    want = telemetry.control_of(telemetry.readings(spark, small))
    assert same(streams.control_feed_replay(spark, small), want)
    feed = streams.control_change_feed(spark, small)
    again = feed.union(feed).orderBy(F.rand(3)).union(feed.filter("batch_id = 1"))
    assert same(streams.rebuilt_control(again), want)


def test_daily_settling_follows_the_control_table(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    found = {(r.as_of, r.recordered_date): (r.control_rows, r.inserted, r.revised) for r in streams.control_settling_daily(spark, small).collect()}
    readings = telemetry.readings(spark, small, with_broker_time=True).cache()
    records = tables.servo_messages(spark, small).join(tables.servo_positions(spark, small).select("topic"), "topic", "left_semi")
    days = [r[0] for r in records.select(F.to_date("timestamp").alias("d")).distinct().orderBy("d").collect()]
    before, expected = {}, {}
    for day in days:
        known = telemetry.control_of(readings.filter(F.to_date("broker_time") <= F.lit(day)))
        now = {tuple(r[c] for c in CONTROL_KEY): tuple(r[c] for c in CONTROL_COLUMNS) for r in known.collect()}
        for date in {k[1] for k in now}:
            own = {k: v for k, v in now.items() if k[1] == date}
            expected[day, date] = (len(own), len(own.keys() - before.keys()), sum(k in before and before[k] != v for k, v in own.items()))
        before = now
    assert found == expected


def test_gap_evidence_matches_all_pairs_of_rows_and_inspections(spark, odd, ref_control):
    inspections, drones = (pd.read_parquet(os.path.join(odd, f"{n}.parquet")) for n in ("inspections", "drones"))
    keys = defaultdict(set)
    for r in drones.itertuples(index=False):
        keys[r.drone_id].add(r.drone_key)
    codes = dict(POSITIONS)
    evidence = []
    for r in inspections.itertuples(index=False):
        code = codes.get((r.position or "").strip(" ").lower().replace(" ", "_"))
        gaps = []
        for c in ref_control if code else []:
            ended = dt.datetime.combine(c["recordered_date"], dt.time(c["recordered_hour"], c["recordered_minute"])) + dt.timedelta(minutes=1)
            if c["vehicle"] in keys[r.drone_id] and pd.Timestamp(ended, tz="UTC") <= pd.Timestamp(r.inspected_at).tz_convert("UTC"):
                gaps += [c[f"{a}_{b}_avg_angle_speed_diff"] for a, b in brute.PAIRS if code in (a, b) and c[f"{a}_{b}_avg_angle_speed_diff"] is not None]
        if gaps:
            evidence.append((sum(gaps), len(gaps), r.servo_fault))
    assert evidence
    faulty = sum(f for _, _, f in evidence)
    found = sorted(fleet.gap_fault_evidence(spark, odd).collect())
    assert len(found) == 10
    for k, r in enumerate(found, 1):
        flagged = [f for total, n, f in evidence if total > Decimal(k) / 2 * n]
        assert (r.threshold, r.inspections, r.faulty, r.flagged, r.hits) == (Decimal(k) / 2, len(evidence), faulty, len(flagged), sum(flagged))
        assert r.precision == (pytest.approx(sum(flagged) / len(flagged)) if flagged else None) and r.recall == (pytest.approx(sum(flagged) / faulty) if faulty else None)


def test_deleted_readings_stay_in_the_rollup(spark, odd, ref):
    found = maintenance.detail_retention(spark, odd)
    assert same(found.select(*ROLLUP_COLUMNS), telemetry.rollup_of(telemetry.readings(spark, odd)))
    last = pd.read_parquet(os.path.join(odd, "servo_messages.parquet"))["timestamp"].max().date()
    kept = Counter((r.vehicle, r.position, r.id, *((r.ts.date(), r.ts.hour, r.ts.minute) if r.ts is not None else (None,) * 3)) for r in ref.itertuples(index=False))
    for r in found.collect():
        key = (r.vehicle, r.position, r.id, r.recordered_date, r.recordered_hour, r.recordered_minute)
        expired = r.recordered_date is not None and r.recordered_date < last - dt.timedelta(days=7)
        assert r.kept_readings == (0 if expired else kept[key])


def test_deviation_history_matches_plain_medians(spark, odd, ref_rollup):
    rows = {tuple(r[c] for c in ("vehicle", "position", "id", "recordered_date", "recordered_hour", "recordered_minute")): r["speed"] for r in ref_rollup}
    null = lambda v: None if v is None or v != v else v
    for r in spark.read.parquet(os.path.join(odd, "stored_rollup.parquet")).collect():
        rows.setdefault((r.vehicle, r.position, r.id, r.recordered_date, r.recordered_hour, r.recordered_minute), r.recordered_avg_angle_speed)
    levels = defaultdict(lambda: defaultdict(list))
    for (vehicle, position, _, *minute), speed in rows.items():
        if null(speed) is not None and None not in minute:
            levels[vehicle, *minute][position].append(float(speed))
    weeks = defaultdict(list)
    for (vehicle, day, *_), own in levels.items():
        if len(own) == 4:
            mean = {p: sum(v) / len(v) for p, v in own.items()}
            for p in mean:
                weeks[vehicle, p, day - dt.timedelta(days=day.weekday())].append(mean[p] - sum(v for q, v in mean.items() if q != p) / 3)
    found = {(r.vehicle, r.position, r.week): r for r in alignment.servo_deviation_history(spark, odd).collect()}
    assert found.keys() == weeks.keys() and len(found) > 20
    for key, deviations in weeks.items():
        assert (found[key].minutes, found[key].median_deviation) == (len(deviations), pytest.approx(statistics.median(deviations), abs=1e-6))
        earlier = max((k for k in weeks if k[:2] == key[:2] and k[2] < key[2]), key=lambda k: k[2], default=None)
        assert found[key].change == (None if earlier is None else pytest.approx(statistics.median(deviations) - statistics.median(weeks[earlier]), abs=1e-6))
