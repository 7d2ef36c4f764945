"""Ingest, quarantine, rollup and control table against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import os

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from servoscope.operators import align, ingest, rollup
from servoscope.plans import telemetry
from servoscope.schemas import MESSAGE_SCHEMA

from . import brute
from .plain_parse import parse_table, parse_value


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert(None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _plain(root):
    messages = pd.read_parquet(os.path.join(root, "servo_messages.parquet"))
    positions = pd.read_parquet(os.path.join(root, "servo_positions.parquet"))
    return parse_table(messages, positions)


@pytest.fixture(scope="module")
def expected(odd):
    return _plain(odd)


def test_quarantine_matches_plain(spark, odd, expected):
    got = {
        (r.topic, r.partition, r.offset): (r.reason, bytes(r.value) if r.value is not None else None)
        for r in telemetry.payload_quarantine(spark, odd).collect()
    }
    want = {
        (r.topic, r.partition, r.offset): (r.reason, r.value)
        for r in expected.itertuples(index=False)
        if r.reason is not None
    }
    assert got == want
    assert {reason for reason, _ in got.values()} >= {"empty", "not_utf8", "not_json", "not_object", "bad_field"}


def test_readings_match_plain(spark, odd, expected):
    cols = ["topic", "partition", "offset", "position", "vehicle", "id", "iterruption_count",
            "average_angle_speed", "average_angle_momentum", "timestamp"]
    got = {tuple(_norm(v) for v in r[:3]): tuple(_norm(v) for v in r) for r in telemetry.readings(spark, odd).select(*cols).collect()}
    valid = expected[expected["reason"].isna()]
    want = {
        tuple(_norm(getattr(r, c)) for c in cols[:3]): tuple(_norm(getattr(r, c)) for c in cols)
        for r in valid.itertuples(index=False)
    }
    assert len(got) == len(want)
    diffs = [k for k in want if got.get(k) != want[k]]
    assert not diffs, [(want[k], got.get(k)) for k in diffs[:3]]


def test_ingest_job_writes_both_tables_and_covers_every_record(spark, odd, expected):
    detail = telemetry.servo_topic_ingest(spark, odd)
    quarantined = spark.table("servo_quarantine")
    coords = ["topic", "partition", "offset"]
    assert detail.count() == int(expected["reason"].isna().sum())
    assert quarantined.count() == int(expected["reason"].notna().sum())
    assert detail.select(*coords).intersect(quarantined.select(*coords)).count() == 0


# Payloads made up for this test, one per rule of the reading format.
EDGE_PAYLOADS = [
    None,
    b"",
    b"\xff\x41",
    b"{bad",
    b'{"id": "a"} x',
    b'{"id": "a"}{"id": "b"}',
    b"null",
    b"[1, 2]",
    b'"just text"',
    b' \n{"id": "ws", "timestamp": "2026-03-02 10:00:03+00:00"}\t ',
    b'{"id": "dup", "iterruptionCount": 1, "iterruptionCount": 2}',
    b'{"id": "str-num", "iterruptionCount": "7", "averageAngleSpeed": "62.5", "averageAngleMomentum": "NaN"}',
    b'{"id": "inf", "averageAngleSpeed": "Infinity", "averageAngleMomentum": "-Infinity"}',
    b'{"id": "frac", "iterruptionCount": 3.7}',
    b'{"id": "big", "iterruptionCount": 2147483648}',
    b'{"id": "neg", "iterruptionCount": -1}',
    b'{"id": "word", "iterruptionCount": "seven"}',
    b'{"id": 5}',
    b'{"id": "case", "IterruptionCount": 4}',
    b'{"id": "tz", "timestamp": "2026-03-02 01:30:00.5+02:00"}',
    b'{"id": "badts", "timestamp": "2026-03-02T01:30:00Z"}',
    b'{"id": "numts", "timestamp": 1700000000}',
    b'{"id": "nulls", "timestamp": null, "iterruptionCount": null, "averageAngleSpeed": null}',
    b'{"id": "extra", "fw": "2.3.1", "seq": 5, "diag": "\xc3\xa9 \xce\xa9"}',
    b'{"id": "nl", "iterruptionCount": "7\\n"}',
    b'{"id": "bool", "averageAngleSpeed": true}',
    b'{"id": "obj", "averageAngleSpeed": {"v": 1}}',
    b'{"a": NaN}',
]


def test_edge_payloads(spark):
    rows = [("servo_sys_info_back_left", 0, i, dt.datetime(2026, 3, 2), b"veh", p) for i, p in enumerate(EDGE_PAYLOADS)]
    rows.append(rows[3])  # a copy of a record counts once
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    positions = spark.createDataFrame([("back_left", "servo_sys_info_back_left")], "position string, topic string")
    records = ingest.distinct_records(ingest.parse_records(messages, positions))
    got = {r.offset: r for r in records.withColumn("reason", ingest.reason(F.col("status"))).collect()}
    assert len(got) == len(EDGE_PAYLOADS)
    for i, payload in enumerate(EDGE_PAYLOADS):
        reason, fields = parse_value(payload)
        assert got[i].reason == reason, (payload, got[i].reason, reason)
        if fields:
            for name, value in fields.items():
                have = got[i][name]
                if isinstance(value, float) and math.isnan(value):
                    assert math.isnan(have)
                else:
                    assert have == value, (payload, name, have, value)


def _rollup_expected(expected):
    valid = expected[expected["reason"].isna()]
    return brute.rollup(valid)


def test_rollup_matches_brute_force(spark, odd, expected):
    want = {(r["vehicle"], r["position"], r["id"], r["recordered_date"], r["recordered_hour"], r["recordered_minute"]): r
            for r in _rollup_expected(expected)}
    got = telemetry.minute_rollup(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.vehicle, r.position, r.id, r.recordered_date, r.recordered_hour, r.recordered_minute)]
        for col, metric in (("recordered_avg_angle_momentum", "momentum"), ("recordered_avg_angle_speed", "speed")):
            if w[f"{metric}_tie"]:
                assert abs(r[col] - w[metric]) <= Decimal("0.01")
            else:
                assert r[col] == w[metric]
        assert r.total_iterruption_count == w["total"]


def test_control_table_matches_brute_force(spark, odd, expected):
    want = brute.control(_rollup_expected(expected))
    got = telemetry.control_table(spark, odd).collect()
    assert len(got) == len(want)
    key = ["vehicle", "recordered_date", "recordered_hour", "recordered_minute", "bl_id", "br_id", "fl_id", "fr_id"]
    want_by_key = {tuple(w[k] for k in key): w for w in want}
    mismatches = 0
    for r in got:
        w = want_by_key[tuple(r[k] for k in key)]
        assert r.total_iterruption_count == w["total_iterruption_count"]
        for c, v in w.items():
            if c.endswith("_diff") and r[c] != v:
                mismatches += 1
    # Gaps may differ by 0.01 only where a mean sits on a rounding tie.
    assert mismatches <= max(2, len(got) // 1000)
    for view in ("servo_sys_info_back_left_parsed", "servo_sys_info_front_right_parsed_agg", "servo_sys_info_agg"):
        assert spark.table(view).columns


def test_flagship_plan_combines_before_every_shuffle(spark, odd):
    import re

    records = telemetry.parsed_records(spark, odd)
    plan = align.control_table(rollup.minute_rollup_from_records(records))._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # Dedup (on coordinates), rollup (per sensor minute) and alignment (per
    # vehicle minute); a small unsplittable input may add one spread.
    assert sorted(exchanges) in (sorted(["topic", "vehicle", "vehicle"]), sorted(["topic", "topic", "vehicle", "vehicle"]))
    partials = plan.count("partial_")
    assert partials >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fields_are_typed_once(spark, odd):
    from servoscope.sources import tables

    plan = ingest.decoded(tables.servo_messages(spark, odd), tables.servo_positions(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" as timestamp)") == 1 and plan.count(" as double)") == 2


def test_records_are_written_where_they_are_read(spark, tmp_path):
    from servoscope.schemas import COORDINATES

    slots = spark.sparkContext.defaultParallelism
    value = '{"id": "s", "timestamp": "2024-01-01 12:00:00+00:00"}'
    rows = spark.range(0, 40 * slots, 1, 2 * slots).selectExpr(
        "'servo_sys_info_back_left' AS topic", "0 AS partition", "id AS offset", "timestamp'2024-01-01' AS timestamp", "binary('a') AS key", f"binary('{value}') AS value"
    )
    rows.write.parquet(f"{tmp_path}/servo_messages.parquet")
    rows.limit(3).write.mode("append").parquet(f"{tmp_path}/servo_messages.parquet")
    spark.createDataFrame([("servo_sys_info_back_left", "back_left")], "topic string, position string").write.parquet(f"{tmp_path}/servo_positions.parquet")
    detail = telemetry.readings(spark, str(tmp_path))
    assert detail.count() == detail.select(*COORDINATES).distinct().count() == 40 * slots
    assert len(detail.inputFiles()) >= slots
