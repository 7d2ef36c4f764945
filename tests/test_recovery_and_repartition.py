"""Recovery of quarantined readings, and topics rewritten with more partitions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from servoscope.config import configure
from servoscope.plans import maintenance, repartition, telemetry
from servoscope.schemas import COORDINATES, MESSAGE_SCHEMA, ROLLUP_COLUMNS, ROLLUP_KEY
from servoscope.sources import tables
from servoscope.streaming import servo
from servoscope.streaming.store import ViewStore

AT = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def rows_of(df, *columns):
    return Counter(repr(tuple(r)) for r in df.select(*columns).collect())


@pytest.fixture
def few(spark):
    """Made up for the test: a group with one bad speed, a new group with a bad time, and a record beyond recovery."""
    configure(spark)
    reading = lambda **fields: json.dumps({"id": "s", "iterruptionCount": 2, "averageAngleSpeed": 60.0, "averageAngleMomentum": 1.5, "timestamp": "2026-03-01 10:00:30+00:00", **fields}).encode()
    values = [reading(), reading(averageAngleSpeed="fast", iterruptionCount=3, averageAngleMomentum=2.5), reading(timestamp="noon"), b"{", reading(id="t")]
    rows = [("t1", 0, k, AT, b"v", value) for k, value in enumerate(values)]
    return spark.createDataFrame(rows + rows[1:2], MESSAGE_SCHEMA), spark.createDataFrame([("t1", "back_left")], "topic string, position string")


def test_bad_fields_become_null_and_the_rest_counts(spark, few, tmp_path):
    messages, positions = few
    store = ViewStore(str(tmp_path))
    maintenance.take_in(spark, store, messages, positions)
    assert servo.quarantine_table(spark, store).count() == 3
    for _ in range(3):
        maintenance.recover_quarantined(spark, store, positions)
        found = {(r.id, r.recordered_minute): tuple(r)[6:] for r in maintenance.recovered_groups(spark, store).collect()}
        assert found == {("s", 0): (Decimal("2.00"), Decimal("60.00"), 5, 1, 1), ("s", None): (Decimal("1.50"), Decimal("60.00"), 2, 0, 1)}
        assert [r.reason for r in servo.quarantine_table(spark, store).collect()] == ["not_json"]
        assert sorted(r.offset for r in servo.detail_table(spark, store).collect()) == [0, 1, 2, 4]
        # The next publication deletes what went out of force, and nothing else.
        store.publish(spark, store.versions(spark))


def test_recovery_touches_only_groups_of_recovered_readings(spark, odd):
    found = maintenance.quarantine_recovery(spark, odd).cache()
    bad = telemetry.payload_quarantine(spark, odd).filter("reason = 'bad_field'").count()
    assert bad > 0 and found.agg(F.sum("recovered")).first()[0] == bad
    before = telemetry.minute_rollup(spark, odd)
    detail = spark.table("servo_detail")
    after = telemetry.rollup_of(detail)
    touched = rows_of(found, *ROLLUP_KEY)
    assert rows_of(found, *ROLLUP_COLUMNS) <= rows_of(after, *ROLLUP_COLUMNS)
    others = lambda df: Counter(repr(tuple(r)) for r in df.select(*ROLLUP_COLUMNS).collect() if repr(tuple(r[c] for c in ROLLUP_KEY)) not in touched)
    assert others(before) == others(after)


def test_keys_go_where_producers_send_them():
    assert [repartition.producer_hash(k) & 0x7FFFFFFF for k in (b"21", b"foobar", b"")] == [-973932308 & 0x7FFFFFFF, -790332482 & 0x7FFFFFFF, 275646681]
    assert (repartition.producer_hash(b"bench-rig-01") & 0x7FFFFFFF) % 8 == 7
    assert (repartition.producer_hash(b"uav-0000000") & 0x7FFFFFFF) % 8 == 5


@pytest.mark.parametrize("partitions", [1, 8])
def test_repartitioned_topics_keep_records_and_order(spark, odd, partitions):
    found = repartition.topic_repartition(spark, odd, partitions)
    given = tables.servo_messages(spark, odd).join(tables.servo_positions(spark, odd), "topic", "left_semi").dropDuplicates(COORDINATES)
    assert rows_of(found, "topic", "source_partition", "source_offset", "timestamp", "key", "value") == rows_of(given, *COORDINATES, "timestamp", "key", "value")
    places, homes = defaultdict(list), defaultdict(set)
    for r in found.drop("value").collect():
        places[r.topic, r.partition].append((r.offset, r.source_partition, r.source_offset))
        if r.key is not None:
            homes[bytes(r.key)].add(r.partition)
    assert all(len(h) == 1 for h in homes.values()) and {p for _, p in places} <= set(range(partitions))
    for rows in places.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        last = {}
        for _, source, offset in rows:
            assert last.get(source, -1) < offset
            last[source] = offset
