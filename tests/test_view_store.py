"""Stored views: merges read new records only, compaction changes nothing that readers see, offsets are remembered as ranges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from servoscope.operators import offsets, rollup
from servoscope.plans import maintenance, telemetry
from servoscope.schemas import ROLLUP_KEY, ROLLUP_SCHEMA
from servoscope.sources import tables
from servoscope.streaming import servo
from servoscope.streaming.store import ViewStore


def _same_rows(got, want):
    return got.count() == want.count() and got.exceptAll(want.select(got.columns)).isEmpty()


def test_merges_in_a_row_with_some_repeated(spark, odd, tmp_path):
    messages, positions = tables.servo_messages(spark, odd), tables.servo_positions(spark, odd)
    store, part = ViewStore(str(tmp_path / "rollup")), F.pmod("offset", F.lit(5))
    for chosen in (part == 0, part == 1, part == 1, part <= 2, part == 3, part > 0):
        maintenance.merge_records(spark, store, messages.filter(chosen), positions, merge_every=2)
    want = telemetry.rollup_of(telemetry.readings(spark, odd))
    assert _same_rows(servo.rollup_table(spark, store), want)
    assert _same_rows(spark.read.schema(offsets.RANGES_SCHEMA).parquet(f"{store.root}/seen/{_in_force(spark, store, 'seen')}"), offsets.ranges_of(messages))


def _in_force(spark, store, table):
    (folder,) = [v.folder for v in store.versions(spark) if v.table == table]
    return folder


def test_compaction_keeps_every_row_and_a_second_one_drops_nothing(spark, odd, tmp_path):
    messages, positions = tables.servo_messages(spark, odd), tables.servo_positions(spark, odd)
    store, part = ViewStore(str(tmp_path / "rollup")), F.pmod("offset", F.lit(3))
    for k in range(3):
        maintenance.merge_records(spark, store, messages.filter(part == k), positions)
    servo.register_views(spark, store)
    before = spark.createDataFrame(spark.table("servo_rollup").collect(), ROLLUP_SCHEMA)
    readings = telemetry.readings(spark, odd)
    versions = rollup.with_minute_keys(readings.withColumn("part", part)).groupBy(*ROLLUP_KEY).agg((F.countDistinct("part") - 1).alias("removed"))
    first = servo.compact_rollup(spark, store)
    assert _same_rows(first.select(*ROLLUP_KEY, "removed"), versions)
    servo.register_views(spark, store)
    assert _same_rows(spark.table("servo_rollup"), before)
    assert servo.compact_rollup(spark, store).agg(F.sum("removed")).first()[0] == 0


def test_a_repeated_merge_leaves_stored_files_alone(spark, odd, tmp_path):
    messages, positions = tables.servo_messages(spark, odd), tables.servo_positions(spark, odd)
    store, early = ViewStore(str(tmp_path / "rollup")), F.col("timestamp") < F.lit("2026-03-09").cast("timestamp")
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(tmp_path / "rollup" / "sums") for f in names if f.endswith(".parquet")}
    maintenance.merge_records(spark, store, messages.filter(early), positions)
    maintenance.merge_records(spark, store, messages.filter(~early), positions)
    once, rows = files(), servo.rollup_table(spark, store).collect()
    maintenance.merge_records(spark, store, messages.filter(~early), positions)
    assert files() == once and sorted(map(repr, servo.rollup_table(spark, store).collect())) == sorted(map(repr, rows))


def test_ranges_of_offsets(spark):
    long = [("a", 0, n) for n in range(16_380, 16_390)] + [("a", 0, n) for n in range(40_000, 40_003)]
    given = spark.createDataFrame([*long, *long[:3], ("a", 1, 7), ("b", 0, 0), ("b", 0, 2)], "topic string, partition int, offset long")
    found = offsets.ranges_of(given)
    assert sorted(map(tuple, found.collect())) == [("a", 0, 16_380, 16_389), ("a", 0, 40_000, 40_002), ("a", 1, 7, 7), ("b", 0, 0, 0), ("b", 0, 2, 2)]
    more = spark.createDataFrame([("b", 0, 1), ("b", 0, 2), ("a", 0, 16_379), ("a", 0, 39_999), ("a", 0, 40_003), ("c", 0, 1)], given.schema)
    new = offsets.outside(more, found, offsets.ranges_of(more))
    assert sorted(map(tuple, new.collect())) == [("a", 0, 16_379), ("a", 0, 39_999), ("a", 0, 40_003), ("b", 0, 1), ("c", 0, 1)]
    both = offsets.joined_up(found.unionByName(offsets.ranges_of(more)))
    assert ("b", 0, 0, 2) in set(map(tuple, both.collect())) and both.count() == 5


def test_only_records_with_repeated_offsets_are_shuffled(spark):
    rows = [("a", n % 2, n // 2, None, b"x") for n in range(16_380 * 2, 16_390 * 2)]
    copies = [rows[3], rows[3], rows[8]]
    given = spark.createDataFrame([*copies, *rows], "topic string, partition int, offset long, key binary, value binary")
    wide = given.repartition(2 * spark.sparkContext.defaultParallelism, "value", "offset")
    again = offsets.repeated(wide)
    assert {(r.partition, n) for r in again.collect() for n in range(r.first, r.last + 1)} == {r[1:3] for r in copies}
    for records in (wide, given.coalesce(1)):
        found = offsets.once(records).collect()
        assert sorted(r[:3] for r in found) == sorted(r[:3] for r in rows)
    single = spark.range(0, 400, 1, 2 * spark.sparkContext.defaultParallelism).selectExpr("'a' topic", "0 partition", "id offset", "id value")
    assert offsets.once(single) is single
