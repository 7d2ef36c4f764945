"""Streaming views equal the batch jobs; topic round trips lose nothing; rollup maintenance is exact."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from servoscope.plans import maintenance, streams, telemetry
from servoscope.schemas import CONTROL_COLUMNS, READING_COLUMNS, ROLLUP_COLUMNS
from servoscope.sources import tables


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _value(v):
    # NaN never equals itself; compare it as a marker.
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, cols):
    return Counter(tuple(_value(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_detail_stream_equals_batch_ingest(spark, tiny):
    streamed = streams.servo_detail_stream(spark, tiny)
    batch = telemetry.readings(spark, tiny)
    assert _rows(streamed, READING_COLUMNS) == _rows(batch, READING_COLUMNS)
    assert spark.table("servo_detail").count() == batch.count()


def test_rollup_stream_equals_batch_rollup(spark, tiny):
    streamed = streams.minute_rollup_stream(spark, tiny)
    batch = telemetry.rollup_of(telemetry.readings(spark, tiny))
    assert _rows(streamed, ROLLUP_COLUMNS) == _rows(batch, ROLLUP_COLUMNS)


def test_control_stream_equals_batch_control(spark, tiny):
    streamed = streams.control_table_stream(spark, tiny)
    batch = telemetry.control_of(telemetry.readings(spark, tiny))
    assert _rows(streamed, CONTROL_COLUMNS) == _rows(batch, CONTROL_COLUMNS)


def test_views_with_frequent_merges_equal_batch(spark, tiny):
    readings = telemetry.readings(spark, tiny)
    streamed = streams.control_table_stream(spark, tiny, merge_every=2)
    assert _rows(streamed, CONTROL_COLUMNS) == _rows(telemetry.control_of(readings), CONTROL_COLUMNS)
    rolled = streams.minute_rollup_stream(spark, tiny, merge_every=2)
    assert _rows(rolled, ROLLUP_COLUMNS) == _rows(telemetry.rollup_of(readings), ROLLUP_COLUMNS)


def test_change_feed_laws(spark, tiny):
    feed = streams.control_change_feed(spark, tiny).orderBy("batch_id").collect()
    key = ["vehicle", "recordered_date", "recordered_hour", "recordered_minute", "bl_id", "br_id", "fl_id", "fr_id"]
    last = {}
    for m in feed:
        assert m.before != m.after
        after = json.loads(m.after) if m.after else None
        before = json.loads(m.before) if m.before else None
        k = tuple((after or before)[c] for c in key)
        assert before == last.get(k)
        last[k] = after
    batch = telemetry.control_of(telemetry.readings(spark, tiny))
    final = {tuple(v[c] for c in key) for v in last.values() if v is not None}
    assert final == {tuple(str(r[c]) if c == "recordered_date" else r[c] for c in key) for r in batch.collect()}


def test_record_dedup_stream(spark, tiny):
    out = streams.stream_record_dedup(spark, tiny)
    raw = tables.servo_messages(spark, tiny)
    assert out.count() == raw.select("topic", "partition", "offset").distinct().count()
    assert out.groupBy("topic", "partition", "offset").count().filter(F.col("count") > 1).count() == 0


def test_watermarked_rollup_emits_closed_minutes_once(spark, tiny):
    out = streams.watermarked_rollup_append(spark, tiny)
    keys = ["vehicle", "position", "id", "window_start"]
    assert out.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0
    batch = telemetry.rollup_of(telemetry.readings(spark, tiny)).filter(F.col("recordered_date").isNotNull())
    # Readings that arrive after their minute closed are dropped, never added.
    assert out.count() <= batch.count()


def test_rollup_upsert_and_backfill_equal_full_rollup(spark, tiny):
    full = telemetry.rollup_of(telemetry.readings(spark, tiny))
    assert _rows(maintenance.rollup_upsert(spark, tiny), ROLLUP_COLUMNS) == _rows(full, ROLLUP_COLUMNS)
    in_range = F.col("recordered_date").between(F.lit("2026-03-05").cast("date"), F.lit("2026-03-07").cast("date"))
    assert _rows(maintenance.rollup_date_backfill(spark, tiny), ROLLUP_COLUMNS) == _rows(full.filter(in_range), ROLLUP_COLUMNS)


def _reading(position, offset, vid, ts, count, speed, momentum):
    # A made-up sensor reading in the wire format, for this test only.
    payload = json.dumps(
        {"id": vid, "timestamp": ts, "iterruptionCount": count, "averageAngleSpeed": speed, "averageAngleMomentum": momentum}
    ).encode()
    import datetime as dt

    return (f"servo_sys_info_{position}", 0, offset, dt.datetime(2024, 1, 1, 12), b"drone-a", payload)


def test_views_when_first_batches_complete_no_minute(spark, tmp_path):
    from servoscope.schemas import MESSAGE_SCHEMA
    from servoscope.sources import topics
    from servoscope.streaming import servo
    from servoscope.streaming.store import ViewStore

    first = [
        _reading("back_left", 0, "bl-1", "2024-01-01 10:00:00+00:00", 1, 60.0, 1.0),
        _reading("back_left", 1, "bl-1", "2024-01-01 10:00:59.999999+00:00", 2, 61.0, 1.5),
    ]
    second = [
        _reading("back_right", 0, "br-1", "2024-01-01 10:00:03.250000+00:00", 3, 62.5, 1.5),
        _reading("front_left", 0, "fl-1", "2024-01-01 10:00:06.500000+00:00", 0, 55.0, 1.75),
        _reading("front_right", 0, "fr-1", "2024-01-01 10:00:09.750000+00:00", 10, 70.25, 2.0),
    ]
    third = [_reading("back_right", 1, "br-1", "2024-01-01 10:00:30+00:00", 4, 63.5, 1.0)]
    positions = spark.createDataFrame(
        [(name, f"servo_sys_info_{name}") for name in ("back_left", "back_right", "front_left", "front_right")],
        "position string, topic string",
    )
    landing = str(tmp_path / "landing")
    store = ViewStore(str(tmp_path / "views"))
    sent = []
    for batch in (first, second, third):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        q = servo.start_views(topics.read_folder_stream(spark, landing, files_per_trigger=1), positions, store, merge_every=2, publish=lambda m: sent.extend(m.collect()))
        q.awaitTermination()
    rows = servo.control_table(spark, store).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.total_iterruption_count == 20
    assert [str(r[f"{p}_avg_angle_speed_diff"]) for p in ("bl_br", "bl_fr", "bl_fl", "br_fl", "br_fr", "fr_fl")] == [
        "2.50", "9.75", "5.50", "8.00", "7.25", "15.25"
    ]
    feed = servo.change_feed(spark, store).orderBy("batch_id").collect()
    assert [m.before is None for m in feed] == [True, False]
    assert [(m.topic, m.key, json.loads(bytes(m.value))) for m in sent] == [("servo_sys_info_agg", None, r.asDict()) for r in feed]


def test_sliding_windows_same_on_a_stream(spark, tiny, tmp_path):
    from servoscope.plans import sensors

    batch = sensors.sliding_speed_windows(spark, tiny)
    detail = telemetry.readings(spark, tiny).filter(F.col("timestamp").isNotNull())
    folder = str(tmp_path / "detail")
    detail.write.parquet(folder)
    stream = spark.readStream.schema(detail.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    q = sensors.sliding_windows(stream).writeStream.outputMode("complete").format("memory").queryName("sliding_check").start()
    q.processAllAvailable()
    q.stop()
    cols = ["vehicle", "position", "window_start", "window_end", "readings", "mean_speed", "max_iterruption_count"]
    # Means may differ in the last bits with the summation order.
    rounded = F.round("mean_speed", 9).alias("mean_speed")
    assert _rows(spark.table("sliding_check").withColumn("mean_speed", rounded), cols) == _rows(
        batch.withColumn("mean_speed", rounded), cols
    )


def test_repeating_a_batch_leaves_views_unchanged(spark, tmp_path):
    from servoscope.schemas import MESSAGE_SCHEMA
    from servoscope.streaming import servo
    from servoscope.streaming.store import ViewStore

    rows = [
        _reading("back_left", 0, "bl-1", "2024-01-01 10:00:00+00:00", 1, 60.0, 1.0),
        _reading("back_right", 0, "br-1", "2024-01-01 10:00:03+00:00", 3, 62.5, 1.5),
        _reading("front_left", 0, "fl-1", "2024-01-01 10:00:06+00:00", 0, 55.0, 1.75),
        _reading("front_right", 0, "fr-1", "2024-01-01 10:00:09+00:00", 10, 70.25, 2.0),
    ]
    positions = spark.createDataFrame(
        [(name, f"servo_sys_info_{name}") for name in ("back_left", "back_right", "front_left", "front_right")],
        "position string, topic string",
    )
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    store = ViewStore(str(tmp_path / "views"))

    def snapshot():
        return (
            sorted(map(tuple, servo.control_table(spark, store).collect()), key=repr),
            sorted(map(tuple, servo.rollup_table(spark, store).collect()), key=repr),
            sorted(map(tuple, servo.change_feed(spark, store).collect()), key=repr),
        )

    servo.update_views(messages, positions, 0, store)
    first = snapshot()
    servo.update_views(messages, positions, 0, store)
    assert snapshot() == first
    assert len(first[0]) == 1 and len(first[2]) == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _records(spark, offsets):
    rows = [("servo", 0, n, None, f"{n}".encode()) for n in offsets]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary").withColumn("timestamp", F.timestamp_seconds(F.col("offset") * 43200))


def test_records_are_not_shuffled_to_be_delivered_or_told_from_seen_ones(spark):
    from servoscope.operators import offsets
    from servoscope.sources import topics

    records, limit = _records(spark, range(8)), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = topics.in_deliveries(records, 4)
        assert "SortMergeJoin" not in _plan(tagged)
        assert [r.delivery for r in tagged.orderBy("offset").collect()] == [0, 0, 1, 1, 2, 2, 3, 3]
        for seen, left in ((range(20, 30), 8), (range(5, 30), 5)):
            new = offsets.outside(records, offsets.ranges_of(_records(spark, seen)), offsets.extent(records))
            assert "SortMergeJoin" not in _plan(new) and new.count() == left
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_delivery_is_read_without_the_others(spark, tmp_path):
    from servoscope.functions.timebuckets import utc_date
    from servoscope.sources import topics

    records = _records(spark, range(8))
    by_day = topics.Landing(spark, records.withColumn("delivery", utc_date(F.col("timestamp"))), str(tmp_path))
    days = maintenance.broker_days(records)
    assert [[r.offset for r in by_day.read(day).orderBy("offset").collect()] for day in days] == [[0, 1], [2, 3], [4, 5], [6, 7]]
    assert all(f"delivery={day}" in file for day in days for file in by_day.read(day).inputFiles())
    assert by_day.read("1999-01-01").count() == 0


def test_control_rows_stay_where_they_are_when_sensors_share_a_minute(spark, tmp_path):
    from servoscope.schemas import MESSAGE_SCHEMA
    from servoscope.streaming import servo
    from servoscope.streaming.store import ViewStore

    names = ("back_left", "back_right", "front_left", "front_right")
    positions = spark.createDataFrame([(name, f"servo_sys_info_{name}") for name in names], "position string, topic string")
    # Three sensors in each position of one minute give 81 control rows; a late reading of one sensor revises 27 of them.
    first = [_reading(name, n, f"{name}-{n}", "2024-01-01 10:00:00+00:00", 1, 60.0 + n, 1.0) for name in names for n in range(3)]
    late = [_reading("back_left", 3, "back_left-0", "2024-01-01 10:00:30+00:00", 4, 65.0, 1.0)]
    store = ViewStore(str(tmp_path / "views"))
    for batch, rows in enumerate((first, late)):
        servo.update_views(spark.createDataFrame(rows, MESSAGE_SCHEMA), positions, batch, store)
    table = servo.control_table(spark, store)
    assert not [line for line in _plan(table).splitlines() if "Exchange hashpartitioning" in line and "bl_id" in line]
    assert Counter((r.bl_id, r.total_iterruption_count) for r in table.collect()) == {("back_left-0", 8): 27, ("back_left-1", 4): 27, ("back_left-2", 4): 27}
    feed = servo.change_feed(spark, store).collect()
    assert Counter((m.batch_id, m.before is None) for m in feed) == {(0, True): 81, (1, False): 27}
    inserted = {m.after for m in feed if m.batch_id == 0}
    assert all(m.before in inserted for m in feed if m.batch_id == 1)


def test_changes_of_a_day_with_one_or_several_batches(spark):
    import datetime as dt

    from servoscope.schemas import CONTROL_KEY

    def row(vehicle, total):
        return json.dumps({**dict.fromkeys(CONTROL_KEY), "vehicle": vehicle, "recordered_date": "2024-01-01", "total_iterruption_count": total})

    feed = spark.createDataFrame(
        [(0, None, row("a", 1)), (1, row("a", 1), row("a", 2)), (1, None, row("b", 1)), (2, row("a", 2), row("a", 1)), (2, row("b", 1), row("b", 3)), (2, None, row("c", 1))],
        "batch_id bigint, before string, after string",
    )
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    counts = lambda ends: {(r.as_of, r.inserted, r.revised) for r in streams.daily_changes(feed, ends).collect()}
    assert counts([(days[0], 0), (days[1], 1), (days[2], 2)]) == {(days[0], 1, 0), (days[1], 1, 1), (days[2], 1, 2)}
    # Row a ends the second day as it began it.
    assert counts([(days[0], 0), (days[1], 0), (days[2], 2)]) == {(days[0], 1, 0), (days[2], 2, 0)}
