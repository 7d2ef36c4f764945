"""Models find what the test plants in made-up telemetry, and nothing else."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from servoscope.plans import models
from servoscope.schemas import CONTROL_KEY, CONTROL_SCHEMA, MOMENTUM_GAPS, ROLLUP_SCHEMA, SPEED_GAPS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_a_lasting_shift_is_found_and_a_single_wild_reading_is_not(spark):
    rng, rows = random.Random(1), []
    for minute in range(90):
        for second in (5, 35):
            at = START + dt.timedelta(minutes=minute, seconds=second)
            shifted = 60.0 + 9.0 * (minute >= 40) + rng.uniform(-1, 1)
            rows.append(("drone", "back_left", "worn", at, shifted))
            rows.append(("drone", "back_right", "wild", at, 999.9 if (minute, second) == (50, 5) else 60.0 + rng.uniform(-1, 1)))
            rows.append((None, "back_left", "steady", at, 60.0))
    readings = spark.createDataFrame(rows, "vehicle string, position string, id string, timestamp timestamp, average_angle_speed double")
    (found,) = models.changepoints(readings).collect()
    assert found.id == "worn" and abs(found.shift - 9.0) < 1.5
    assert found.change_time == (START + dt.timedelta(minutes=40)).replace(tzinfo=None)


def test_an_odd_minute_scores_highest(spark):
    rng = random.Random(2)
    rows = [("drone", p, "a", START.date(), m // 60, m % 60, Decimal(f"{rng.uniform(1.4, 1.6):.2f}"), Decimal(f"{rng.uniform(60, 64):.2f}"), rng.randint(80, 120)) for p in ("back_left", "front_left") for m in range(200)]
    rows[57] = (*rows[57][:7], Decimal("93.00"), 100)
    best = models.anomaly_scores(spark.createDataFrame(rows, ROLLUP_SCHEMA)).orderBy("anomaly_score", ascending=False).limit(2).collect()
    assert (best[0].position, best[0].recordered_minute, best[0].recordered_hour) == ("back_left", 57, 0)
    assert best[0].anomaly_score > 3 * best[1].anomaly_score


def test_profiles_follow_the_planted_kinds_of_disagreement(spark):
    rng, rows = random.Random(3), []
    kinds = [("none", []), ("left", [0, 2, 4]), ("right", [1, 3, 5]), ("all", range(6))]
    for n in range(400):
        _, high = kinds[n % 4]
        speed = [Decimal(f"{rng.uniform(8, 9) if k in high else rng.uniform(0, 1):.2f}") for k in range(6)]
        if n in (17, 230):
            speed[0] = Decimal("900.00")
        momentum = [Decimal(f"{rng.uniform(0.8, 0.9) if k in high else rng.uniform(0, 0.1):.2f}") for k in range(6)]
        gaps = dict(zip([*SPEED_GAPS, *MOMENTUM_GAPS], [*speed, *momentum]))
        rows.append(("drone", START.date(), n // 60, n % 60, *[gaps[c] for c in [*MOMENTUM_GAPS, *SPEED_GAPS]], 5, "a", "b", "c", str(n)))
    found = models.gap_profiles(spark.createDataFrame(rows, CONTROL_SCHEMA)).collect()
    profiles = [{r.profile for r in found if int(r.fr_id) % 4 == k and r.fr_id not in ("17", "230")} for k in range(4)]
    assert all(len(p) == 1 for p in profiles) and len(set.union(*profiles)) == 4


def test_models_of_empty_tables(spark):
    assert models.gap_profiles(spark.createDataFrame([], CONTROL_SCHEMA)).count() == 0
    assert models.anomaly_scores(spark.createDataFrame([], ROLLUP_SCHEMA)).count() == 0


def test_profiles_compute_their_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def gap(n):
        computed.add(1)
        return float(n % 7)

    rows = spark.range(40).withColumn("gap", gap.asNondeterministic()("id"))
    control = rows.select(*[F.col("id").cast("string").alias(c) for c in CONTROL_KEY], *[F.col("gap").alias(c) for c in [*SPEED_GAPS, *MOMENTUM_GAPS]])
    assert models.gap_profiles(control).count() == 40
    assert computed.value == 40
