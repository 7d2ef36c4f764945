"""Model-based jobs: smoothing, anomaly scores, change points, disagreement profiles and fault risk.

Features are computed with Spark aggregations over the detail table; the
models are Spark ML estimators, so training and scoring are distributed.
Pandas runs only inside bounded groups (one sensor day) for the EWMA.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.timebuckets import epoch_minute
from ..operators import history, ranking, smoothing
from ..schemas import CONTROL_KEY, COORDINATES, MOMENTUM_GAPS, POSITIONS, ROLLUP_KEY, SPEED_GAPS
from ..sources import tables
from . import fleet, telemetry
from .sensors import SPEED_RANGE, finite

EWMA_ALPHA = 0.1
PROFILES = 4
CHANGE_WINDOW_MINUTES = 10
CHANGE_MIN_SHIFT = 5.0
CHANGE_MIN_MINUTES = 4
USUAL_SHARE = 0.98
FEATURES = [
    "readings", "mean_count", "mean_speed", "speed_stddev", "mean_momentum",
    "high_speed_share", "high_momentum_share", "high_count_share", "recent_speed", "recent_momentum", "recent_count",
]


def ewma_speed(spark: SparkSession, root: str, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Exponentially weighted moving average of each sensor process's speed in event-time order."""
    r = telemetry.readings(spark, root).filter(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & finite(F.col("average_angle_speed"))
    ).select(*COORDINATES, "vehicle", "position", "id", "timestamp", "average_angle_speed")
    smoothed = smoothing.ewma(
        r,
        key=["vehicle", "position", "id"],
        order=["timestamp", *COORDINATES],
        bucket=F.floor(epoch_minute(F.col("timestamp")) / 1440),
        value="average_angle_speed",
        alpha=alpha,
    )
    return smoothed.select(*COORDINATES, "vehicle", "id", "ewma")


def anomaly_scores(rollup: DataFrame) -> DataFrame:
    """Score every rollup minute against the fleet: robust z-scores of speed, momentum and interruptions.

    Per position, the fleet's median and median absolute deviation of each
    rollup metric (approximate quantiles, one small row per position) set
    the scale; a minute's score is the largest absolute z-score.
    """
    roll = rollup.filter(F.col("recordered_date").isNotNull())
    metrics = {
        "speed": F.col("recordered_avg_angle_speed").cast("double"),
        "momentum": F.col("recordered_avg_angle_momentum").cast("double"),
        "interruptions": F.col("total_iterruption_count").cast("double"),
    }
    rows = roll.select(*ROLLUP_KEY, *[c.alias(n) for n, c in metrics.items()])
    medians = rows.groupBy("position").agg(*[F.percentile_approx(n, 0.5, 10000).alias(f"{n}_median") for n in metrics])
    with_median = rows.join(medians, "position")
    mads = with_median.groupBy("position").agg(
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"{n}_median")), 0.5, 10000).alias(f"{n}_mad") for n in metrics]
    )
    scored = with_median.join(mads, "position")
    zs = [
        ((F.col(n) - F.col(f"{n}_median")) / (F.lit(1.4826) * F.greatest(F.col(f"{n}_mad"), F.lit(1e-9)))).alias(f"{n}_z")
        for n in metrics
    ]
    out = scored.select(*ROLLUP_KEY, *zs)
    score = F.greatest(*[F.abs(F.col(f"{n}_z")) for n in metrics])
    return out.withColumn("anomaly_score", score)


def servo_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each sensor minute is against the fleet."""
    return anomaly_scores(telemetry.rollup_of(telemetry.readings(spark, root)))


def _median(values: Column) -> Column:
    """Median of an array; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda k: F.get(ordered, F.floor(k / 2).cast("int"))
    return (middle(n - 1) + middle(n)) / 2


def changepoints(readings: DataFrame, window: int = CHANGE_WINDOW_MINUTES, min_shift: float = CHANGE_MIN_SHIFT) -> DataFrame:
    """Minutes where a sensor's speed level shifts lastingly.

    A level is the median of a sensor's minute means, so single wild readings
    don't move it. The level of the ``window`` minutes before a minute is
    compared with that of the ``window`` minutes from it on; both must hold at
    least ``CHANGE_MIN_MINUTES`` minutes. Among minutes within ``window`` that
    shift by more than ``min_shift``, the change point is the one that best
    parts minutes near the old level from those near the new one.
    """
    r = readings.filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & finite(F.col("average_angle_speed")))
    per_minute = r.groupBy("vehicle", "position", "id", epoch_minute(F.col("timestamp")).alias("m")).agg(F.avg("average_angle_speed").alias("speed"))
    w = Window.partitionBy("vehicle", "position", "id").orderBy("m")
    sides = per_minute.select(
        "vehicle", "position", "id", "m",
        F.collect_list("speed").over(w.rangeBetween(-window, -1)).alias("_before"), F.collect_list("speed").over(w.rangeBetween(0, window - 1)).alias("_after"),
    )
    level = sides.withColumn("level_before", _median(F.col("_before"))).withColumn("level_after", _median(F.col("_after")))
    level = level.withColumn("shift", F.col("level_after") - F.col("level_before"))
    nearer = lambda values, own, other: F.size(F.filter(values, lambda x: F.abs(x - F.col(own)) < F.abs(x - F.col(other))))
    parted = nearer("_before", "level_before", "level_after") + nearer("_after", "level_after", "level_before")
    enough = (F.size("_before") >= CHANGE_MIN_MINUTES) & (F.size("_after") >= CHANGE_MIN_MINUTES)
    rank = F.when(enough & (F.abs("shift") > min_shift), F.struct(parted / (F.size("_before") + F.size("_after")), F.abs("shift"), "m"))
    peaks = level.withColumn("_rank", rank).withColumn("_best", F.max("_rank").over(w.rangeBetween(-window, window)))
    found = peaks.filter(F.col("_rank") == F.col("_best"))
    return found.select(
        "vehicle", "position", "id",
        F.timestamp_micros(F.col("m") * F.lit(60_000_000)).alias("change_time"),
        "level_before", "level_after", "shift",
    )


def speed_changepoints(spark: SparkSession, root: str) -> DataFrame:
    """Lasting shifts of a sensor's speed, which mark wear or recalibration."""
    return changepoints(telemetry.readings(spark, root))


def gap_profiles(control: DataFrame, k: int = PROFILES, seed: int = 7) -> DataFrame:
    """Cluster control rows by their twelve pair gaps (k-means on standardised gaps) and label each row.

    Each gap counts as at most its ``USUAL_SHARE`` quantile, so a few wild
    readings don't take a profile of their own. Missing gaps are imputed with the column mean; the row's distance to its
    profile centre is reported so unusual rows stand out.
    """
    gap_cols = [*SPEED_GAPS, *MOMENTUM_GAPS]
    spark = control.sparkSession
    rows = control.select(*CONTROL_KEY, *[F.col(c).cast("double").alias(c) for c in gap_cols])
    # Fitting passes over the rows many times; stored, they are computed once.
    path = config.work_dir(spark, "gap_profiles")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    limits = rows.agg(*[F.percentile_approx(c, USUAL_SHARE, 10000).alias(c) for c in gap_cols]).first()
    if limits[0] is None:
        return rows.limit(0).select(*CONTROL_KEY, F.lit(0).alias("profile"), F.lit(0.0).alias("distance"))
    rows = rows.select(*CONTROL_KEY, *[F.when(F.col(c).isNotNull(), F.least(F.col(c), F.lit(limits[c]))).alias(c) for c in gap_cols])
    filled = [f"{c}_f" for c in gap_cols]
    model = Pipeline(
        stages=[
            Imputer(inputCols=gap_cols, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="profile"),
        ]
    ).fit(rows)
    labelled = model.transform(rows)
    centres = model.stages[-1].clusterCenters()
    centre_map = F.create_map(*[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    feats = vector_to_array("_features")
    centre = centre_map[F.col("profile")]
    dist = F.sqrt(F.aggregate(F.zip_with(feats, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return labelled.select(*CONTROL_KEY, F.col("profile").cast("int"), dist.alias("distance"))


def minute_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Typical ways in which the four servos disagree, and the one each control row shows."""
    return gap_profiles(telemetry.control_of(telemetry.readings(spark, root)))


def servo_features(readings: DataFrame, servos: DataFrame, key: list[str], recent_hours: int = 24) -> DataFrame:
    """Features of each servo (row of ``servos``: vehicle, position_norm, cut_time, unique ``key``) from its readings before cut_time.

    They follow from running sums up to cut_time and up to ``recent_hours`` before it.
    """
    above = lambda c, limit: F.when(F.col(c) > limit, 1).otherwise(0)
    measured = fleet.reading_measures(readings).select(
        "*",
        above("speed_sum", SPEED_RANGE[1] - fleet.USUAL_SPEED).alias("high_speed"),
        above("momentum_sum", 2.0).alias("high_momentum"),
        above("count_sum", 10).alias("high_count"),
    )
    measures = [*fleet.MEASURES, "high_speed", "high_momentum", "high_count"]
    times = servos.select(*dict.fromkeys([*key, "vehicle", "position_norm"]), F.col("cut_time").alias("at"), F.lit(1).alias("whole")).unionByName(
        servos.select(*dict.fromkeys([*key, "vehicle", "position_norm"]), (F.col("cut_time") - F.expr(f"INTERVAL {recent_hours} HOURS")).alias("at"), F.lit(0).alias("whole"))
    )
    totals = history.totals_before(measured, times, ["vehicle", "position_norm"], "timestamp", "at", [*key, "whole"], measures)
    whole = F.col("whole") == 1
    sums = totals.groupBy(*[F.col(k).alias(f"_k_{k}") for k in key]).agg(
        *[F.sum(F.when(whole, F.col(c))).alias(c) for c in measures],
        *[F.sum(F.when(whole, F.col(c)).otherwise(-F.col(c))).alias(f"recent_{c}") for c in measures],
    )
    stats = sums.select(
        *[f"_k_{k}" for k in key], "readings", *fleet.history_means(),
        *[F.try_divide(f"high_{c}", f"{c}_n").alias(f"high_{c}_share") for c in ("speed", "momentum", "count")],
        (F.try_divide("recent_speed_sum", "recent_speed_n") + fleet.USUAL_SPEED).alias("recent_speed"),
        F.try_divide("recent_momentum_sum", "recent_momentum_n").alias("recent_momentum"),
        F.try_divide("recent_count_sum", "recent_count_n").alias("recent_count"),
    )
    match = None
    for k in key:
        c = F.col(k) == F.col(f"_k_{k}")
        match = c if match is None else match & c
    joined = servos.join(stats, match, "left").drop(*[f"_k_{k}" for k in key])
    return joined.withColumn("readings", F.coalesce(F.col("readings"), F.lit(0)))


def _fault_pipeline() -> Pipeline:
    filled = [f"{c}_f" for c in FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3, seed=11),
        ]
    )


def inspection_servos(spark: SparkSession, root: str) -> DataFrame:
    insp = fleet.inspection_vehicles(tables.inspections(spark, root), tables.drones(spark, root))
    return insp.select(
        "inspection_id", "drone_id", "vehicle",
        fleet.normalized_position(F.col("position")).alias("position_norm"),
        F.col("inspected_at").alias("cut_time"), "servo_fault",
    )


def _cast_features(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in FEATURES], *[F.col(c).cast("double").alias(c) for c in FEATURES])


def _saved_features(df: DataFrame, path: str) -> DataFrame:
    """Write features once for all later passes. One without any value is 0, since it has no median to fill in."""
    df.write.parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    known = saved.agg(*[F.count(c).alias(c) for c in FEATURES]).first()
    return saved.fillna(0.0, [c for c in FEATURES if not known[c]])


def servo_fault_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn fault risk from labelled inspections; score the held-out inspections.

    Inspections with id divisible by 5 are held out for testing. Features
    use only readings before each inspection. The model is saved under the
    job's folder with its test ROC AUC.
    """
    config.configure(spark)
    servos = inspection_servos(spark, root)
    feats = _cast_features(servo_features(telemetry.readings(spark, root), servos, ["inspection_id"])).withColumn(
        "label", F.col("servo_fault").cast("double")
    )
    test = (F.col("inspection_id") % 5) == 0
    base = config.work_dir(spark, "servo_fault_classifier")
    feats = _saved_features(feats, os.path.join(base, "features"))
    model = _fault_pipeline().fit(feats.filter(~test))
    model.write().overwrite().save(os.path.join(base, "model"))
    scored = model.transform(feats.filter(test)).select(
        "inspection_id", "label", "readings", vector_to_array("probability")[1].alias("fault_probability")
    )
    out = os.path.join(base, "scores")
    scored.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="fault_probability", labelCol="label").evaluate(
        result.filter(F.col("readings") >= 50)
    )
    spark.range(1).select(F.lit(auc).alias("test_roc_auc_50_readings")).write.json(os.path.join(base, "metrics"))
    return result.select("inspection_id", "fault_probability")


def fault_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Rank every registered drone's four servos for inspection by predicted fault risk at the end of the data.

    The model is trained on all labelled inspections, then applied to the
    features of each (drone, position) over all its readings.
    """
    config.configure(spark)
    readings = telemetry.readings(spark, root)
    labelled = _cast_features(servo_features(readings, inspection_servos(spark, root), ["inspection_id"])).withColumn(
        "label", F.col("servo_fault").cast("double")
    )
    labelled = _saved_features(labelled, os.path.join(config.work_dir(spark, "fault_risk_scoring"), "features"))
    model: PipelineModel = _fault_pipeline().fit(labelled)
    end = readings.agg(F.max("timestamp")).scalar()
    drones = tables.drones(spark, root)
    servos = drones.select(
        "drone_id", F.col("drone_key").alias("vehicle"), F.explode(F.array(*[F.lit(name) for name, _ in POSITIONS])).alias("position_norm")
    )
    servos = servos.withColumn("cut_time", end + F.expr("INTERVAL 1 MICROSECOND"))
    scored = model.transform(_cast_features(servo_features(readings, servos, ["drone_id", "position_norm"])))
    risk = scored.select(
        "drone_id", "vehicle", F.col("position_norm").alias("position"), "readings",
        vector_to_array("probability")[1].alias("fault_probability"),
    )
    return ranking.number_rows(risk, [F.col("fault_probability").desc(), F.col("drone_id"), F.col("position")], "risk_rank")
