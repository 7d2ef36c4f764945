"""Core telemetry jobs: ingest, quarantine, minute rollup and control table.

Each job takes a SparkSession and the folder holding the raw tables, and
returns a DataFrame. Jobs that maintain a table write it under the shared
checkpoint folder (``config.work_dir``) and return the written table, so the
result is cut from the computation's lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import align, ingest, offsets, ranking, rollup
from ..schemas import CONTROL_COLUMNS, CONTROL_SCHEMA, INGEST_SCHEMA, PAIRS, POSITIONS, QUARANTINE_COLUMNS, READING_COLUMNS, ROLLUP_COLUMNS, ROLLUP_SCHEMA, TOPIC_PREFIX
from ..sources import tables, topics


KEPT_INGEST = "servo_ingest"

# An independent statement of the control table over a stored rollup in plain SQL (DuckDB dialect).
CONTROL_FROM_STORED_ROLLUP_SQL = f"""
WITH timed AS (
    SELECT * FROM stored_rollup
    WHERE recordered_date IS NOT NULL AND recordered_hour IS NOT NULL AND recordered_minute IS NOT NULL
), {", ".join(f"{code} AS (SELECT * FROM timed WHERE position = '{name}')" for name, code in POSITIONS)}
SELECT bl.vehicle, bl.recordered_date, bl.recordered_hour, bl.recordered_minute,
       {", ".join(
           f"CAST(abs({a}.recordered_avg_angle_{metric} - {b}.recordered_avg_angle_{metric}) AS DECIMAL(11,2)) AS {a}_{b}_avg_angle_{metric}_diff"
           for metric in ("momentum", "speed") for a, b in PAIRS
       )},
       CAST({" + ".join(f"{code}.total_iterruption_count" for _, code in POSITIONS)} AS BIGINT) AS total_iterruption_count,
       {", ".join(f"{code}.id AS {code}_id" for _, code in POSITIONS)}
FROM bl {" ".join(
    f"JOIN {code} ON bl.vehicle IS NOT DISTINCT FROM {code}.vehicle AND bl.recordered_date = {code}.recordered_date "
    f"AND bl.recordered_hour = {code}.recordered_hour AND bl.recordered_minute = {code}.recordered_minute"
    for _, code in POSITIONS[1:]
)}
"""


def parsed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record row on the four servo topics, decoded, with its reason if invalid."""
    config.configure(spark)
    return ingest.parse_records(tables.servo_messages(spark, root), tables.servo_positions(spark, root))


def ingest_tables(
    spark: SparkSession, root: str, job: str = "ingest", extra: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Run the ingest once and return (detail, quarantine), both read back from Parquet.

    Downstream jobs query the written detail table, as the materialized
    detail view is queried: its filters reach the Parquet scan, and none of
    them can be pushed back into the payload parse. Record copies are known by
    their offsets before the parse, so the decoded records are written where
    they are read, without a shuffle.
    """
    config.configure(spark)
    path = os.path.join(config.work_dir(spark, job), "ingest")
    single = offsets.once(tables.servo_messages(spark, root))
    _write_outcomes(ingest.decoded(single, tables.servo_positions(spark, root)), path, "overwrite")
    return read_detail(spark, path, extra), read_quarantine(spark, path)


def readings(spark: SparkSession, root: str, with_broker_time: bool = False) -> DataFrame:
    """Valid readings, one row per distinct record.

    If the data folder holds an ingest table (``servo_ingest.parquet``, see
    :func:`keep_ingest`), it is read; otherwise the raw records are decoded
    into a fresh one.
    """
    config.configure(spark)
    extra = ("broker_time",) if with_broker_time else ()
    kept = tables.table_path(root, KEPT_INGEST)
    if tables.exists(spark, kept):
        return read_detail(spark, kept, extra)
    return ingest_tables(spark, root, "readings", extra)[0]


def keep_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decode all records once and keep the result in the data folder, for all later reports over it. Returns the detail table."""
    path = tables.table_path(root, KEPT_INGEST)
    write_ingest(parsed_records(spark, root), path)
    return read_detail(spark, path)


def rollup_of(readings_df: DataFrame) -> DataFrame:
    return rollup.minute_rollup(readings_df)


def control_of(readings_df: DataFrame) -> DataFrame:
    return align.control_table(rollup.minute_rollup(readings_df))


def write_ingest(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write distinct records once, split into outcome=valid and outcome=quarantine."""
    _write_outcomes(ingest.distinct_records(records), path, mode)


def _write_outcomes(distinct: DataFrame, path: str, mode: str) -> None:
    outcome = F.when(F.col("status") == 0, "valid").otherwise("quarantine")
    rows = distinct.withColumn("reason", ingest.reason(F.col("status"))).withColumn("outcome", outcome)
    with topics.side_by_side(distinct.sparkSession, 2):
        rows.write.mode(mode).partitionBy("outcome").parquet(path)


def read_detail(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(path).filter(F.col("outcome") == "valid").select(*READING_COLUMNS, *extra)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(path).filter(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


def servo_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decode every record of the reading topics; write detail and quarantine tables.

    The job never fails on a bad payload: invalid records go to the
    quarantine with the first reason they fail. Returns the detail table.
    """
    detail, quarantined = ingest_tables(spark, root, "servo_topic_ingest")
    detail.createOrReplaceTempView("servo_detail")
    quarantined.createOrReplaceTempView("servo_quarantine")
    return detail


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become a valid reading, with the first reason they fail."""
    return ingest.quarantine(ingest.distinct_records(parsed_records(spark, root)))


def combined_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Minute rollup of all four positions, straight from the raw records."""
    return rollup.minute_rollup_from_records(parsed_records(spark, root))


def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, position, sensor id and UTC minute: rounded means and total interruptions.

    Writes the rollup table partitioned by date and returns it.
    """
    path = os.path.join(config.work_dir(spark, "minute_rollup"), "rollup")
    combined_rollup(spark, root).write.mode("overwrite").partitionBy("recordered_date").parquet(path)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*ROLLUP_COLUMNS)


def register_views(readings_df: DataFrame, rollup_df: DataFrame, control_df: DataFrame) -> None:
    """Name the views after the topics: per position parsed, detail and rollup, and the control table."""
    for position, _ in POSITIONS:
        name = f"{TOPIC_PREFIX}{position}"
        parsed = readings_df.filter(F.col("position") == position).select(
            "vehicle", "id", "iterruption_count", "average_angle_speed", "average_angle_momentum", "timestamp"
        )
        parsed.createOrReplaceTempView(f"{name}_parsed")
        parsed.createOrReplaceTempView(f"{name}_parsed_general")
        rollup.newest_first(rollup_df.filter(F.col("position") == position).drop("position")).createOrReplaceTempView(
            f"{name}_parsed_agg"
        )
    control_df.createOrReplaceTempView(f"{TOPIC_PREFIX}agg")


def write_control(control: DataFrame, path: str) -> DataFrame:
    """Write a control table partitioned by date, so daily readers prune to their days, and read it back."""
    control.write.mode("overwrite").partitionBy("recordered_date").parquet(path)
    return control.sparkSession.read.schema(CONTROL_SCHEMA).parquet(path).select(*CONTROL_COLUMNS)


def control_from_stored_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The control table from a kept minute rollup (``stored_rollup``, in one file or partitioned by date), without raw records."""
    config.configure(spark)
    kept = spark.read.schema(ROLLUP_SCHEMA).parquet(tables.table_path(root, "stored_rollup"))
    return write_control(align.control_table(kept), os.path.join(config.work_dir(spark, "control_from_stored_rollup"), "control"))


def position_views(spark: SparkSession, root: str) -> DataFrame:
    """Serve each position's parsed readings, detail and rollup by name, and list all their rows.

    Detail and rollup are stored once, and the views read these tables. Each
    output row names its view and the view's columns; rows of the rollup views
    are numbered newest first.
    """
    config.configure(spark)
    readings_df = readings(spark, root)
    path = os.path.join(config.work_dir(spark, "position_views"), "rollup")
    rollup_of(readings_df).write.partitionBy("recordered_date").parquet(path)
    rollup_df = spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*ROLLUP_COLUMNS)
    register_views(readings_df, rollup_df, align.control_table(rollup_df))
    rows = None
    for position, _ in POSITIONS:
        for kind in ("parsed", "parsed_general", "parsed_agg"):
            name = f"{TOPIC_PREFIX}{position}_{kind}"
            view = spark.table(name)
            columns = F.array(*[F.lit(c) for c in view.columns]).alias("columns")
            if kind == "parsed_agg":
                view = ranking.number_rows(view, rollup.newest_order())
            found = view.select(F.lit(name).alias("view"), columns, "*")
            rows = found if rows is None else rows.unionByName(found, allowMissingColumns=True)
    return rows.select(
        "view", "columns", "row_number", "vehicle", "id", "iterruption_count", "average_angle_speed", "average_angle_momentum", "timestamp",
        *[c for c in ROLLUP_COLUMNS if c not in ("vehicle", "position", "id")],
    )


def control_table(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: how far apart the four servos of each vehicle were in each minute.

    Ingest, rollup and alignment run as one Spark plan: copies collapse on
    record coordinates, the rollup's partial sums travel per sensor minute and
    the alignment groups rollup rows per vehicle minute, each aggregation
    combined map-side first; the control table is written and returned, and
    the per-position views and the control view are registered by name. The
    control table is partitioned by date, so daily readers prune to their days.
    """
    records = parsed_records(spark, root)
    readings_df = ingest.valid_readings(ingest.distinct_records(records))
    rollup_df = rollup.minute_rollup_from_records(records)
    control_df = align.control_table(rollup_df)
    path = os.path.join(config.work_dir(spark, "control_table"), "control")
    written = write_control(control_df, path)
    register_views(readings_df, rollup_df, written)
    return written
