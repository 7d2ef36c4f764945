"""Fixed schemas, names and orderings of the servo telemetry data model.

The column names keep the sensors' and the rollup's original spelling on
purpose (``iterruption``, ``recordered``): they are the wire and table
interface that downstream readers depend on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic records, the columns a Kafka source yields (minus headers).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

COORDINATES = ["topic", "partition", "offset"]

# The four servo positions: full name and two-letter code, in the order the
# control table lists their ids.
POSITIONS = [
    ("back_left", "bl"),
    ("back_right", "br"),
    ("front_left", "fl"),
    ("front_right", "fr"),
]
POSITION_CODES = {name: code for name, code in POSITIONS}
TOPIC_PREFIX = "servo_sys_info_"

# Position pairs compared in the control table, in the control table's own
# (irregular) column order.
PAIRS = [
    ("bl", "br"),
    ("bl", "fr"),
    ("bl", "fl"),
    ("br", "fl"),
    ("br", "fr"),
    ("fr", "fl"),
]
PAIR_NAMES = [f"{a}_{b}" for a, b in PAIRS]

# JSON field names of a reading on the wire, mapped to parsed column names.
WIRE_FIELDS = {
    "id": "id",
    "iterruptionCount": "iterruption_count",
    "averageAngleSpeed": "average_angle_speed",
    "averageAngleMomentum": "average_angle_momentum",
    "timestamp": "timestamp",
}

READING_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "position",
    "vehicle",
    "id",
    "iterruption_count",
    "average_angle_speed",
    "average_angle_momentum",
    "timestamp",
]

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "reason", "value"]

# Stored ingest table: decoded records, split into outcome=valid and outcome=quarantine.
INGEST_SCHEMA = (
    "topic string, partition int, offset bigint, broker_time timestamp, position string, vehicle string, id string, value binary, status int, "
    "iterruption_count int, average_angle_speed double, average_angle_momentum double, timestamp timestamp, reason string, outcome string"
)

MINUTE_KEYS = ["recordered_date", "recordered_hour", "recordered_minute"]

ROLLUP_COLUMNS = [
    "vehicle",
    "position",
    "id",
    *MINUTE_KEYS,
    "recordered_avg_angle_momentum",
    "recordered_avg_angle_speed",
    "total_iterruption_count",
]

ROLLUP_KEY = ["vehicle", "position", "id", *MINUTE_KEYS]

ID_COLUMNS = [f"{code}_id" for _, code in POSITIONS]


ROLLUP_SCHEMA = (
    "vehicle string, position string, id string, recordered_date date, recordered_hour int, recordered_minute int, "
    "recordered_avg_angle_momentum decimal(10,2), recordered_avg_angle_speed decimal(10,2), total_iterruption_count bigint"
)


def gap_column(pair: str, metric: str) -> str:
    """Name of a control-table gap column, metric being momentum or speed."""
    return f"{pair}_avg_angle_{metric}_diff"


MOMENTUM_GAPS = [gap_column(p, "momentum") for p in PAIR_NAMES]
SPEED_GAPS = [gap_column(p, "speed") for p in PAIR_NAMES]

CONTROL_COLUMNS = [
    "vehicle",
    *MINUTE_KEYS,
    *MOMENTUM_GAPS,
    *SPEED_GAPS,
    "total_iterruption_count",
    *ID_COLUMNS,
]

CONTROL_KEY = ["vehicle", *MINUTE_KEYS, *ID_COLUMNS]

CONTROL_SCHEMA = ", ".join(
    [
        "vehicle string, recordered_date date, recordered_hour int, recordered_minute int",
        *[f"{c} decimal(11,2)" for c in [*MOMENTUM_GAPS, *SPEED_GAPS]],
        "total_iterruption_count bigint",
        *[f"{c} string" for c in ID_COLUMNS],
    ]
)
