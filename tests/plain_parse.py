"""Brute-force, single-process statement of the reading rules, for tests.

It applies the payload rules record by record in plain Python, so the
Spark jobs can be compared with an independent implementation.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pandas as pd

INTEGER = re.compile(r"-?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN")
TIMESTAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[+-][0-9]{2}:[0-9]{2}")


def _reject_constant(name):
    raise ValueError(name)


class BadField(Exception):
    pass


def _id(v):
    if v is None or isinstance(v, str):
        return v
    raise BadField


def _count(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise BadField
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INTEGER.fullmatch(v):
        n = int(v)
    else:
        raise BadField
    if -(2**31) <= n < 2**31:
        return n
    raise BadField


def _number(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise BadField
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v.replace("Infinity", "inf"))
    raise BadField


def _timestamp(v):
    if v is None:
        return None
    if not isinstance(v, str) or not TIMESTAMP.fullmatch(v):
        raise BadField
    try:
        t = datetime.fromisoformat(v)
    except ValueError:
        raise BadField from None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def parse_value(value):
    """(reason, fields) of one payload; fields is None unless valid."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    try:
        fields = {
            "id": _id(doc.get("id")),
            "iterruption_count": _count(doc.get("iterruptionCount")),
            "average_angle_speed": _number(doc.get("averageAngleSpeed")),
            "average_angle_momentum": _number(doc.get("averageAngleMomentum")),
            "timestamp": _timestamp(doc.get("timestamp")),
        }
    except BadField:
        return "bad_field", None
    return None, fields


def parse_table(messages: pd.DataFrame, positions: pd.DataFrame) -> pd.DataFrame:
    """Distinct records on the position topics with reason and fields."""
    topic_position = dict(zip(positions["topic"], positions["position"]))
    rows = []
    seen = set()
    for r in messages.itertuples(index=False):
        if r.topic not in topic_position:
            continue
        coords = (r.topic, r.partition, r.offset)
        if coords in seen:
            continue
        seen.add(coords)
        reason, fields = parse_value(r.value)
        vehicle = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        row = {
            "topic": r.topic,
            "partition": r.partition,
            "offset": r.offset,
            "broker_time": r.timestamp,
            "position": topic_position[r.topic],
            "vehicle": vehicle,
            "reason": reason,
            "value": None if reason is None else bytes(r.value) if r.value is not None else None,
        }
        row.update(fields or dict.fromkeys(["id", "iterruption_count", "average_angle_speed", "average_angle_momentum", "timestamp"]))
        rows.append(row)
    return pd.DataFrame(rows, dtype=object)
