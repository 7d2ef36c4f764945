"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="servoscope-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("servoscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def ref(odd):
    """Valid readings of the odd tables by the brute-force parser, with a ``ts`` column of Timestamps."""
    import pandas as pd

    from .plain_parse import parse_table

    messages = pd.read_parquet(os.path.join(odd, "servo_messages.parquet"))
    positions = pd.read_parquet(os.path.join(odd, "servo_positions.parquet"))
    table = parse_table(messages, positions)
    valid = table[table["reason"].isna()].copy()
    valid["ts"] = pd.Series([None if t is None else pd.Timestamp(t) for t in valid["timestamp"]], index=valid.index, dtype=object)
    return valid


@pytest.fixture(scope="session")
def ref_rollup(ref):
    from . import brute

    return brute.rollup(ref)


@pytest.fixture(scope="session")
def ref_control(ref_rollup):
    from . import brute

    return brute.control(ref_rollup)
