"""Shared test fixtures: a local Spark session and the folders of source tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is read from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from claimlake import session as cl_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="claimlake-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("claimlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config(cl_session.LAKE_ROOT_CONF, os.path.join(scratch, "lake"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    cl_session.configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return data_dir("sf0.001")


def normalize(value):
    """A comparable, hashable form of a result value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
