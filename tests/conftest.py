"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder (holding sf0.001, sf0.01, sf0.1 and odd) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gainsledger-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gainsledger-test-")


@pytest.fixture()
def tables(spark, scratch):
    """Writes the tables to a new folder, those not given without rows."""

    def write(**rows: list[dict]) -> str:
        folder = tempfile.mkdtemp(dir=scratch)
        from gainsledger.sources.schemas import SCHEMAS
        from tests.made_up import RATES

        for name, schema in SCHEMAS.items():
            given = {"tax_rates": RATES, "client_master": [{"client_id": 7, "client_type": "NROCM", "location": "A", "trade_code": "T"}]} | rows
            text = spark.createDataFrame([tuple(None if r.get(f.name) is None else str(r[f.name]) for f in schema) for r in given.get(name, [])],
                                         ", ".join(f"`{f.name}` string" for f in schema))
            text.select(*[text[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema]).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write
