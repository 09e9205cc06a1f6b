"""Shared fixtures for the Spark session and test datasets."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from crosswalk.session import TASK_BYTES, build_session
from tests.support.odd_site import generate_edge_case_tables
from tests.support.tables import append_data_file, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving exposes unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("crosswalk tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    """Return the path to a medical group dataset with 1,500 providers."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return the path to a medical group dataset with 15,000 providers."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd(odd_rows, tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture
def backlog(tmp_path, set_conf, monkeypatch):
    """Write ten files of 500 bookings and set the task size limit to one file.

    The session is configured to read all ten in a single task unless that limit is applied.
    """
    booking = {"facility_id": 1, "enc_type": 1, "status": "PEN", "deleted": 0}
    rows = [
        {
            **booking,
            "encounter_id": i,
            "provider_id": i % 50,
            "enc_ts": datetime(2024, 2 + i % 2, 5),
        }
        for i in range(5_000)
    ]
    for offset in range(0, len(rows), 500):
        append_data_file(tmp_path, "encounters", rows[offset : offset + 500])
    for key in TASK_BYTES:
        monkeypatch.setitem(
            TASK_BYTES,
            key,
            max(path.stat().st_size for path in tmp_path.glob("*/*.parquet")),
        )
    set_conf(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "1"}
    )
    set_conf(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    return str(tmp_path)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a dataset in which all twelve tables are empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
