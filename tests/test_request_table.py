"""Tests for request tables with per-request date windows and the underlying interval join."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from crosswalk import LAB
from crosswalk.operators.literals import create_parameter_table
from crosswalk.plans.request_table import REQUEST_LOG, plan_requests
from crosswalk.plans.requests import REQUEST_SCHEMA, Request
from crosswalk.records.queue import QUEUE
from crosswalk.sources.schemas import ID
from crosswalk.sources.tables import open_tables
from tests.support.clinic import NPI, ClinicBuilder
from tests.support.tables import values


def create_requests_df(spark, requests):
    schema = StructType([*REQUEST_SCHEMA]).add("request_id", ID)
    return create_parameter_table(
        spark,
        [(*request, request_id) for request_id, request in enumerate(requests)],
        schema,
    )


def june_date(day):
    return date(2023, 6, day)


def test_each_request_uses_its_own_date_window(spark, tmp_path):
    clinic = ClinicBuilder()
    store = str(tmp_path / "store")
    clinic.add_provider(100, encounter={"enc_ts": datetime(2023, 6, 10, 23, 59)})
    clinic.add_provider(
        101, encounter={"enc_ts": datetime(2023, 6, 20)}, provider={"specialty": None}
    )
    clinic.add_provider(102, encounter={"enc_ts": datetime(2023, 6, 21)})
    clinic.add(
        "encounters",
        **{
            **clinic.rows["encounters"][0],
            "encounter_id": 1,
            "enc_ts": datetime(2023, 6, 2),
        }
    )
    clinic.enqueue(LAB, 100, "OLD")
    clinic.enqueue(LAB, 100, "OLDER")
    expected = {
        Request("lab", 1, 1, june_date(1), june_date(30)): (
            "failed",
            "constraint_violation",
            0,
        ),
        Request("lab", 1, 1, june_date(10), june_date(10)): ("planned", None, 1),
        Request("lab", 1, 1, june_date(3), june_date(19)): ("planned", None, 1),
        Request("lab", 1, 1, june_date(21), june_date(1)): ("planned", None, 0),
        Request("lab", 1, 1, june_date(1), None): ("planned", None, 0),
        Request("pm", 1, 1, june_date(21), date.max): ("planned", None, 1),
        Request("pm", 1, 1, june_date(1), None): ("rejected", "bad_end", 0),
        Request("fax", 1, 1, june_date(1), june_date(30)): (
            "rejected",
            "unknown_interface",
            0,
        ),
    }
    source = clinic.write(tmp_path)
    columns = ["provider_id", "requests", "first_request", "first_appt", "pending_rows"]
    for _ in range(2):
        merged_df = plan_requests(
            spark, source, create_requests_df(spark, expected), store
        )
        assert values(merged_df, "family", *columns) == [
            ("lab", 100, 2, 1, june_date(10), 2),
            ("pm", 102, 1, 5, june_date(21), 1),
        ]
    tables = open_tables(spark, store)
    assert values(tables.read(QUEUE), "provider_id", "provider_hl7_id") == [
        (100, NPI),
        (100, NPI),
        (102, NPI),
    ]
    log_rows = values(
        tables.read(REQUEST_LOG).distinct(), "request_id", "status", "reason", "actions"
    )
    assert [row[1:] for row in log_rows] == list(expected.values())


def test_fifty_date_windows_scan_encounters_once(spark, odd, monkeypatch, set_conf):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_df_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_df_and_write)
    requests = [
        Request(
            "lab",
            1,
            1,
            june_date(1) + timedelta(days=n),
            june_date(9) + timedelta(days=7 * n),
        )
        for n in range(50)
    ]
    captured_dfs.append(plan_requests(spark, odd, create_requests_df(spark, requests)))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert (
        plans.count("encounters.parquet") == 1
        and "GreaterThanOrEqual(enc_ts,2023-06-01T00:00)" in plans
    )
    assert "NestedLoopJoin" not in plans and "CartesianProduct" not in plans
