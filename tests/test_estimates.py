"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from crosswalk import LAB
from crosswalk.reports.code_quality import frequent_code_values
from crosswalk.reports.queue_flow import QUANTILES, approx_turnaround_quantiles
from crosswalk.reports.workplaces import approx_active_providers
from tests.support.clinic import QUEUED_AT, ClinicBuilder
from tests.support.tables import (
    append_data_file,
    assert_same_rows,
    to_dicts,
    run_reference_sql,
    write_tables,
)


@pytest.mark.parametrize("tables", ["large_sample", "odd", "empty"])
def test_approx_active_providers_matches_exact_counts(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_same_rows(
        approx_active_providers(spark, source),
        run_reference_sql(source, "exact_active_providers"),
    )


@pytest.fixture
def long_tailed_queue(tmp_path):
    """Write a multi-file queue where one interface has far more entries than its quantile sketch can hold."""
    clinic, rng = ClinicBuilder(), Random(11)
    source = clinic.write(tmp_path)
    for _ in range(60_000):
        clinic.enqueue(
            LAB,
            100,
            is_implemented=1,
            modified_at=QUEUED_AT + timedelta(seconds=rng.paretovariate(1)),
        )
    for file_index in range(6):
        append_data_file(
            source, "mapping_queue", clinic.rows["mapping_queue"][file_index::6]
        )
    return source


@pytest.mark.parametrize("tables", ["sample", "long_tailed_queue", "odd", "empty"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    source = request.getfixturevalue(tables)
    wait_times = defaultdict(list)
    for row in to_dicts(run_reference_sql(source, "queue_waits")):
        if row["waited"] is not None:
            wait_times[row["family"], row["interface_id"]].append(row["waited"])
    estimates = to_dicts(approx_turnaround_quantiles(spark, source))
    assert len(estimates) == len(wait_times)
    for row in estimates:
        sorted_waits = sorted(wait_times[row["family"], row["interface_id"]])
        assert row["actions"] == len(sorted_waits)
        for name, quantile in QUANTILES.items():
            low, high = (
                sorted_waits[math.ceil((quantile + error) * len(sorted_waits)) - 1]
                for error in (-0.005, 0.005)
            )
            assert low <= row[name] <= high


def test_finds_frequent_value_at_threshold_in_high_cardinality_data(spark, tmp_path):
    codes = [
        *["TBD"] * 30,
        *["tbd "] * 30,
        *["n/a"] * 59,
        *map(str, range(60_000 - 119)),
    ]
    Random(2).shuffle(codes)
    source = write_tables(tmp_path, {})
    rows = [
        {"code_id": code_id, "code": code, "flag": "D"}
        for code_id, code in enumerate(codes)
    ]
    for file_index in range(6):
        append_data_file(source, "lab_codes", rows[file_index::6])
    result_df = frequent_code_values(spark, source)
    assert result_df.collect() == [("lab", "tbd", 60, 60_000)]
    assert_same_rows(result_df, run_reference_sql(source, "frequent_code_values"))
