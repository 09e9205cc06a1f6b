"""Tests for applying the queue: written output, recovery from interruption, and idempotency."""

import pytest
from crosswalk.apply.steps import upsert_pm_codes
from crosswalk.families import FAMILIES
from crosswalk.sources.schemas import LINEAGE_FIELD
from tests.support.cycle import CORRECTION_SQL_BY_TABLE
from tests.support.tables import assert_same_rows, run_reference_sql, values


def assert_fully_applied(tables, source):
    for table, spec_name in CORRECTION_SQL_BY_TABLE.items():
        stored_df = tables.read(table, LINEAGE_FIELD)
        assert_same_rows(
            stored_df, run_reference_sql(source, spec_name).select(stored_df.columns)
        )
    queue_df = tables.read("mapping_queue")
    for family in FAMILIES:
        columns = ["queue_id", family.queue_columns["code_id"]]
        assert_same_rows(
            queue_df.select(columns),
            run_reference_sql(source, f"apply_{family.name}").select(columns),
        )


def test_upsert_pm_codes_is_idempotent(spark, odd, tmp_path):
    first_df, second_df = (upsert_pm_codes(spark, odd, str(tmp_path)) for _ in range(2))
    assert_same_rows(second_df, first_df)
