"""Tests that stored gaps match a full recomputation after any change, with only affected providers re-evaluated."""

import logging
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count, count_if, isnull

from crosswalk import Settings
from crosswalk.apply.incremental import reconcile_incrementally
from crosswalk.plans import workplace_view
from crosswalk.plans.gap_outlook import upcoming_gap_changes
from crosswalk.plans.gap_view import (
    GAP_TOTALS,
    GAPS,
    TOTALS_KEY,
    WORKPLACES,
    refresh_gaps,
)
from crosswalk.plans.scope import GAP_SCHEMA, Scope
from crosswalk.settings import DEFAULTS
from crosswalk.sources.tables import open_tables
from tests.support.clinic import NPI, ClinicBuilder
from tests.support.tables import assert_same_rows, values


@pytest.fixture
def refreshed(caplog):
    """Return a function that refreshes a store's gaps and verifies them against a full recomputation.

    The function returns the changes and the number of re-evaluated providers (None for a full refresh).
    """
    caplog.set_level(logging.INFO, "crosswalk.plans.gap_view")

    def refresh_and_verify(store, settings=DEFAULTS):
        caplog.clear()
        changes_df = refresh_gaps(
            store.spark, store.tables.source, store.location, settings
        )
        store.refresh()
        expected_gaps = (
            Scope.live(store.tables, settings).gaps().select(GAP_SCHEMA.names).toArrow()
        )
        assert_same_rows(store.tables.read(GAPS), expected_gaps)
        assert_same_rows(
            store.tables.read(WORKPLACES),
            workplace_view.get_dated_workplaces(store.tables, settings),
        )
        aggs = count("*"), count_if(isnull("code_id")), count("code_id")
        totals_df = (
            store.tables.read(GAPS)
            .groupBy(TOTALS_KEY)
            .agg(*aggs)
            .toDF(*TOTALS_KEY, "gaps", "missing", "wrong")
        )
        assert_same_rows(store.tables.read(GAP_TOTALS), totals_df)
        count_match = re.search(r"(\d+) providers are judged again", caplog.text)
        return values(
            changes_df, "provider_id", "family", "change"
        ), count_match and int(count_match[1])

    return refresh_and_verify


@pytest.fixture
def clinic():
    """Build a clinic where providers 100 to 109 have gaps on PM interface 1 and lab 1.

    Provider 100 has an older, correct code.
    """
    clinic = ClinicBuilder()
    clinic.add_code(100, NPI)
    clinic.add_code(100, "BAD")
    for provider_id in range(100, 110):
        clinic.add_provider(provider_id, provider={"hl7_id": NPI})
    return clinic


def expected_for_both_families(change, *provider_ids):
    return [
        (provider_id, family, change)
        for provider_id in provider_ids
        for family in ("lab", "pm")
    ]


def test_outlook_reports_week_of_each_change_without_modifying_store(
    spark, clinic, tmp_path
):
    for encounter, month_day in zip(
        clinic.rows["encounters"], [(3, 6), (3, 7), (5, 7), (5, 8), (5, 15)]
    ):
        encounter["enc_ts"] = datetime(2024, *month_day)
    source = clinic.write(tmp_path)
    store = str(tmp_path / "store")
    for months in (3, 1):
        refresh_gaps(spark, source, store, Settings(window_months=months))
    outlook_df = upcoming_gap_changes(spark, store).filter("family = 'pm'")
    assert values(outlook_df, "provider_id", "run_date", "change") == [
        (100, date(2024, 4, 7), "closed"),
        (101, date(2024, 4, 14), "closed"),
        (102, date(2024, 4, 7), "opened"),
        (103, date(2024, 4, 14), "opened"),
    ]
    assert open_tables(spark, store).version == 2
