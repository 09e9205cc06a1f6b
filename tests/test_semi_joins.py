"""Tests that semi-join reduction retains all matches and its output scales with key count rather than table size."""

import pytest
from pyspark.sql import functions as F

from crosswalk.operators import semi_joins
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.semi_joins import KeyFilter
from crosswalk.plans.scope import Scope
from crosswalk.settings import DEFAULTS
from crosswalk.sources.schemas import ID, TEXT, make_schema
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables
from tests.support.tables import assert_same_rows

KEY_SCHEMA = make_schema(id=ID, flag=TEXT)


def test_outlier_keys_get_separate_ranges_pushed_down_to_scan(spark, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    key_filter = KeyFilter(
        spark.range(990_000, 1_000_000).union(spark.range(17, 1_000_000, 500_000))
    )
    assert (
        key_filter.ranges[:2] == [(17, 17), (500_017, 500_017)]
        and key_filter.ranges[2][0] == 990_000
    )
    plan = (
        key_filter.narrow(stage(spark.range(10)), ["id"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "And(GreaterThanOrEqual(id,17),LessThanOrEqual(id,17))" in plan


@pytest.mark.parametrize("max_words", [semi_joins.MAX_WORDS, 1])
def test_handles_extreme_null_and_composite_keys_with_or_without_bloom_filter(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(semi_joins, "MAX_WORDS", max_words)
    matching_keys = [(-(2**63), "D"), (2**63 - 1, None), *((i, "F") for i in range(40))]
    key_filter = KeyFilter(
        create_parameter_table(spark, [*matching_keys, (None, "D")], KEY_SCHEMA)
    )
    df = create_parameter_table(
        spark,
        [*matching_keys, *((i, "D") for i in range(40)), (2**40, "D")],
        KEY_SCHEMA,
    )
    filtered_rows = set(key_filter.narrow(df, KEY_SCHEMA.names).collect())
    assert filtered_rows >= set(matching_keys) and (
        len(filtered_rows) < 46 if max_words > 1 else len(filtered_rows) == 82
    )


def test_empty_key_set_returns_no_rows(spark):
    assert KeyFilter(spark.range(0)).narrow(spark.range(5), ["id"]).isEmpty()


def test_gaps_for_few_provider_facility_pairs_use_small_subset_of_each_table(
    spark, sample
):
    scope = Scope.live(open_tables(spark, sample), DEFAULTS)
    pairs_df = stage(
        scope.gaps()
        .select("provider_id", "facility_id")
        .distinct()
        .orderBy(F.hash("provider_id"))
        .limit(9)
    )
    assert_same_rows(
        scope.gaps_at(pairs_df), scope.gaps(scope.working_providers(pairs_df))
    )
    for table in ("providers", "users", "pm_codes", "lab_codes"):
        assert (
            scope.around(pairs_df).tables.read(table).count()
            < scope.tables.read(table).count() / 20
        )
