"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from crosswalk.jobs import JOBS
from crosswalk.maintenance.queue_repair import find_partially_applied_entries
from crosswalk.operators import near_matches, ordered
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.ordered import OrderedGroups, sample_split_points, row_number
from crosswalk.plans import enqueue
from crosswalk.plans.dry_run import mapping_actions
from crosswalk.plans.enqueue import QueueMergePlan, assess_gaps
from crosswalk.plans.scope import Scope
from crosswalk.plans.status import eligible_providers
from crosswalk.records.queue import QUEUE, filter_pending_entries
from crosswalk.reports.identity import likely_duplicate_providers
from crosswalk.settings import DEFAULTS
from crosswalk.sources.snapshot import snapshot_source_tables
from crosswalk.sources.tables import open_tables
from crosswalk.streaming.feeds import unseen

# A new store has nothing to consolidate.
WRITING_JOBS = {
    name for name in JOBS if "output" in inspect.signature(JOBS[name]).parameters
} - {"consolidate_store"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, odd, set_conf, monkeypatch, name
):
    set_conf(NO_BROADCAST_CONF)
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = JOBS[name](spark, odd)
    assert write_plans or name not in WRITING_JOBS
    for plan in [*write_plans, get_executed_plan(result_df)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
        assert not (name.startswith("stream_") and "MapInArrow" in plan)


def test_duplicates_are_partially_aggregated_before_shuffle(spark, empty):
    duplicates_df = spark.range(100_000, numPartitions=4).selectExpr(
        "id DIV 100000 AS encounter_id"
    )
    plan = get_executed_plan(
        unseen(open_tables(spark, empty), "encounters", duplicates_df, ["encounter_id"])
    )
    assert re.search(
        r"Exchange hashpartitioning\(encounter_id.*\n.*HashAggregate", plan
    )


def test_interfaces_share_one_encounters_scan_with_pushdown_and_column_pruning(
    spark, odd, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    (scan,) = (
        line
        for line in get_executed_plan(mapping_actions(spark, odd)).splitlines()
        if "encounters.parquet" in line
    )
    assert "GreaterThanOrEqual(enc_ts,2024-02-29T00:00)" in scan
    assert "LessThanOrEqual(enc_ts,2024-04-30T23:59:59.999999)" in scan
    assert "encounter_id" not in scan


def test_counts_observed_while_staging_gaps_match_separate_aggregation(
    spark, odd, monkeypatch
):
    scope = Scope.live(open_tables(spark, odd), DEFAULTS)
    with monkeypatch.context() as patch:
        patch.delattr(enqueue, "count_per_interface")
        observed = QueueMergePlan(assess_gaps(scope.gaps(), scope), scope).tallies
    monkeypatch.setattr(enqueue, "MAX_OBSERVED_INTERFACES", 0)
    aggregated = QueueMergePlan(assess_gaps(scope.gaps(), scope), scope).tallies
    assert {
        key: counts for key, counts in observed.items() if any(counts)
    } == aggregated
    assert all(map(any, zip(*aggregated.values(), strict=True)))


def test_split_point_sampling_reads_only_required_columns(spark, odd):
    sample_df = sample_split_points(
        filter_pending_entries(open_tables(spark, odd).read(QUEUE))
    ).select("family", "queue_id")
    assert (
        "ReadSchema: struct<queue_id:bigint,mapping_type:string,is_implemented:int>"
        in get_executed_plan(sample_df)
    )


def test_large_input_without_skew_is_windowed_without_staging(spark):
    df = spark.range(20_000_000, numPartitions=8).withColumn("key", col("id") % 500)
    numbered_df = OrderedGroups(sample_split_points(df), ["key"], ["id"]).scan(
        df, number=row_number()
    )
    assert numbered_df.inputFiles() == [] and "Join" not in get_executed_plan(
        numbered_df
    )


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame of 600,000 rows, a third of which have key 0."""
    return spark.range(600_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id DIV 10)")
    )


def test_skew_join_splits_hot_key_when_lookup_is_aggregated_on_join_key(
    one_hot_key, set_conf
):
    set_conf(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        }
    )
    joined_df = join_skewed(
        one_hot_key, one_hot_key.groupBy("key").count(), ["key"], "left"
    )
    assert joined_df.toArrow().num_rows == 600_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_window_over_skewed_group_is_split_across_tasks(one_hot_key, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    numbered_df = OrderedGroups(sample_split_points(one_hot_key), ["key"], ["id"]).scan(
        one_hot_key, number=row_number()
    )
    result_pdf = (
        numbered_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert result_pdf["task"].value_counts().max() < 100_000
    assert (
        result_pdf[result_pdf["key"] == 0]
        .sort_values("id")["number"]
        .diff()
        .dropna()
        .eq(1)
        .all()
    )


def test_group_supports_split_point_count_of_large_cluster(
    one_hot_key, set_conf, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 10)
    set_conf({"spark.sql.shuffle.partitions": "8000"})
    groups = OrderedGroups(sample_split_points(one_hot_key), ["key"], ["id"])
    set_conf({"spark.sql.shuffle.partitions": "8"})
    numbered_df = groups.scan(one_hot_key, number=row_number())
    comparison_df = numbered_df.withColumn(
        "plain", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert comparison_df.filter("number = plain").count() == 600_000


@pytest.mark.parametrize(
    ("build", "table"),
    [
        (
            lambda spark, source: find_partially_applied_entries(
                open_tables(spark, source), DEFAULTS
            ),
            "audit_log",
        )
    ],
)
def test_semi_join_reduces_large_table_before_shuffle(
    spark, odd, set_conf, build, table
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan_above_scan = get_executed_plan(build(spark, odd)).split(f"/{table}.parquet")[0]
    assert "LeftSemi" in plan_above_scan.rsplit("Exchange hashpartitioning", 1)[-1]


def test_exploded_name_patterns_are_never_broadcast(spark, odd, monkeypatch):
    monkeypatch.setattr(near_matches, "stage", lambda df: df)
    joins = re.findall(
        r"(\w+Join) \[[^]]*(pattern|share)#",
        get_executed_plan(likely_duplicate_providers(spark, odd)),
    )
    assert set(joins) == {("SortMergeJoin", "pattern"), ("SortMergeJoin", "share")}
