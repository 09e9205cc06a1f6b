"""Tests for commits, snapshots and scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosswalk.operators.literals import create_parameter_table
from crosswalk.sources import files
from crosswalk.sources.schemas import ID, SCHEMAS, make_schema
from crosswalk.sources.scratch import get_shared_folder, short_lived_staging, stage
from crosswalk.sources.snapshot import SchemaError, snapshot_source_tables
from crosswalk.sources.tables import open_tables
from tests.support.tables import append_data_file, to_multiset, to_dicts


def create_key_value_df(spark, rows):
    return create_parameter_table(spark, rows, make_schema(key=ID, value=ID))


def numbered(spark, start, end):
    return spark.range(start, end).selectExpr("id AS key", "xxhash64(id) AS value")


def test_stage_writes_to_shared_folder(spark):
    (staged_file,) = stage(create_key_value_df(spark, [(1, 1)])).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in staged_file


def test_short_lived_staging_removes_only_its_own_files(spark):
    long_lived_df = stage(create_key_value_df(spark, [(1, 1)]))
    with short_lived_staging(spark):
        (temp_file,) = stage(long_lived_df).inputFiles()
    assert not files.exists(spark, temp_file)
    assert long_lived_df.collect() == [(1, 1)]


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_snapshot_copies_all_rows_and_profiles_columns(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    profile_df = snapshot_source_tables(spark, source, str(tmp_path))
    original = open_tables(spark, source)
    snapshot = open_tables(spark, str(tmp_path))
    expected = []
    for table, schema in SCHEMAS.items():
        arrow_table = original.read(table).toArrow()
        assert to_multiset(snapshot.read(table)) == to_multiset(arrow_table)
        assert all(str(tmp_path) in file for file in snapshot.read(table).inputFiles())
        for name in schema.names:
            column, blank_count, max_length = arrow_table[name], None, None
            if pa.types.is_string(column.type):
                lengths = [
                    len(text.rstrip(" ")) for text in column.drop_null().to_pylist()
                ]
                blank_count = lengths.count(0)
                max_length = max(lengths, default=None)
            expected.append(
                (table, name, len(column), column.null_count, blank_count, max_length)
            )
    assert sorted(profile_df.collect()) == sorted(expected)


def test_snapshot_reports_all_schema_errors_and_writes_nothing(spark, tmp_path):
    for table in SCHEMAS.keys() - {"users", "group_members"}:
        append_data_file(tmp_path, table, [])
    pq.write_table(pa.table({"user_id": ["7"]}), tmp_path / "group_members.parquet")
    error_pattern = "users cannot be read .*user_id is string, not bigint; group_members.group_id is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        snapshot_source_tables(spark, str(tmp_path), str(tmp_path / "copy"))
    assert not (tmp_path / "copy").exists()


def test_snapshot_supports_catalog_source(spark, odd, odd_rows):
    spark.sql("CREATE DATABASE records")
    for table in SCHEMAS:
        spark.catalog.createTable(f"records.{table}", f"{odd}/{table}.parquet")
    profile = to_dicts(snapshot_source_tables(spark, "catalog:records"))
    assert {row["table_name"]: row["row_count"] for row in profile} == {
        t: len(rows) for t, rows in odd_rows.items()
    }
