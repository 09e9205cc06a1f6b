"""Tests for the output and idempotency of the maintenance jobs."""

from collections import Counter
from datetime import datetime

import pytest

from crosswalk import LAB, PM
from crosswalk.families import FAMILIES
from crosswalk.maintenance.consolidation import consolidate_store
from crosswalk.maintenance.queue_repair import (
    WITHDRAWN_TABLE,
    recover_half_applied,
    withdraw_obsolete_actions,
)
from crosswalk.maintenance.queue_setup import REJECTED_TABLE, create_mapping_queue
from crosswalk.maintenance.retention import archive_done_actions, compact_code_versions
from crosswalk.plans.status import current_codes
from crosswalk.records.queue import QUEUE, QUEUE_COLUMNS
from crosswalk.sources.tables import open_tables
from tests.support.clinic import LOCAL_RUN_AT, NPI, RUN_AT, ClinicBuilder
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    to_dicts,
    run_reference_sql,
    values,
)


def test_queue_load_quarantines_invalid_rows_with_violations_and_is_idempotent(
    spark, tmp_path
):
    clinic = ClinicBuilder()
    output = str(tmp_path / "store")
    clinic.enqueue(PM, 100, pm_flag="12345   ")
    clinic.enqueue(LAB, 100, lab_flag="123456", created_at=None)
    clinic.enqueue(PM, 100, queue_id=None)
    source = clinic.write(tmp_path)
    for _ in range(2):
        assert values(
            create_mapping_queue(spark, source, output), "queue_id", "pm_flag"
        ) == [(1, "12345   ")]
    rejected_rows = open_tables(spark, output).read(REJECTED_TABLE).collect()
    assert {row.queue_id: row.violations for row in rejected_rows} == {
        2: [("created_at_null", None), ("lab_flag_too_long", 6)],
        None: [("queue_id_null", None)],
    }


def test_recovery_marks_entries_implemented_and_backfills_only_missing_audit_entries(
    spark, tmp_path
):
    clinic = ClinicBuilder()
    output = str(tmp_path / "store")
    clinic.add_code(100, NPI)
    clinic.enqueue(PM, 100)
    clinic.enqueue(LAB, 100, code_id=1)
    clinic.enqueue(LAB, 100, f"{NPI} ")
    # The entries were queued at 09:00 UTC, which is 03:00 in the site's time zone.
    queued_ts = datetime(2024, 3, 1, 3)
    earlier_ts = datetime(2024, 3, 1, 2, 59)
    clinic.add(
        "audit_log",
        interface_id=1,
        interface_type=0,
        key_field=100,
        value=NPI,
        updated_at=queued_ts,
    )
    clinic.add(
        "audit_log",
        interface_id=1,
        interface_type=1,
        key_field=100,
        value=f"{NPI}:{NPI}",
        updated_at=earlier_ts,
    )

    recovered_df = recover_half_applied(spark, clinic.write(tmp_path), output)
    assert values(recovered_df, "queue_id", "was_audited") == [(1, 0), (2, 1)]
    assert recover_half_applied(spark, output).isEmpty()
    tables = open_tables(spark, output)
    assert values(
        tables.read(QUEUE), "queue_id", "is_implemented", "pm_code_id", "modified_at"
    ) == [
        (1, 1, 1, RUN_AT),
        (2, 1, None, RUN_AT),
        (3, 0, None, None),
    ]
    audit_df = tables.read("audit_log").select("interface_type", "updated_at")
    assert sorted(audit_df.collect()) == [
        (0, queued_ts),
        (1, earlier_ts),
        (1, LOCAL_RUN_AT),
    ]


def test_withdrawal_moves_rows_unchanged_and_is_idempotent(spark, odd, tmp_path):
    withdrawn_df = withdraw_obsolete_actions(spark, odd, str(tmp_path))
    assert withdraw_obsolete_actions(spark, str(tmp_path)).isEmpty()
    tables = open_tables(spark, str(tmp_path))
    stored_df = tables.read(WITHDRAWN_TABLE).select(QUEUE_COLUMNS)
    assert values(stored_df, "queue_id") == values(withdrawn_df, "queue_id")
    assert to_multiset(tables.read(QUEUE)) + to_multiset(stored_df) == to_multiset(
        open_tables(spark, odd).read(QUEUE)
    )


def test_archiving_partitions_by_month_and_is_idempotent(spark, odd, tmp_path):
    first_df, second_df = (
        archive_done_actions(spark, odd, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    partitions = {
        f"part={row['archive_month']}"
        for row in to_dicts(first_df)
        if row["stored_in"] == "archive"
    }
    assert Counter(
        directory.name for directory in tmp_path.glob("mapping_queue_archive/*/*/")
    ) == Counter(partitions)


def test_compaction_preserves_all_rows_and_current_codes(spark, odd, tmp_path):
    archived_df = compact_code_versions(spark, odd, str(tmp_path)).filter(
        "fate = 'archived'"
    )
    assert (
        compact_code_versions(spark, str(tmp_path))
        .filter("fate = 'archived'")
        .isEmpty()
    )
    before = open_tables(spark, odd)
    after = open_tables(spark, str(tmp_path))
    for family in FAMILIES:
        table = family.code_table
        stored_df = after.read(f"{table}_archive")
        assert values(stored_df, "code_id") == values(
            archived_df.filter(f"family = '{family.name}'"), "code_id"
        )
        assert to_multiset(after.read(table)) + to_multiset(
            stored_df, without=["source_queue_id"]
        ) == to_multiset(before.read(table))
    assert_same_rows(
        current_codes(spark, str(tmp_path)),
        run_reference_sql(odd, "current_codes"),
        without=["versions"],
    )


def test_consolidation_preserves_all_rows_and_lists_unreferenced_directories(
    spark, odd, tmp_path
):
    store = str(tmp_path)
    for job in (archive_done_actions, archive_done_actions, recover_half_applied):
        job(spark, odd, store)
    before = open_tables(spark, store)
    unreferenced_dirs = {
        row.folder for row in consolidate_store(spark, store, store).collect()
    }
    after = open_tables(spark, store)
    for table, entry in after.entries.items():
        assert all(len(directories) == 1 for directories in entry.partitions.values())
        assert_same_rows(after.read(table), before.read(table))
    active_files = {
        file.replace("///", "/")
        for table in after.entries
        for file in after.read(table).inputFiles()
    }
    for file in map("file:{}".format, tmp_path.rglob("*.parquet")):
        assert (file in active_files) != file.startswith(tuple(unreferenced_dirs))
