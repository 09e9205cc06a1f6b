"""Tests that streaming jobs converge to their reference SQL results regardless of arrival order or interruptions."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import pytest

from crosswalk import LAB, PM
from crosswalk.jobs import JOBS
from crosswalk.records.queue import QUEUE, entries
from crosswalk.sources import changes, files
from crosswalk.sources.snapshot import snapshot_source_tables
from crosswalk.sources.tables import load_commit, open_tables
from crosswalk.streaming.apply import stream_apply_queue
from crosswalk.streaming.audit import stream_audit_hourly, stream_edit_sessions
from crosswalk.streaming.encounters import stream_encounter_activity
from crosswalk.streaming.feeds import Feed
from crosswalk.streaming.plan import stream_plan_queue
from crosswalk.streaming.unattended import stream_follow_planner
from tests.support.clinic import NPI, RUN_AT, ClinicBuilder
from tests.support.tables import append_data_file, values, write_tables

# The tables that each job reads as streaming sources.
SOURCE_TABLES_BY_JOB = {
    "stream_encounter_ingest": ["encounters"],
    "stream_encounter_activity": ["encounters"],
    "stream_current_codes": ["pm_codes", "lab_codes"],
    "stream_audit_hourly": ["audit_log"],
    "stream_edit_sessions": ["audit_log"],
    "stream_audit_confirmation": ["mapping_queue", "audit_log"],
    "stream_plan_queue": ["encounters"],
    "stream_apply_queue": ["mapping_queue"],
}


def test_late_and_duplicate_entries_leave_newer_values_and_inserted_rows_unchanged(
    spark, tmp_path
):
    clinic = ClinicBuilder()
    output = str(tmp_path / "store")
    clinic.add_code(100, "BAD", labs=())
    source = clinic.write(tmp_path)
    for code, code_id in [
        ("OLDER", 1),
        ("NEWER", 1),
        ("INSERTED", None),
        ("VANISHED", 2),
    ]:
        clinic.enqueue(PM, 100, code, code_id)
    older_update, newer_update, insert, orphaned_update = clinic.rows[QUEUE]
    for batch in ([newer_update, insert], [older_update, orphaned_update, insert]):
        append_data_file(tmp_path / "feed", QUEUE, batch)
        codes_df = stream_apply_queue(
            spark, source, output, feed=Feed(str(tmp_path / "feed"))
        )
    assert values(codes_df, "code_id", "code", "source_queue_id") == [
        (1, "NEWER", 2),
        (2, "INSERTED", 3),
    ]


def test_single_row_batch_rewrites_one_bucket_and_folder_count_stays_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "BUCKET_BYTES", 8_000)
    monkeypatch.setattr(changes, "FOLDERS_PER_PARTITION", 3)
    clinic = ClinicBuilder()
    output = str(tmp_path / "store")
    feed = Feed(str(tmp_path / "feed"), max_files=1)
    for provider_id in range(3_000):
        clinic.add_code(provider_id, "BAD", pm=())
    source = clinic.write(tmp_path)
    for code_id in range(1, 7):
        clinic.enqueue(LAB, code_id - 1, code_id=code_id)
        append_data_file(feed.location, QUEUE, clinic.rows[QUEUE][-1:])
    assert (
        stream_apply_queue(spark, source, output, feed=feed)
        .filter(f"code = '{NPI}'")
        .count()
        == 6
    )

    for before, after in pairwise(
        load_commit(spark, output, version).entries for version in range(1, 7)
    ):
        assert after["lab_codes"].buckets > 3
        assert (
            len({*after["lab_codes"].folders()} - {*before["lab_codes"].folders()}) == 1
        )
        assert (
            after["providers"] == before["providers"]
            and after["pm_codes"] == before["pm_codes"]
        )
        assert (
            len(after[QUEUE].folders()) <= 3 and len(after["audit_log"].folders()) <= 3
        )
    assert (
        JOBS["stream_current_codes"](spark, output).filter(f"code = '{NPI}'").count()
        == 6
    )


def test_activity_table_tracks_sliding_window(spark, tmp_path):
    clinic = ClinicBuilder()
    output = str(tmp_path / "store")
    clinic.add_provider(100, encounter={"enc_ts": datetime(2024, 2, 29)})
    clinic.add_provider(101, encounter={"enc_ts": datetime(2024, 5, 1)})
    source = clinic.write(tmp_path)
    assert values(stream_encounter_activity(spark, source, output), "provider_id") == [
        (100,)
    ]
    next_day_feed = Feed(clock=lambda: RUN_AT + timedelta(days=1))
    assert values(
        stream_encounter_activity(spark, source, output, feed=next_day_feed),
        "provider_id",
    ) == [(101,)]
    with pytest.raises(ValueError, match="has moved on"):
        stream_encounter_activity(spark, source, output)


def test_late_entry_merges_two_sessions(spark, tmp_path):
    source = write_tables(tmp_path / "source", {})
    for hour, minute in [(10, 0), (9, 0), (10, 31), (9, 30)]:
        entry = {
            "user_id": 5,
            "interface_type": 1,
            "updated_at": datetime(2024, 3, 1, hour, minute),
        }
        append_data_file(source, "audit_log", [entry])
    sessions_df = stream_edit_sessions(
        spark, source, str(tmp_path / "store"), feed=Feed(max_files=1)
    )
    assert open_tables(spark, str(tmp_path / "store")).version == 5
    session_windows = sorted(
        (f"{row.session_start:%H:%M}", f"{row.session_end:%H:%M}", row.edits)
        for row in sessions_df.collect()
    )
    assert session_windows == [("09:00", "10:00", 3), ("10:31", "10:31", 1)]


def test_long_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    source = write_tables(tmp_path / "source", {})
    output = str(tmp_path / "store")
    entry = {
        "interface_id": 1,
        "interface_type": 1,
        "updated_at": datetime(2024, 3, 1, 9),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_audit_hourly,
            spark,
            source,
            output,
            feed=Feed(every="100 milliseconds"),
        )
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            for expected_count in (1, 2):
                append_data_file(source, "audit_log", [entry])
                query.processAllAvailable()
                assert values(
                    open_tables(spark, output).read("audit_hourly"), "entries"
                ) == [(expected_count,)]
        finally:
            query.stop()
    assert values(future.result(), "entries") == [(2,)]


def test_missing_feed_raises_file_not_found(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError, match="audit_log"):
        stream_audit_hourly(spark, odd, feed=Feed(str(tmp_path)))


def test_stream_preserves_session_config(spark, odd):
    original_conf = spark.conf.getAll
    stream_audit_hourly(spark, odd)
    assert spark.conf.getAll == original_conf
