"""Tests for the CLI and the settings it builds."""

import json
from datetime import date, datetime

import pytest

from crosswalk import Settings
from crosswalk.cli import COMMANDS, main
from crosswalk.operators.literals import create_parameter_table
from crosswalk.plans.requests import REQUEST_SCHEMA
from crosswalk.plans.rules import RULE_SCHEMA
from crosswalk.sources.tables import open_tables
from tests.support.clinic import ClinicBuilder
from tests.support.tables import append_data_file, values


@pytest.mark.parametrize("arguments", [[], *([name] for name in COMMANDS)])
def test_help(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: crosswalk" in capsys.readouterr().out


def test_reads_request_and_rule_tables_and_rolls_back_run_by_commit(spark, tmp_path):
    clinic = ClinicBuilder()
    store = f"{tmp_path}/store"
    clinic.add_provider(100)
    requests = [(family, 1, 1, "2024-03-01", "2024-04-01") for family in ("pm", "lab")]
    create_parameter_table(spark, requests, REQUEST_SCHEMA).write.parquet(
        f"{tmp_path}/requests"
    )
    create_parameter_table(
        spark, [(1, "pm", None, None, None, None)], RULE_SCHEMA
    ).write.parquet(f"{tmp_path}/rules")
    table_options = f"--requests {tmp_path}/requests --rules {tmp_path}/rules"
    assert (
        main(
            f"plan_requests --source {clinic.write(tmp_path)} --output {store} {table_options}".split()
        )
        == 0
    )
    assert main(f"apply_lab --source {store} --output {store}".split()) == 0
    assert values(
        open_tables(spark, store).read("mapping_queue"), "mapping_type", "lab_code_id"
    ) == [("LabCodes", 1)]
    assert (
        main(f"undo_apply --source {store} --first-commit 2 --last-commit 3".split())
        == 1
    )
    assert (
        main(f"undo_apply --source {store} --first-commit 2 --last-commit 2".split())
        == 0
    )
    assert open_tables(spark, store).read("lab_codes").isEmpty()


def test_regions_option_accepts_comma_separated_list(spark, tmp_path):
    clinic = ClinicBuilder()
    clinic.add_provider(100, pm=())
    source = clinic.write(tmp_path)
    options = f"--regions 2={source},9={source} --output {tmp_path}/store --run-at 2024-03-31 --result {tmp_path}/rows"
    assert main(["plan_regions", *options.split()]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/rows"), "region_id") == [(2,), (9,)]


@pytest.mark.usefixtures("spark")
def test_stream_reads_from_separate_feed_directory(tmp_path, capsys):
    append_data_file(
        tmp_path / "feed",
        "audit_log",
        [{"user_id": 5, "updated_at": datetime(2024, 3, 1, 9)}],
    )
    options = f"--source {ClinicBuilder().write(tmp_path)} --output {tmp_path}/store --feed {tmp_path}/feed"
    assert main(["stream_edit_sessions", *options.split()]) == 0
    assert "2024-03-01 09:00:00" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_rejected_request_returns_nonzero_exit_code(tmp_path, caplog):
    options = f"--output {tmp_path}/store --family pm --interface-id 7 --start-date 2024-01-01 --end-date 2024-02-01"
    assert (
        main(
            [
                "plan_interface",
                "--source",
                ClinicBuilder().write(tmp_path),
                *options.split(),
            ]
        )
        == 1
    )
    assert "unknown_interface" in caplog.text


@pytest.mark.parametrize(
    ("run_at", "start", "end"),
    [
        ("2024-03-31T17:00", date(2024, 2, 29), date(2024, 4, 30)),
        ("2024-02-01T03:00", date(2023, 12, 31), date(2024, 2, 29)),
        ("2024-01-01T00:30+09:00", date(2023, 11, 30), date(2024, 1, 31)),
    ],
)
def test_window_is_centered_on_local_date_and_clamped_to_month_end(run_at, start, end):
    assert Settings(run_at=datetime.fromisoformat(run_at)).window == (start, end)
