"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crosswalk.apply.live import (
    ConcurrentChangeError,
    apply_database,
    plan_database,
    reconcile_database,
)
from crosswalk.apply.regions import apply_regions
from crosswalk.apply.undo import UndoError, undo_apply
from crosswalk.families import FAMILIES, Family
from crosswalk.jobs import JOBS
from crosswalk.maintenance.edits import EditError, import_edits
from crosswalk.plans.loaders import LoadError, plan_by_rules, plan_interface
from crosswalk.plans.regions import plan_regions, queue_regions
from crosswalk.plans.request_table import plan_requests
from crosswalk.plans.requests import MATCH_BY_NPI
from crosswalk.plans.rules import RuleError, read_rules
from crosswalk.session import build_session
from crosswalk.settings import Settings
from crosswalk.sources.history import store_history, table_changes
from crosswalk.sources.jdbc import Database
from crosswalk.sources.schemas import KEYED_TABLES
from crosswalk.sources.snapshot import SchemaError
from crosswalk.sources.store import SourceChangedError
from crosswalk.streaming.feeds import Feed

log = logging.getLogger(__name__)

# Jobs that require arguments other than a source.
OTHER_JOBS = (
    plan_interface,
    plan_requests,
    plan_by_rules,
    import_edits,
    store_history,
    table_changes,
    undo_apply,
    plan_regions,
    queue_regions,
    apply_regions,
    plan_database,
    apply_database,
    reconcile_database,
)
COMMANDS = {**JOBS, **{job.__name__: job for job in OTHER_JOBS}}

# Errors that a job raises when it aborts without having written anything.
HANDLED_ERRORS = (
    LoadError,
    RuleError,
    EditError,
    UndoError,
    SchemaError,
    SourceChangedError,
    ConcurrentChangeError,
)


def _family(name: str) -> Family:
    for family in FAMILIES:
        if family.name == name:
            return family
    raise argparse.ArgumentTypeError(f"{name!r} is neither 'pm' nor 'lab'")


def _json_file(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _regions(text: str) -> dict[int, str]:
    return {
        int(region_id): location
        for region_id, location in (part.split("=", 1) for part in text.split(","))
    }


def _database(path: str) -> Database:
    return Database(**_json_file(path))


# Job parameters listed here are exposed as CLI options of the same name.
OPTIONS: dict[str, dict[str, Any]] = {
    "source": {
        "required": True,
        "help": "a folder of <table>.parquet, or a store that a job has written",
    },
    "output": {
        "required": True,
        "help": "the store to commit to; may be the source if that is a store",
    },
    "family": {"type": _family, "required": True, "help": "pm or lab"},
    "interface_id": {"type": int, "required": True},
    "match_method": {"type": int, "default": MATCH_BY_NPI},
    "start_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day on which appointments count",
    },
    "end_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last day on which appointments count",
    },
    "requests": {
        "required": True,
        "metavar": "TABLE",
        "help": "a Parquet table of loader requests",
    },
    "rules": {
        "required": True,
        "metavar": "TABLE",
        "help": "a Parquet table of the site's own exclusion rules",
    },
    "edits": {
        "required": True,
        "metavar": "FOLDER",
        "help": "a <table>.parquet of edited rows for some tables",
    },
    "table": {"required": True, "choices": KEYED_TABLES},
    "first_commit": {
        "type": int,
        "required": True,
        "help": "as store_history lists it",
    },
    "last_commit": {
        "type": int,
        "required": True,
        "help": "the same for a single commit",
    },
    "buckets": {
        "type": int,
        "help": "hash the providers and their accounts into this many files",
    },
    "queue": {
        "required": True,
        "help": "the store that holds the central queue of the regions",
    },
    "regions": {"type": _regions, "required": True, "metavar": "ID=LOCATION,..."},
    "database": {
        "type": _database,
        "required": True,
        "metavar": "FILE",
        "help": "JSON with the fields of Database",
    },
    "done_before": {
        "type": date.fromisoformat,
        "help": "archive what was applied before this UTC day",
    },
    "start": {"type": date.fromisoformat, "help": "the first day to forecast"},
    "weeks": {"type": int, "help": "how many weekly runs to look ahead"},
    "within_hours": {
        "type": int,
        "help": "how soon after the automation an edit counts as an override",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="crosswalk", description="Keep provider codes equal to their NPI."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    for name in filter(OPTIONS.__contains__, parameters):
        subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    if "settings" in parameters:
        subparser.add_argument(
            "--settings",
            type=_json_file,
            default={},
            metavar="FILE",
            help="the site's rules as JSON",
        )
        subparser.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            help="the run time in UTC; by default, now",
        )
        if "rules" not in parameters:
            subparser.add_argument("--rules", **OPTIONS["rules"] | {"required": False})
    if "feed" in parameters:
        subparser.add_argument(
            "--feed",
            metavar="FOLDER",
            help="where new files arrive, if not in the source",
        )
        subparser.add_argument(
            "--every",
            help="keep running and look for new files this often, such as '1 minute'",
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
    subparser.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the returned rows to a new Parquet folder",
    )


def _build_job_arguments(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in OPTIONS and value is not None
    }
    job_kwargs |= {
        name: spark.read.parquet(job_kwargs[name])
        for name in job_kwargs.keys() & {"requests", "rules"}
    }
    if "settings" in parameters:
        site_settings = dict(args.settings)
        if args.rules and "rules" not in parameters:
            site_settings["exclusion_rules"] = read_rules(job_kwargs.pop("rules"))
        job_kwargs["settings"] = Settings(
            run_at=args.run_at or datetime.now(UTC), **site_settings
        )
    if "feed" in parameters:
        clock = None if getattr(args, "run_at", None) else partial(datetime.now, UTC)
        job_kwargs["feed"] = Feed(args.feed, args.every, args.max_files, clock=clock)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Without ``--result``, print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crosswalk").setLevel(logging.INFO)
    job = COMMANDS[args.command]
    spark = build_session(f"crosswalk {args.command}")
    try:
        result_df = job(spark, **_build_job_arguments(spark, job, args))
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
    return 0
