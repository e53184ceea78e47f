"""Command-line interface to list and run jobs, query a warehouse, and promote models."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from stationflow.errors import StationflowError
from stationflow.functions.instants import Period, utc
from stationflow.models.store import ModelStore
from stationflow.plans.catalog import all_jobs, jobs_by_subject
from stationflow.session import build_session
from stationflow.settings import ALIASES, MODES, Settings
from stationflow.sources.warehouse import Warehouse


def period(text: str) -> Period:
    """Parse a ``START/END`` string into a ``Period``."""
    start, end = text.split("/")
    return Period(utc(start), utc(end))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options fall back to the ``Settings`` defaults."""
    parser = argparse.ArgumentParser(
        prog="stationflow", description="Station-availability analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    common = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    common.add_argument(
        "--warehouse", help="folder for tables, models and stream progress"
    )
    common.add_argument("--mode", choices=MODES, help="the warehouse's subfolder")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=action.__doc__,
            parents=[common],
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(action=action)
        return command

    add_command("list", _list_jobs)
    add_command("sql", _query).add_argument("statement")
    add_command("promote", _promote).add_argument("models", nargs="+", metavar="MODEL")
    _add_run_options(add_command("run", _run_jobs))
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("jobs", nargs="+", choices=all_jobs(), metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        default=None,
        help="write each result to a new Parquet folder OUTPUT/JOB",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of each result to print when there is no --output",
    )
    parser.add_argument(
        "--export-folder", help="folder through which workspaces share history"
    )
    parser.add_argument(
        "--archive-folder",
        help="read raw JSON files from here instead of the archive_files table",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="compute without touching the warehouse"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on findings that are otherwise only reported",
    )
    parser.add_argument(
        "--reuse", action="store_true", help="read what earlier jobs have published"
    )
    parser.add_argument(
        "--overwrite",
        action="store_true",
        help="allow the weather cell lookup to be replaced",
    )
    parser.add_argument(
        "--promote",
        action="store_true",
        help="let the review promote a better challenger",
    )
    parser.add_argument(
        "--own-predictions",
        action="store_true",
        help="monitor the warehouse's own predictions",
    )
    parser.add_argument(
        "--model-alias", choices=ALIASES, help="which onset models to score with"
    )
    parser.add_argument(
        "--build-run",
        type=int,
        help="number with which an incremental grid build marks its rows",
    )
    parser.add_argument("--build-id", help="name of the immutable build to publish")
    parser.add_argument(
        "--base-build-id", help="build of the forecast archive to extend"
    )
    parser.add_argument(
        "--min-payload-stations",
        type=int,
        help="reject status files with fewer stations",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="split a stream's backlog into batches"
    )

    times = parser.add_argument_group(
        "times", "ISO 8601; UTC unless an offset is given"
    )
    times.add_argument(
        "--now", type=utc, help="the moment at which the job is taken to run"
    )
    times.add_argument(
        "--study",
        type=period,
        metavar="START/END",
        help="hours of the subway and context tables",
    )
    times.add_argument(
        "--validation-cutoff",
        type=utc,
        help="start of the onset models' held-out period",
    )
    times.add_argument(
        "--forecast-archive-start",
        type=utc,
        help="first model run that should be archived",
    )
    times.add_argument("--grid-start", type=utc, help="first grid time to build")
    times.add_argument("--grid-end", type=utc, help="last grid time to build")
    times.add_argument(
        "--score-at", type=utc, help="score the onset models as of this past moment"
    )
    times.add_argument(
        "--monitor-since", type=utc, help="evaluate only the predictions from then on"
    )
    times.add_argument(
        "--risk-as-of",
        type=lambda text: None if text == "newest" else utc(text),
        help="or 'newest'",
    )


def settings_from_args(arguments: argparse.Namespace) -> Settings:
    """Build ``Settings`` from parsed command-line arguments."""
    options = vars(arguments)
    return Settings(
        **{
            field.name: options[field.name]
            for field in fields(Settings)
            if field.name in options
        }
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """Show every job and what it does."""
    for subject, jobs in jobs_by_subject().items():
        print(subject)
        for name, job in jobs.items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    root = settings_from_args(arguments).warehouse_root
    if root is None:
        raise StationflowError("this command needs --warehouse")
    return Warehouse(build_session(), root)


def _query(arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and views of a warehouse."""
    warehouse = _warehouse(arguments)
    warehouse.register_views()
    warehouse.spark.sql(arguments.statement).show(truncate=False)


def _promote(arguments: argparse.Namespace) -> None:
    """Make the newest challenger of each named model its champion."""
    for name in arguments.models:
        ModelStore(_warehouse(arguments)).promote(name)


def _run_jobs(arguments: argparse.Namespace) -> None:
    """Run jobs in the order given, in one Spark session."""
    spark = build_session()
    settings = settings_from_args(arguments)
    jobs = all_jobs()
    for name in arguments.jobs:
        result_df = jobs[name](spark, arguments.data, settings)
        if arguments.output:
            result_df.write.parquet(f"{arguments.output}/{name}")
        else:
            result_df.show(arguments.show)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, or 1 on a ``StationflowError``."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationflow").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except StationflowError as error:
        print(f"stationflow: {error}", file=sys.stderr)
        return 1
    return 0
