"""Command-line interface: ``run`` builds the coverage reports from CSV files, ``job`` runs any other job."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Iterable, Sequence
from dataclasses import astuple, fields, replace

from pyspark.errors import AnalysisException

from tierscope.catalog import Job, discover_jobs, get_job_options
from tierscope.config import Folders, Outputs, RunConfig
from tierscope.domain import (
    ALL_STATES,
    LEVELS,
    STANDARDS,
    Standard,
    Standards,
    level_named,
)
from tierscope.plans.imports import import_tables
from tierscope.plans.run import run_coverage
from tierscope.session import build_session
from tierscope.sources.delivered_files import ingest_deliveries
from tierscope.storage.columnar import PARQUET, Staging


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a CLI command, logging progress to stderr and printing results to stdout."""
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tierscope").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tierscope", description="Customer coverage by product quality and geography."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_run_arguments(
        subparsers.add_parser(
            "run", help="make the coverage reports from CSV files or staged tables"
        )
    )

    add_job_subcommands(
        subparsers.add_parser("job", help="start a job on the tables of a data folder"),
        discover_jobs().values(),
    )

    import_parser = subparsers.add_parser(
        "import", help="turn the CSV files of a run into the tables of a data folder"
    )
    _add_input_arguments(import_parser)
    import_parser.add_argument(
        "data_dir", help="where to write the tables; they must not exist yet"
    )
    import_parser.add_argument(
        "--previous-version", help="an earlier product version to import as well"
    )
    import_parser.set_defaults(command=_import)

    receive_parser = subparsers.add_parser(
        "receive", help="add newly delivered files to a data folder's table of lines"
    )
    receive_parser.add_argument(
        "deliveries", help="the folder that holds one folder per delivery"
    )
    receive_parser.add_argument("data_dir", help="the data folder that keeps the lines")
    receive_parser.set_defaults(command=_receive)
    return parser


def add_job_subcommands(parser: argparse.ArgumentParser, jobs: Iterable[Job]) -> None:
    """Add one subcommand per job, with an option for each of the job's parameters."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )


def build_run_config(args: argparse.Namespace) -> RunConfig:
    """Build a ``RunConfig`` from the parsed ``run`` arguments."""
    return replace(
        _build_input_config(args),
        state=args.state,
        levels=tuple(map(level_named, dict.fromkeys(args.levels))),
        standards=Standards(Standard(*args.bronze), Standard(*args.gold)),
        bronze_as_reach=args.bronze_as_reach,
        staging=Staging(args.staging, args.refresh, args.table_format, args.clustered),
        outputs=Outputs(
            args.csv,
            args.by_state,
            args.columnar,
            args.single_file,
            args.replace_columnar,
        ),
    )


def _build_input_config(args: argparse.Namespace) -> RunConfig:
    overrides = {
        field.name: path
        for field in fields(Folders)
        if (path := vars(args).get(f"{field.name}_dir"))
    }
    return RunConfig(
        replace(Folders.under(args.root), **overrides),
        args.product_version,
        args.customer_version,
    )


def _add_input_arguments(parser: argparse.ArgumentParser, *extra_folders: str) -> None:
    parser.add_argument(
        "root", help="the folder that holds customer/, product/ and base/"
    )
    for folder in ("customers", "products", "base", *extra_folders):
        parser.add_argument(
            f"--{folder}-dir",
            metavar="FOLDER",
            help="instead of the one under the root",
        )
    parser.add_argument(
        "--product-version",
        default=RunConfig.product_version,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--customer-version",
        default=RunConfig.customer_version,
        help="default: %(default)s",
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    on_by_default = {"action": argparse.BooleanOptionalAction, "default": True}
    parser.set_defaults(command=_run)
    _add_input_arguments(parser, "staging", "output")

    scope = parser.add_argument_group("what is counted")
    scope.add_argument(
        "--state", default=ALL_STATES, help="a state code; default: %(default)s"
    )
    level_names = [level.name for level in LEVELS]
    scope.add_argument(
        "--levels",
        nargs="+",
        choices=level_names,
        default=level_names,
        metavar="LEVEL",
        help="of %(choices)s",
    )
    for name, standard in (("bronze", STANDARDS.bronze), ("gold", STANDARDS.gold)):
        threshold_kwargs = {
            "nargs": 2,
            "type": int,
            "default": astuple(standard),
            "metavar": ("MAX", "MIN"),
        }
        scope.add_argument(
            f"--{name}",
            **threshold_kwargs,
            help="least maximum and minimum power; default: %(default)s",
        )
    scope.add_argument(
        "--bronze-as-reach",
        action="store_true",
        help="count as Bronze who reaches that standard",
    )

    staging = parser.add_argument_group("staged tables")
    staging.add_argument(
        "--staging",
        **on_by_default,
        help="keep parsed CSV files as tables for later runs",
    )
    staging.add_argument(
        "--refresh",
        action="store_true",
        help="parse the CSV files even if they are staged",
    )
    staging.add_argument("--table-format", default=PARQUET, help="default: %(default)s")
    staging.add_argument(
        "--clustered",
        **on_by_default,
        help="stage in block order, for faster one-state runs",
    )

    outputs = parser.add_argument_group("what is published")
    outputs.add_argument("--csv", **on_by_default, help="one CSV report per level")
    outputs.add_argument(
        "--single-file", **on_by_default, help="write each CSV report as one file"
    )
    outputs.add_argument(
        "--by-state", action="store_true", help="CSV with one folder per state name"
    )
    outputs.add_argument(
        "--columnar", action="store_true", help="a typed table per level"
    )
    outputs.add_argument(
        "--replace-columnar", action="store_true", help="overwrite earlier typed tables"
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_start_job, job=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--save",
        metavar="TABLE",
        help="write the result as a new Parquet table instead of showing it",
    )
    for name, default in get_job_options(job).items():
        flag = "--" + name.replace("_", "-")
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            arg_type = {int: int, float: float, dt.date: dt.date.fromisoformat}.get(
                type(default), str
            )
            parser.add_argument(
                flag,
                type=arg_type,
                default=default,
                help=default and "default: %(default)s",
            )


def _run(args: argparse.Namespace) -> None:
    config = build_run_config(args)
    for report in run_coverage(build_session("tierscope run"), config).reports:
        print(f"{report.level.name}\t{report.location}")


def _start_job(args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in get_job_options(args.job)}
    result = args.job(
        build_session(f"tierscope {args.job.__name__}"), args.data_dir, **options
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _import(args: argparse.Namespace) -> None:
    import_tables(
        build_session("tierscope import"),
        _build_input_config(args),
        args.data_dir,
        args.previous_version,
    )


def _receive(args: argparse.Namespace) -> None:
    ingest_deliveries(
        build_session("tierscope receive"), args.deliveries, args.data_dir
    )
