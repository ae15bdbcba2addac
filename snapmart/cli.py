"""Command-line interface for running jobs and inspecting a warehouse."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapmart import jobs, streaming
from snapmart.documents import DOCUMENT_BUILDERS, sort_for_display
from snapmart.errors import MissingInputError, SnapmartError
from snapmart.layers import clean, raw
from snapmart.session import build_session
from snapmart.sources import catalog
from snapmart.sources.warehouse import Release, Warehouse

# CLI options forwarded to the jobs that accept them.
_JOB_OPTIONS = ("warehouse", "as_of", "run_id", "strict", "every", "filters")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return batch and streaming jobs by name: public functions that take ``(spark, source)``."""
    modules = (
        importlib.import_module(module.name)
        for package in (jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``SnapmartError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snapmart").setLevel(logging.INFO)
    try:
        args.command(args)
    except SnapmartError as error:
        print(f"snapmart: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("jobs", _list_jobs)
    add_command("init", _initialise, "warehouse")
    run = add_command("run", _run_job, "job", "source")
    run.add_argument("--warehouse", help="the warehouse to publish to")
    run.add_argument("--run-id", help="a name under which a stopped run can be resumed")
    run.add_argument(
        "--strict", action="store_true", help="fail rather than set anything aside"
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    report = add_command("report", _print_document)
    report.add_argument("document", choices=DOCUMENT_BUILDERS)
    report.add_argument("source")
    for filterable_parser in (run, report):
        filterable_parser.add_argument(
            "--as-of", type=date.fromisoformat, help="the snapshot date"
        )
        filterable_parser.add_argument(
            "--filter",
            dest="filters",
            action=_AddFilter,
            metavar="LABEL=VALUE",
            help="narrow a dashboard report; several values of one label are alternatives",
        )
    sql = add_command("sql", _run_sql, "warehouse", "statement")
    for output_parser in (run, sql):
        output_parser.add_argument(
            "--show", type=int, default=40, help="how many rows to print"
        )
        output_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    add_command("status", _print_status, "warehouse")
    add_command("register", _register, "warehouse", "database")
    superseded = add_command("superseded", _list_superseded, "warehouse")
    superseded.add_argument(
        "--keep", type=int, default=3, help="how many releases to keep"
    )
    return parser


class _AddFilter(argparse.Action):
    """Collect repeated LABEL=VALUE options into a list of values per label."""

    def __call__(self, parser, namespace, text, option_string=None) -> None:
        label, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes {self.metavar}")
        namespace.filters = namespace.filters or {}
        namespace.filters.setdefault(label, []).append(value)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _initialise(args: argparse.Namespace) -> None:
    """Create the landing table if it does not exist, and reset the clean layer."""
    with Warehouse(_get_or_create_session(), args.warehouse).draft() as draft:
        raw.create_landing(draft)
        clean.reset_layer(draft)


def _run_job(args: argparse.Namespace) -> None:
    """Run a job on a warehouse, a directory of Parquet tables or a CSV export."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise SnapmartError(f"There is no job {args.job}. 'snapmart jobs' lists them.")
    _write_or_show(_invoke_job(job, args), args)


def _run_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL against the current tables of a warehouse."""
    release = _get_current_release(args)
    catalog.create_temp_views(release)
    _write_or_show(release.spark.sql(args.statement), args)


def _print_document(args: argparse.Namespace) -> None:
    """Print the data quality, exploration or dashboard report as Markdown."""
    print(_invoke_job(DOCUMENT_BUILDERS[args.document], args))


def _print_status(args: argparse.Namespace) -> None:
    """Print the tables and job reports of a warehouse's current release as JSON."""
    release = _get_current_release(args)
    tables = {table: release.folders(table) for table in release.tables}
    status = {"release": release.number, "tables": tables, "reports": release.reports}
    print(json.dumps(status, indent=2))


def _register(args: argparse.Namespace) -> None:
    """Register the current tables of a warehouse as views in a catalog database."""
    print("\n".join(catalog.register_views(_get_current_release(args), args.database)))


def _list_superseded(args: argparse.Namespace) -> None:
    """List the directories that the latest releases of a warehouse no longer reference."""
    print(
        "\n".join(
            Warehouse(_get_or_create_session(), args.warehouse).superseded_folders(
                args.keep
            )
        )
    )


def _invoke_job(job: Callable, args: argparse.Namespace) -> Any:
    options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name, None))
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SnapmartError(
            f"{job.__name__} takes no {' or '.join(sorted(unsupported))}."
        )
    return job(_get_or_create_session(), args.source, **options)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        sort_for_display(df).show(args.show, truncate=100)


def _get_current_release(args: argparse.Namespace) -> Release:
    release = Warehouse(_get_or_create_session(), args.warehouse).current()
    if not release.number:
        raise MissingInputError(f"Nothing has been published to {args.warehouse}.")
    return release


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
