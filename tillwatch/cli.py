"""Command-line interface that exposes each predefined query as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis import queries as analysis
from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, TRIAL_KITCHENS
from tillwatch.loading import queries as loading
from tillwatch.loading.feed import ingest
from tillwatch.loading.snapshot import extract_snapshot
from tillwatch.models import queries as models
from tillwatch.plans import queries as plans
from tillwatch.plans.daily import report_from_database
from tillwatch.plans.estates import publish_estate_reports
from tillwatch.reports import queries as reports
from tillwatch.reports.catalog import Settings
from tillwatch.session import session_builder
from tillwatch.sources.database import Database
from tillwatch.sources.folder import read_tables
from tillwatch.sources.schemas import DATABASE_TABLES, enforce_schema
from tillwatch.sources.text_dumps import read_dumps
from tillwatch.streaming import queries as streaming

QUERY_MODULES = (plans, reports, loading, analysis, streaming, models)

Query = Callable[..., DataFrame]

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}
_LIST_TYPES = (Sequence[str], Sequence[str] | None)


def discover_queries(module: ModuleType) -> list[Query]:
    """Return the public functions defined in a ``queries`` module."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]


def database_snapshot(
    spark: SparkSession, settings: str, output_dir: str, watch_list: str | None = None
) -> DataFrame:
    """Snapshot the source tables from the database configured in a JSON settings file."""
    watch_list_df = spark.read.parquet(watch_list) if watch_list else None
    return extract_snapshot(
        spark, _load_database_config(settings), output_dir, watch_list_df
    )


def database_report(
    spark: SparkSession,
    settings: str,
    watch_list: str,
    output_dir: str,
    run_date: date,
    threshold: float = ALERT_THRESHOLD_PCT,
    excluded: Sequence[str] = TRIAL_KITCHENS,
) -> DataFrame:
    """Publish the daily report from the database, reading only the data needed for the run date."""
    watch_list_df = enforce_schema(spark.read.parquet(watch_list), "watch_list")
    return report_from_database(
        _load_database_config(settings),
        watch_list_df,
        run_date,
        Settings(threshold, excluded),
        output_dir,
    )


def estate_reports(
    spark: SparkSession, data_dir: str, estates: str, output_dir: str, run_date: date
) -> DataFrame:
    """Publish a daily report for each estate in a Parquet settings table and return the report sizes."""
    tables = read_tables(spark, data_dir, DATABASE_TABLES)
    return publish_estate_reports(
        tables, spark.read.parquet(estates), run_date, output_dir
    )


def forecast_dumps_ingest(
    spark: SparkSession, dump_dir: str, output_dir: str
) -> DataFrame:
    """Ingest new lines from a directory of text dumps as typed rows, quarantining invalid lines."""
    return ingest(read_dumps(spark, dump_dir), output_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all monitoring commands."""
    table_queries = [
        query for module in QUERY_MODULES for query in discover_queries(module)
    ]
    queries = [
        *table_queries,
        estate_reports,
        forecast_dumps_ingest,
        database_snapshot,
        database_report,
    ]
    return build_query_parser(
        queries, "tillwatch", "Monitor sales forecasts against till sales."
    )


def build_query_parser(
    queries: Sequence[Query], program: str, description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    epilog = "An argument @FILE stands for the lines of that file, which suits long lists of names."
    parser = argparse.ArgumentParser(
        program, description=description, epilog=epilog, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in queries:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print unless saved",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the selected command and save or print its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    query, output_path, num_rows = (
        options.pop(name) for name in ("query", "save", "show")
    )
    logging.basicConfig()
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    result_df = query(
        session_builder(f"tillwatch {query.__name__}").getOrCreate(), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _load_database_config(settings_file: str) -> Database:
    return Database(**json.loads(Path(settings_file).read_text(encoding="utf-8")))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a query parameter.

    Scheduled jobs must not fall back to a hard-coded date, so ``run_date`` defaults to today
    and all other dates are required.
    """
    flag = f"--{parameter.name.replace('_', '-')}"
    converter = _PARSERS.get(parameter.annotation, str)
    if parameter.annotation in _LIST_TYPES:
        subparser.add_argument(
            flag, nargs="*", metavar="NAME", default=parameter.default
        )
    elif parameter.name == "run_date":
        subparser.add_argument(
            flag, type=converter, default=date.today(), help="default: today"
        )
    elif parameter.default is parameter.empty or isinstance(parameter.default, date):
        subparser.add_argument(flag, type=converter, required=True)
    else:
        subparser.add_argument(flag, type=converter, default=parameter.default)
