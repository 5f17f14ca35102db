"""Run any job from the command line, or SQL over the tables that jobs have named. Keyword arguments are options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from bidslate.plans import (
    assignments,
    backtests,
    configs,
    experiments,
    ingest,
    learning,
    log_ids,
    nightly,
    publishing,
    quality,
    reports,
    scores,
    sketches,
    statistics,
)
from bidslate.session import build_session
from bidslate.settings import Thresholds
from bidslate.sources.catalog import Database, register_all_tables
from bidslate.sources.warehouse import Warehouse
from bidslate.streaming import closing_streams, log_streams, table_streams

_JOB_MODULES = (
    ingest,
    quality,
    log_ids,
    statistics,
    scores,
    configs,
    publishing,
    assignments,
    backtests,
    nightly,
    reports,
    experiments,
    sketches,
    learning,
    log_streams,
    table_streams,
    closing_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.table and not options.warehouse:
        parser.error("--table needs a --warehouse to keep the table in")
    job = JOBS.get(options.job)
    job_kwargs = build_job_kwargs(job, options) if job else {}
    spark = build_session(options.master)
    if options.table:
        database = Database(Warehouse(spark, options.warehouse), options.table[0])
        name = options.table[1]
        database.require_unused(name)
    if job:
        result_df = job(spark, options.data_dir, **job_kwargs)
    else:
        register_all_tables(Warehouse(spark, options.warehouse))
        result_df = spark.sql(options.statement)
    if options.table:
        database.create(name, result_df)
    elif options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bidslate", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            allow_abbrev=False,
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the logs and lookups"
        )
        _add_common_options(subparser)
        type_hints = typing.get_type_hints(job)
        for parameter, default in (job.__kwdefaults__ or {}).items():
            _add_option(subparser, parameter, type_hints[parameter], default)
        if "run" not in type_hints:
            subparser.add_argument("--warehouse", help="folder that keeps the --table")
    description = "Run a Spark SQL statement over the named tables of a warehouse."
    subparser = subparsers.add_parser(
        "sql", help=description, description=description, allow_abbrev=False
    )
    subparser.add_argument(
        "warehouse", help="folder that jobs have published tables in"
    )
    subparser.add_argument(
        "statement", help="such as SHOW DATABASES, or a query of DATABASE.TABLE"
    )
    _add_common_options(subparser)
    return parser


def build_job_kwargs(
    job: Callable[..., DataFrame], options: argparse.Namespace
) -> dict[str, object]:
    """Build the job's keyword arguments, reconstructing settings dataclasses from their per-field options."""

    def resolve(name: str, default: object) -> object:
        if not dataclasses.is_dataclass(default):
            value = getattr(options, name)
            return tuple(value) if isinstance(value, list) else value
        return type(default)(
            **{
                field: resolve(field, field_default)
                for field, field_default in vars(default).items()
            }
        )

    return {
        name: resolve(name, default)
        for name, default in (job.__kwdefaults__ or {}).items()
    }


def thresholds(text: str) -> Thresholds:
    """Parse a COHORT/BIDDER threshold pair, such as 10000/200."""
    cohort, bidder = text.split("/")
    return Thresholds(int(cohort), int(bidder))


def table_name(text: str) -> tuple[str, str]:
    """Parse a qualified DATABASE.TABLE name, such as reports.late_rows."""
    database, table = text.lower().split(".")
    return database, table


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    destination = parser.add_mutually_exclusive_group()
    destination.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    destination.add_argument(
        "--table", type=table_name, help="new DATABASE.TABLE to store the result as"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if the result is not stored"
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: object, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field, field_hint in typing.get_type_hints(type(default)).items():
            _add_option(parser, field, field_hint, getattr(default, field))
    elif type_hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        is_list = typing.get_origin(type_hint) in (Sequence, tuple)
        element_type = (typing.get_args(type_hint) or [type_hint])[0]
        parser.add_argument(
            flag,
            type={date: date.fromisoformat, Thresholds: thresholds}.get(
                element_type, element_type
            ),
            nargs="*" if is_list else None,
            default=default,
            help=f"default: {' '.join(map(str, default)) if is_list else default}",
        )
