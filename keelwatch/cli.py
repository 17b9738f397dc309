"""Run a query or job: `python -m keelwatch NAME --source FOLDER [options]`.

Command options are generated from each query's keyword parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from keelwatch.catalog import Query, get_query_catalog
from keelwatch.session import build_session
from keelwatch.sources.database import Database
from keelwatch.sources.store import Store
from keelwatch.sources.tables import (
    Source,
    from_catalog,
    with_database,
    with_store_overlay,
)
from keelwatch.streaming.runner import Intake


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("keelwatch").setLevel(logging.INFO)
    queries = get_query_catalog()
    args = build_parser(queries).parse_args(argv)
    spark = build_session(args.master)
    query = queries[args.command]
    result_df = query(spark, _build_source(spark, args), **_build_kwargs(query, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder with one <table>.parquet per input table",
    )
    source_group.add_argument(
        "--catalog-schema",
        metavar="SCHEMA",
        help="catalog schema that holds the input tables",
    )
    common.add_argument(
        "--database",
        metavar="JSON",
        type=database,
        help="read the application's tables live from this database",
    )
    common.add_argument(
        "--overlay",
        metavar="STORE",
        help="store whose tables take the place of the input tables",
    )
    common.add_argument(
        "--output", metavar="FOLDER", help="new folder for the whole result, as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")

    parser = argparse.ArgumentParser(
        prog="keelwatch", description="Maintenance analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="NAME", required=True)
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in _get_optional_parameters(query):
            for parameter in (
                _get_optional_parameters(Intake)
                if option.annotation is Intake
                else [option]
            ):
                _add_option(subparser, parameter)
    return parser


def instant(text: str) -> datetime:
    """Parse `now` or an ISO 8601 timestamp, assuming UTC if no time zone is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def period(text: str) -> tuple[datetime | None, datetime | None]:
    """Parse a `START..END` time range. Either bound may be omitted."""
    start, end = (instant(bound) if bound else None for bound in text.split(".."))
    return start, end


def yes_or_no(text: str) -> bool:
    return bool(["no", "yes"].index(text))


def database(path: str) -> Database:
    try:
        return Database.from_file(path)
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    source = args.source or from_catalog(spark, args.catalog_schema)
    if args.database:
        source = with_database(spark, source, args.database)
    return (
        with_store_overlay(source, Store(spark, args.overlay))
        if args.overlay
        else source
    )


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        option.name: (
            Intake(**_build_kwargs(Intake, args))
            if option.annotation is Intake
            else getattr(args, option.name)
        )
        for option in _get_optional_parameters(function)
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, nargs = parameter.annotation, None
    if typing.get_origin(value_type) is Sequence:
        (value_type,), nargs = typing.get_args(value_type), "*"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_get_type_converter(value_type),
        nargs=nargs,
        default=parameter.default,
        help="default: %(default)s",
    )


def _get_type_converter(value_type: type) -> Callable[[str], object]:
    """Return the argparse converter for a type. For optional types, an empty string converts to None."""
    if typing.get_origin(value_type) is UnionType:
        (inner_type,) = set(typing.get_args(value_type)) - {NoneType}

        def optional(text: str) -> object:
            return _get_type_converter(inner_type)(text) if text else None

        return optional
    converters = {datetime: instant, tuple: period, Database: database, bool: yes_or_no}
    return converters.get(typing.get_origin(value_type) or value_type, value_type)
