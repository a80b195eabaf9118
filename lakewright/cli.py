"""Run a lakewright job against a warehouse, or a query against a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from lakewright import commands
from lakewright.catalog import (
    get_all_queries,
    get_public_functions,
    get_queries_by_domain,
)
from lakewright.session import build_session
from lakewright.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        _print_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"lakewright {command}")
    output_path = options.pop("output")
    if command == "query":
        _deliver(
            get_all_queries()[options["name"]](spark, options["data"]), output_path
        )
        return
    handler = options.pop("run")
    warehouse = Warehouse(spark, options.pop("warehouse"))
    with warehouse.working():
        _deliver(handler(warehouse, **options), output_path)


def _deliver(result_df: DataFrame | None, output_path: str | None) -> None:
    if result_df is not None and output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_queries() -> None:
    for domain, queries in get_queries_by_domain().items():
        print(domain)
        for name, query in queries.items():
            print(f"  {name:30} {_get_docstring_summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        help="write all rows of the result to this new Parquet folder, not the screen",
    )

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query from scratch.", parents=[common_parser]
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help=commands.OPTION_HELP["data"]
    )

    for name, handler in get_public_functions(commands, "warehouse").items():
        help_kwargs = {
            "help": _get_docstring_summary(handler),
            "description": inspect.getdoc(handler),
        }
        command_parser = subparsers.add_parser(
            name.replace("_", "-"), parents=[common_parser], **help_kwargs
        )
        command_parser.set_defaults(run=handler)
        for parameter in inspect.signature(handler).parameters.values():
            _add_option(command_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = commands.OPTION_HELP[parameter.name]
    option_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    parser.add_argument(
        flag,
        type={date: date.fromisoformat, Warehouse: str}.get(option_type, option_type),
        choices=commands.OPTION_CHOICES.get(parameter.name),
        required=parameter.default is parameter.empty,
        default=parameter.default,
        help=help_text,
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
