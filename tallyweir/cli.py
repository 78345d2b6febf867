"""Command-line interface. Each warehouse command and plan is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tallyweir import commands
from tallyweir.plans.catalog import get_all_plans, get_public_functions
from tallyweir.session import build_session

# Argument parsers by parameter type. Durations are given in seconds.
CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result as JSON Lines, or write it as Parquet with `--save`."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("function")
    save_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    try:
        result = command(build_session(), **options)
    except ValueError as error:
        parser.exit(2, f"tallyweir: {error}\n")
    if result is not None:
        _output_result(result, save_path)


def _output_result(result: DataFrame, save_path: str | None) -> None:
    if save_path:
        result.write.parquet(save_path)
        return
    for (line,) in result.select(to_json(struct("*"), JSON_OPTIONS)).toLocalIterator():
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyweir", description="Telemetry event ingestion and analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in (get_public_functions(commands) | get_all_plans()).items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subcommands.add_parser(name, help=summary, description=description), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(function=command)
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of printing it",
    )
    for parameter in list(
        inspect.signature(command, eval_str=True).parameters.values()
    )[1:]:
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        converter = CONVERTERS.get(arg_type)
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif converter:
            default_text = (
                f"{parameter.default.total_seconds():g} seconds"
                if arg_type is timedelta
                else parameter.default
            )
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help=f"default: {default_text}",
            )
