"""Command-line interface. Each job or report is a subcommand whose parameters become options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from drawledger.commands import JOBS, REPORTS
from drawledger.session import build_session
from drawledger.sinks.tables import Written, replace_table
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.database import Database
from drawledger.sources.tables import Layout
from drawledger.streaming.runner import Pace

COMMANDS = (*JOBS, *REPORTS)


def database_from_file(path: str) -> Database:
    """Load ``{"url": ..., "user": ..., ...}`` from a file, keeping credentials out of CLI args."""
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    return Database(options.pop("url"), options)


def pace(text: str) -> Pace:
    """Parse trigger settings like ``files_per_batch=100,poll_seconds=60``, or a subset of them."""
    settings = (setting.split("=") for setting in text.split(","))
    return Pace(**{name: int(value) for name, value in settings})


def layout_from_file(path: str) -> Layout:
    """Load a schema mapping from a JSON file.

    Format: ``{"columns": {source name: canonical name}, "constants": {canonical name: value}}``.
    """
    return Layout(**json.loads(Path(path).read_text(encoding="utf-8")))


def layouts_from_file(path: str) -> dict[str, Layout]:
    """Load schema mappings from a JSON file, keyed by table name."""
    mappings = json.loads(Path(path).read_text(encoding="utf-8"))
    return {table: Layout(**mapping) for table, mapping in mappings.items()}


OPTION_TYPES = {
    int: {"type": int},
    Decimal: {"type": Decimal},
    Database: {"type": database_from_file, "metavar": "JSON_FILE"},
    Database | None: {"type": database_from_file, "metavar": "JSON_FILE"},
    Layout | None: {"type": layout_from_file, "metavar": "JSON_FILE"},
    Mapping[str, Layout]: {"type": layouts_from_file, "metavar": "JSON_FILE"},
    Pace: {"type": pace, "metavar": "files_per_batch=N,poll_seconds=N"},
}


def _add_command(subparsers: Any, function: Callable[..., Any]) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(function=function, save_to=None)
    hints = get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        param_type = hints[name]
        has_default = parameter.default is not parameter.empty
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        parser.add_argument(
            flag,
            **OPTION_TYPES.get(param_type, {}),
            required=not has_default and type(None) not in get_args(param_type),
            default=parameter.default if has_default else None,
            help=(
                "default: %(default)s"
                if has_default and parameter.default is not None
                else None
            ),
        )
    if hints["return"] is DataFrame:
        parser.add_argument("--save-to", help="store all rows in this table")


def build_parser(
    functions: Sequence[Callable[..., Any]] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(
        prog="drawledger",
        description="Tables are paths (with a slash) or catalog names. Lists are comma-separated.",
    )
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions:
        _add_command(subparsers, function)
    return parser


def print_result(result: Any, max_rows: int) -> None:
    """Print a command's result, or await termination if it is a streaming query."""
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif isinstance(result, Written):
        print(f"{result.rows} rows written to {result.location}")
    elif isinstance(result, VersionedTable):
        print(f"the table is at version {result.version}")
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        for name, value in result._asdict().items():
            print(f"{name}:")
            print_result(value, max_rows)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    functions: Sequence[Callable[..., Any]] = COMMANDS,
) -> None:
    """Run a command, creating a Spark session if none is provided."""
    options = vars(build_parser(functions).parse_args(argv))
    function, master, hive, settings, max_rows, save_to = (
        options.pop(name)
        for name in ("function", "master", "hive", "conf", "show", "save_to")
    )
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("drawledger").setLevel(logging.INFO)
        spark_conf = dict(setting.split("=", 1) for setting in settings)
        spark = build_session(
            f"drawledger {function.__name__}", master, hive, spark_conf
        )
    result = function(spark, **options)
    print_result(replace_table(result, save_to) if save_to else result, max_rows)
