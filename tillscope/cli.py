"""Command-line interface with one subcommand per report, job and stream.

Each command's options come from its function signature, and its help text from the docstring.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tillscope import plans, streaming
from tillscope.commands import COMMANDS, Command
from tillscope.errors import TillscopeError
from tillscope.session import build_session
from tillscope.sources.outputs import publish
from tillscope.streaming.runner import StreamSettings

PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_commands() -> dict[str, Command]:
    """Import the modules that define commands and return the command registry."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return COMMANDS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Customer and sales analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in sorted(
        discover_commands().items(), key=lambda item: (item[1].kind, item[0])
    ):
        docstring = inspect.getdoc(command.function)
        summary = f"[{command.kind}] {docstring.splitlines()[0]}".replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), command
        )
    return parser


def run(spark: SparkSession, name: str, options: dict[str, Any]) -> None:
    """Run a command. Reports are written to `output_dir` if it is set, and printed otherwise."""
    command = discover_commands()[name]
    if command.kind == "stream":
        stream_options = {
            field.name: options.pop(field.name) for field in fields(StreamSettings)
        }
        command.function(
            spark, settings=StreamSettings(**stream_options), **options
        ).wait()
    elif command.kind == "job":
        command.function(spark, **options)
    elif output_dir := options.pop("output_dir"):
        with publish(spark, output_dir) as outputs:
            outputs.write(name, command.function(spark, **options))
    else:
        command.function(spark, **options).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit status 1 for invalid inputs, models or options."""
    options = vars(build_parser().parse_args(argv))
    name, master, conf = (options.pop(key) for key in ("command", "master", "conf"))
    spark_conf = {
        key: value for key, _, value in (entry.partition("=") for entry in conf)
    }
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    try:
        run(build_session(f"tillscope {name}", master, spark_conf), name, options)
    except (TillscopeError, ValueError) as error:
        print(f"tillscope {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    for parameter in list(inspect.signature(command.function).parameters.values())[1:]:
        if parameter.annotation is StreamSettings:
            for field in fields(StreamSettings):
                _add_option(parser, field.name, field.type, field.default)
        elif parameter.name == "output_dir":
            parser.add_argument("--output-dir", required=True)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    if command.kind == "report":
        parser.add_argument(
            "--output-dir", help="write the result here instead of showing it"
        )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    elif get_origin(annotation) is Sequence:
        kwargs = {"nargs": "*", "type": get_args(annotation)[0]}
    else:
        kwargs = {"type": PARSERS.get(annotation, annotation)}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=default, help="default: %(default)s" if default else None)
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)
