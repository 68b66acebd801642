"""Decorators that register reports, jobs and streams as CLI commands."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from typing import Literal, ParamSpec, TypeVar

from pyspark.sql import DataFrame

from tillscope.functions.money import cast_decimals_to_double

P = ParamSpec("P")
R = TypeVar("R")
Kind = Literal["report", "job", "stream"]


@dataclass(frozen=True)
class Command:
    kind: Kind
    function: Callable


COMMANDS: dict[str, Command] = {}


def report(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Register a function that returns one DataFrame, casting its decimal columns to double."""
    return _register("report", _with_double_output(function))


def job(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Register a function that writes tables or a model and returns its main DataFrame.

    Decimal columns in the result are cast to double. When called from Python without an output
    folder, the job writes to a scratch folder.
    """
    return _register("job", _with_double_output(function))


def stream(function: Callable[P, R]) -> Callable[P, R]:
    """Register a function that starts streaming queries."""
    return _register("stream", function)


def _with_double_output(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        return cast_decimals_to_double(function(*args, **kwargs))

    return wrapper


def _register(kind: Kind, function: Callable[P, R]) -> Callable[P, R]:
    COMMANDS[function.__name__] = Command(kind, function)
    return function
