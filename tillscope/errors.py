"""Exceptions that abort a job before it publishes any output."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError


class TillscopeError(Exception):
    """Base class for user-facing errors that can be fixed without a stack trace."""


class InputError(TillscopeError):
    """An input is missing or does not have the expected columns."""


class ModelError(TillscopeError):
    """A saved model is missing, unreadable or of the wrong kind."""


class StateError(TillscopeError):
    """A stream's checkpoint does not match its persisted output."""


class SetupError(TillscopeError):
    """The Spark session is missing a required configuration setting."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise an InputError listing any required columns that are missing from `source`."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(
            f"{source} lacks the column(s) {', '.join(missing)}; found: {', '.join(available)}"
        )


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise a Spark file read failure as an InputError with the file path and cause."""
    try:
        yield
    except Py4JJavaError as error:
        messages, cause = [], error.java_exception
        while cause is not None:
            messages.append(str(cause.getMessage()))
            cause = cause.getCause()
        if "FAILED_READ_FILE" not in messages[0]:
            raise
        raise InputError("\n".join(messages)) from error
