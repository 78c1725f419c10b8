"""Helpers for declaring commands: functions that take an Environment or SparkSession plus their CLI arguments."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from typing import Any


def argument(name: str, **kwargs: Any) -> Callable[[Callable], Callable]:
    """Return a decorator that declares a command argument. Options are passed to ``ArgumentParser.add_argument``."""

    def decorator(handler: Callable) -> Callable:
        handler.arguments = {name: kwargs, **getattr(handler, "arguments", {})}
        return handler

    return decorator


# For commands that return a DataFrame.
output_option = argument(
    "--output",
    help="new folder to write all rows to, as Parquet, instead of showing the first",
)


def add_command(
    subparsers: argparse.Action, handler: Callable
) -> argparse.ArgumentParser:
    """Register a subcommand using the handler's name, docstring and declared arguments."""
    summary = handler.__doc__.partition("\n")[0]
    subparser = subparsers.add_parser(
        handler.__name__.replace("_", "-"), help=summary, description=handler.__doc__
    )
    subparser.set_defaults(run=handler)
    for name, kwargs in getattr(handler, "arguments", {}).items():
        subparser.add_argument(name, **kwargs)
    return subparser
