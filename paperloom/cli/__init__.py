"""Run paperloom's jobs against an environment, or its predefined queries against a dataset."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from paperloom.cli import assistant, datasets, logs, papers, streams
from paperloom.cli.arguments import add_command
from paperloom.config import ENVIRONMENTS, Settings
from paperloom.environment import Environment
from paperloom.session import build_session

_SHOWN_ROWS, _SHOWN_CHARACTERS = 50, 80


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paperloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in [
        *papers.COMMANDS,
        *assistant.COMMANDS,
        *logs.COMMANDS,
        *streams.COMMANDS,
    ]:
        subparser = add_command(subparsers, handler)
        subparser.add_argument(
            "--config",
            default="paperloom.toml",
            help="settings file (default: %(default)s)",
        )
        subparser.add_argument("--env", default="dev", choices=ENVIRONMENTS)
    for handler in datasets.COMMANDS:
        add_command(subparsers, handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the DataFrame it returns, if any."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paperloom").setLevel(logging.INFO)
    handler = options.pop("run")
    output_path = options.pop("output", None)
    settings = (
        Settings.load(options.pop("config"), options.pop("env"))
        if "config" in options
        else None
    )
    spark = build_session()
    result_df = handler(Environment(spark, settings) if settings else spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(_SHOWN_ROWS, _SHOWN_CHARACTERS)
