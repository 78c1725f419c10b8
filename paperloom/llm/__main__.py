"""Write one of the ready-made corpus reports as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from paperloom.llm.plans import REPORTS
from paperloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paperloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "dataset", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="folder that does not exist yet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
