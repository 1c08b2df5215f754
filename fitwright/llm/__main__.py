"""CLI entry point: `python -m fitwright.llm <report> --input <dir> --output <new dir>`."""

import argparse
from collections.abc import Sequence

from fitwright.llm.queries import REPORTS
from fitwright.session import get_spark


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report as a Parquet table."""
    parser = argparse.ArgumentParser(
        prog="fitwright.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--input", required=True, help="the folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
    args = parser.parse_args(argv)
    args.report(get_spark(args.report.__name__), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
