"""CLI entry point: `python -m fitwright <job> --input <path> --output <directory> [options]`.

Each job's options come from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from fitwright.catalog import all_jobs
from fitwright.session import get_spark
from fitwright.sources.tables import MULTILINE_SETTING
from fitwright.sources.workspace import ResultFolder
from fitwright.streaming.feeds import RunningStream


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fitwright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="a table, its folder or an inbox"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for all results"
        )
        subparser.add_argument(
            "--conf", nargs="+", default=[], metavar="KEY=VALUE", help="for Spark"
        )
        subparser.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether quoted CSV fields hold line breaks; default: found out by a scan",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. A batch job's main result is written to the Parquet table `<output>/result`."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    if "output" in inspect.signature(job).parameters:
        options["output"] = output
    spark_conf = dict(entry.split("=", 1) for entry in options.pop("conf"))
    if (multiline := options.pop("multiline")) is not None:
        spark_conf[MULTILINE_SETTING] = str(multiline)
    spark = get_spark(job.__name__, settings=spark_conf)
    result = job(spark, source, **options)
    if isinstance(result, RunningStream):
        result.query.awaitTermination()
    else:
        ResultFolder.open(spark, output, job.__name__).write("result", result)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.annotation is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        elif parameter.annotation == Sequence[str]:
            kwargs["nargs"] = "+"
        elif parameter.annotation in (int, float):
            kwargs["type"] = parameter.annotation
        parser.add_argument("--" + name.replace("_", "-"), **kwargs)


if __name__ == "__main__":
    main()
