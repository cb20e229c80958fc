"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from headline_signals.jobs import JOBS

DESCRIPTION = "Relate news headlines to price moves."
PREVIEW_ROWS = 20


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` options for a parameter with a scalar, optional or sequence type."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    options = {
        "type": arg_type,
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }
    if parameter.default is inspect.Parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, about: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as the help text for its subcommand."""
    parser = argparse.ArgumentParser(prog="headline-signals", description=about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        subparser.add_argument(
            "--result",
            help="a new folder for the job's result as Parquet; else its head is printed",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    about: str = DESCRIPTION,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(jobs, about).parse_args(argv))
    name = arguments.pop("job")
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headline_signals").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"headline-signals {name}").getOrCreate()
    result_df = jobs[name](spark, **arguments)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(PREVIEW_ROWS)
