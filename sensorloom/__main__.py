"""Command-line interface to list jobs and services, or run one and show, explain or write its result."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql.streaming import StreamingQuery

from sensorloom.model import BadRequest
from sensorloom.plans.catalog import get_all_jobs
from sensorloom.services import SERVICES
from sensorloom.session import build_session


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def build_parser(commands: Iterable[Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function.

    Each function takes the Spark session first. Its other required parameters become positional
    arguments, and parameters with defaults become options.
    """
    parser = argparse.ArgumentParser(
        prog="sensorloom", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in commands:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                nargs="*" if isinstance(parameter.default, tuple) else None,
                help="default: %(default)s",
            )
        subparser.add_argument("--cores", type=int, help="run locally on so many cores")
        subparser.add_argument(
            "--output", help="store the whole result in this new folder"
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "json", "csv"],
            help="of the output",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=30,
            help="rows to print if there is no output folder",
        )
        subparser.add_argument(
            "--explain",
            action="store_true",
            help="print the result's plan instead of its rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Iterable[Callable] | None = None
) -> None:
    """Parse the arguments and run the selected command. Streaming consumers run until the process is interrupted."""
    parser = build_parser(commands or [*SERVICES, *get_all_jobs().values()])
    args = parser.parse_args(argv)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(args.job)
    }
    try:
        result = args.job(build_session(args.cores), **job_kwargs)
    except BadRequest as error:
        parser.exit(2, f"{error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.output:
        result.write.save(args.output, args.format, header=True)
    elif args.explain:
        result.explain("formatted")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
