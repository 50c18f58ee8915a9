"""Command-line interface: ``python -m careloop <job> --source <folder> [--output <folder>] [options]``.

Each job's options are derived from the keyword arguments of its function.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime

from careloop.jobs import JOBS
from careloop.session import build_session
from careloop.sources.tracker import Source

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[datetime]: {"nargs": "*", "type": datetime.fromisoformat},
    Source: {"nargs": "+"},
}
_HELP = {
    "source": "locations of the tracker tables; the first that has a table supplies it",
    "output": "where to publish; without it the run is a trial and keeps nothing",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Save its result if ``--result`` is given; otherwise print it unless ``--output`` is set."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("careloop").setLevel(logging.INFO)
    spark = build_session(
        options.job.__name__, dict(setting.split("=", 1) for setting in options.conf)
    )
    result_df = options.job(spark, **_get_job_arguments(options))
    if options.result:
        result_df.write.parquet(options.result)
    elif not getattr(options, "output", None):
        result_df.show(truncate=40)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(
        prog="careloop", description="Follow-up of patients who miss a visit."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.annotation):
                for field in fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--result",
            help="a new folder in which to save the returned rows as Parquet",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(
    parser: ArgumentParser, name: str, annotation: type, default: object
) -> None:
    # Date options are always required: their defaults match the sample data, so scheduled runs must not use them.
    required = default is inspect.Parameter.empty or annotation in (
        datetime,
        Sequence[datetime],
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=None if required else default,
        help=_HELP.get(name, None if required else f"default: {default}"),
        **_ARGPARSE_KWARGS_BY_TYPE.get(annotation, {}),
    )


def _get_job_arguments(options: Namespace) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        annotation = parameter.annotation
        if is_dataclass(annotation):
            return annotation(
                **{
                    field.name: getattr(options, field.name)
                    for field in fields(annotation)
                }
            )
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(options.job)
    }
