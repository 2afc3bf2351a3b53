"""Command-line interface: ``python -m termjury JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from termjury.jobs import (
    batch,
    curation,
    learning,
    planning,
    quality,
    replies,
    review,
    steps,
    streams,
    traffic,
    upkeep,
    vocabulary,
)
from termjury.session import build_session

logger = logging.getLogger("termjury")

_GROUPS = (
    planning,
    review,
    batch,
    steps,
    replies,
    upkeep,
    curation,
    quality,
    traffic,
    vocabulary,
    learning,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    return {
        name: member
        for module in _GROUPS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword options as flags."""
    parser = argparse.ArgumentParser(
        "termjury", description="Grade clinical concept sets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder of the input, or catalog:DATABASE"
        )
        command.add_argument(
            "--output", help="new folder for the result; default: show some rows"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for option in _get_job_options(job):
            _add_option(command, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(
        settings=dict(item.partition("=")[::2] for item in options.pop("conf"))
    )
    if (
        options.get("table")
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        logger.warning(
            "Spark's in-memory catalog forgets its tables when this run ends"
        )
    result = job(spark, data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _get_job_options(job: Callable[..., DataFrame]) -> Iterator[inspect.Parameter]:
    """Yield a job's keyword-only parameters and the shared options typed on its ``**kwargs``."""
    params = inspect.signature(job).parameters
    keyword = inspect.Parameter.KEYWORD_ONLY
    for option in params.values():
        if option.kind is keyword:
            yield option
        elif option.kind is option.VAR_KEYWORD:
            (options_type,) = get_args(option.annotation)
            for name, hint in options_type.__annotations__.items():
                if name not in params:
                    yield option.replace(
                        name=name, kind=keyword, default=None, annotation=hint
                    )


class _StorePairs(argparse.Action):
    """Parse NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes values of the form NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    origin = get_origin(option.annotation)
    arg_type = (get_args(option.annotation) or [option.annotation])[
        -1 if origin is Mapping else 0
    ]
    if arg_type not in (str, int, float):
        return
    required = option.default is option.empty
    command.add_argument(
        f"--{option.name.replace('_', '-')}",
        type=arg_type,
        action=_StorePairs if origin is Mapping else "store",
        nargs="+" if origin in (Sequence, Mapping) else None,
        required=required,
        default=option.default,
        help=None if required or option.default is None else "default: %(default)s",
    )
