"""Command-line interface: ``python -m shelfrank JOB DATA_DIR [--output-dir DIR] [job options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from shelfrank.plans import (
    evaluation,
    feedback,
    preparation,
    profiling,
    purchase_log,
    recommenders,
    serving,
    similarity,
    study,
)
from shelfrank.session import build_session
from shelfrank.sources.store import TableStore

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    purchase_log,
    preparation,
    profiling,
    similarity,
    recommenders,
    serving,
    feedback,
    evaluation,
    study,
)


def _accepts_output_dir(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword argument."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        command.add_argument(
            "data_dir", help="folder with the input tables, each as <table>.parquet"
        )
        command.add_argument(
            "--output-dir",
            required=_accepts_output_dir(job),
            help="folder to store results in",
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                arg_type = (get_args(parameter.annotation) or (parameter.annotation,))[
                    0
                ]
                kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if arg_type is bool
                    else {"type": arg_type}
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and show its first rows. If it takes no ``output_dir``, ``--output-dir`` saves the result by job name."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    job, spark = jobs[name], build_session()
    if _accepts_output_dir(job):
        result = job(spark, output_dir=output_dir, **options)
    elif output_dir:
        result = TableStore(spark, output_dir).write(name, job(spark, **options))
    else:
        result = job(spark, **options)
    result.show()
