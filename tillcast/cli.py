"""Command-line interface. Each job is a subcommand with options generated from its function signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillcast import plans
from tillcast.session import build_session
from tillcast.streaming.jobs import follow_uploads

Jobs = dict[str, Callable[..., DataFrame]]

_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def find_module_jobs(module: ModuleType) -> Jobs:
    """Find a module's public functions that take ``(spark, data_dir, ...)`` and return a DataFrame, keyed by name."""
    functions = inspect.getmembers(
        module,
        lambda obj: inspect.isfunction(obj) and obj.__module__ == module.__name__,
    )
    return {
        name: function
        for name, function in functions
        if not name.startswith("_") and _is_job(function)
    }


def find_jobs() -> Jobs:
    """Return the jobs in ``plans`` and the streaming job, keyed by name."""
    jobs = {follow_uploads.__name__: follow_uploads}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def build_parser(
    jobs: Jobs | None = None, prog: str = "tillcast"
) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, which defaults to the result of ``find_jobs``."""
    parser = argparse.ArgumentParser(prog=prog, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there as Parquet instead of showing it",
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a parameter with a simple type. Model settings are only configurable from Python."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty or default is None:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        subparser.add_argument(
            flag, type=_PARSERS[param_type], required=default is not None
        )
    elif isinstance(default, bool):
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        subparser.add_argument(
            flag, nargs="+", type=_PARSERS[type(default[0])], default=default
        )
    elif type(default) in _PARSERS:
        subparser.add_argument(
            flag,
            type=_PARSERS[type(default)],
            default=default,
            help="default: %(default)s",
        )
