"""Command-line interface: ``python -m lonepine JOB --input FOLDER``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from lonepine import plans, streaming
from lonepine.operators.bars import INTERVAL_MINUTES, LOOKBACK_DAYS
from lonepine.session import build_session
from lonepine.streaming.live_job import POLL_INTERVAL

Job = Callable[..., DataFrame]

# CLI options for simple job parameters. Other numeric parameters get a flag named after them.
OPTIONS = {
    "output_dir": ("--output", {"help": "folder for the job's tables"}),
    "model_dir": (
        "--model",
        {"help": "use the forests that a training job wrote there"},
    ),
    "every": (
        "--every",
        {"nargs": "?", "const": POLL_INTERVAL, "help": "keep running"},
    ),
    "retrain_every": (
        "--retrain-every",
        {"help": "the trainer's interval, such as '1 hour'"},
    ),
    "symbols": ("--symbols", {"nargs": "+", "help": "work on just these symbols"}),
    "lookback": ("--lookback", {"choices": list(LOOKBACK_DAYS)}),
    "bar_interval": ("--bar-interval", {"choices": list(INTERVAL_MINUTES)}),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "about the last day of the trades"},
    ),
    "first_day": (
        "--first-day",
        {"type": date.fromisoformat, "help": "the period's first date"},
    ),
    "last_day": (
        "--last-day",
        {"type": date.fromisoformat, "help": "the period's last date"},
    ),
    "bar_minutes": ("--bar-minutes", {"type": int, "help": "the length of a bar"}),
    "idle_minutes": (
        "--idle-minutes",
        {"type": float, "help": "close a silent symbol's bars"},
    ),
    "newest_only": (
        "--newest-only",
        {"action": "store_true", "help": "only the newest bars"},
    ),
}

# Fields of each job config object that are exposed as CLI options.
GROUPED_OPTIONS = {
    "params": ("trees", "sample_size", "seed"),
    "grid": ("tree_counts", "sample_sizes"),
}


def find_jobs() -> dict[str, Job]:
    """Discover the batch and streaming market data jobs."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            if module_info.name != "common":
                jobs |= find_module_jobs(
                    importlib.import_module(f"{package.__name__}.{module_info.name}")
                )
    return jobs


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take ``spark, data_dir`` first."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then show the first rows or write the full result to Parquet."""
    parser = _parser(jobs or find_jobs())
    options = parser.parse_args(argv)
    try:
        job_kwargs = _build_job_arguments(options)
    except ValueError as error:
        parser.error(str(error))
    result = options.job(build_session(), options.input, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lonepine")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--save", help="new folder for the returned table")
        job_params = inspect.signature(job).parameters
        for param_name, (flag, kwargs) in OPTIONS.items():
            if param_name in job_params:
                subparser.add_argument(
                    flag, dest=param_name, default=argparse.SUPPRESS, **kwargs
                )
        for param_name, parameter in job_params.items():
            for field in GROUPED_OPTIONS.get(param_name, ()):
                _add_numeric_option(subparser, field, getattr(parameter.default, field))
            if param_name not in OPTIONS and type(parameter.default) in (int, float):
                _add_numeric_option(subparser, param_name, parameter.default)
    return parser


def _add_numeric_option(
    parser: argparse.ArgumentParser, name: str, default: float | tuple
) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=float if isinstance(default, float) else int,
        nargs="+" if isinstance(default, tuple) else None,
        default=default,
        help=f"default: {default}",
    )


def _build_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    parsed, job_kwargs = vars(options), {}
    for name, parameter in inspect.signature(options.job).parameters.items():
        if name in GROUPED_OPTIONS:
            job_kwargs[name] = replace(
                parameter.default, **{f: parsed[f] for f in GROUPED_OPTIONS[name]}
            )
        elif name in parsed:
            job_kwargs[name] = parsed[name]
    return job_kwargs
