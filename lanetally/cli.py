"""Run any job from the command line: ``python -m lanetally JOB DATA_DIR [options]``.

A job's keyword arguments become its command-line options, and its docstring becomes its help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lanetally.plans import (
    databases,
    estimates,
    exports,
    forecasts,
    ingest,
    preparation,
    profiles,
    quality,
    reports,
    seasonal,
    training,
)
from lanetally.plans.inputs import CountOptions
from lanetally.session import build_session
from lanetally.streaming import alerts, counts

_INGESTION_MODULES = (ingest, databases, exports, quality)
_ANALYSIS_MODULES = (
    preparation,
    profiles,
    reports,
    seasonal,
    forecasts,
    training,
    estimates,
)
_STREAMING_MODULES = (counts, alerts)
_MODULES = (*_INGESTION_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                signature = inspect.getfullargspec(function)
                if (
                    signature.args == ["spark", "data_dir"]
                    and signature.annotations["return"] == "DataFrame"
                ):
                    jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lanetally").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanetally", description="Jobs on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--master", help="where to run, if spark-submit does not say"
        )
        command.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else its start is shown",
        )
        signature = inspect.getfullargspec(job)
        read_options = dict.fromkeys(
            CountOptions.__annotations__ if signature.varkw else ()
        )
        for option, default in (
            read_options | (signature.kwonlydefaults or {})
        ).items():
            help_text = None if default is None else "default: %(default)s"
            command.add_argument(
                "--" + option.replace("_", "-"),
                default=default,
                help=help_text,
                **_get_argument_options(default),
            )
    return parser


def _get_argument_options(default: object) -> dict[str, object]:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+", "type": type(default[0])}
    return {"type": str if default is None else type(default)}
