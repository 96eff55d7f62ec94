"""CLI entry point: ``python -m kinloom JOB --option value``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import SparkSession

from kinloom.analytics import (
    attribution,
    customers,
    journeys,
    marketing,
    privacy,
    quality,
    sketches,
)
from kinloom.learning import linkage, propensity, recommend, segments
from kinloom.learning import matching as learned_matching
from kinloom.plans import (
    clusters,
    database_route,
    golden,
    intake,
    landed,
    matching,
    profiles,
    replica,
    standardize,
    validation,
)
from kinloom.session import build_session
from kinloom.sources.zones import write_zone
from kinloom.streaming import activity, delivery, uploads
from kinloom.streaming import profiles as live_profiles
from kinloom.streaming import replica as live_replica

MODULES = (
    *(
        intake,
        landed,
        validation,
        standardize,
        profiles,
        golden,
        replica,
        database_route,
        matching,
        clusters,
    ),
    *(uploads, delivery, live_replica, live_profiles, activity),
    *(quality, privacy, customers, journeys, marketing, attribution, sketches),
    *(learned_matching, linkage, propensity, segments, recommend),
)
CONVERTERS = {date: date.fromisoformat, int: int, float: float, str: str}


def discover_commands(modules: Sequence[ModuleType] = MODULES) -> dict[str, Callable]:
    """Map command names to ``run_`` jobs, which take paths, and queries, which take an input data directory."""
    commands = {}
    for module in modules:
        for name, function in vars(module).items():
            is_module_function = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if is_module_function and function.__doc__ and not name.startswith("_"):
                if (
                    name.startswith("run_")
                    or "data_dir" in inspect.signature(function).parameters
                ):
                    commands[name.replace("_", "-")] = function
    return commands


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in CONVERTERS:
        required = parameter.default is parameter.empty
        help_text = (
            None if required else f"default: {parameter.default}".replace("%", "%%")
        )
        parser.add_argument(
            flag,
            type=CONVERTERS[param_type],
            required=required,
            default=argparse.SUPPRESS,
            help=help_text,
        )


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kinloom", description="Run a job or a query on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in discover_commands(modules).items():
        summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function, save_to=None)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        if not name.startswith("run-"):
            subparser.add_argument(
                "--save-to",
                help="write the result to this Parquet folder instead of showing it",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = MODULES,
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kinloom").setLevel(logging.INFO)
    result = function(spark or build_session(), **options)
    if save_to:
        write_zone(result, save_to)
    elif "data_dir" in options:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
