"""Command-line interface: one subcommand per plan, with its keyword-only arguments as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from beaconlake.plans import (
    capture,
    estimates,
    lake,
    models,
    monitoring,
    quality,
    serving,
    streams,
    traffic,
    warehouse,
)
from beaconlake.session import build_session

_JOB_MODULES = (capture, lake, traffic, warehouse, serving, streams)
_REPORT_MODULES = (monitoring, quality, estimates, models)
_SCALAR_TYPES = {str: str, str | None: str, int: int, int | None: int, float: float}


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in pipeline order."""
    return {
        name: plan
        for module in (*_JOB_MODULES, *_REPORT_MODULES)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    plan, data_dir, output, master = map(
        options.pop, ("plan", "data_dir", "output", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("beaconlake").setLevel(logging.INFO)
    result_df = plan(build_session(master), data_dir, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("beaconlake", description="Run one job or report.")
    subparsers = parser.add_subparsers(metavar="PLAN", required=True)
    for name, plan in get_all_plans().items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a plan parameter. Lists and mappings are parsed as JSON."""
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation in _SCALAR_TYPES:
        kwargs = {"type": _SCALAR_TYPES[parameter.annotation]}
    else:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
