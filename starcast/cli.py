"""Command-line interface: ``python -m starcast JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its parameters as options.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from starcast.plans import (
    diagnostics,
    effects,
    experiments,
    explore,
    factor_search,
    factors,
    history,
    ingest,
    maintenance,
    own_experiment,
    patterns,
    prepare,
    quality,
    recommend,
    releases,
    scoring,
    sketches,
    study,
    tuning,
    user_tables,
)
from starcast.session import build_session
from starcast.streaming import feed, serving, unanswered

_JOB_MODULES = (
    study,
    own_experiment,
    ingest,
    quality,
    explore,
    history,
    sketches,
    prepare,
    user_tables,
    tuning,
    effects,
    scoring,
    diagnostics,
    experiments,
    factors,
    factor_search,
    recommend,
    patterns,
    maintenance,
    releases,
    feed,
    serving,
    unanswered,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show or save its result."""
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    options = {
        name: _get_argument_value(args, name, param_type)
        for name, param_type, _ in _get_optional_params(job)
    }
    result = job(build_session(f"starcast {args.job}"), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Run one job on rating tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=30, metavar="ROWS", help="rows to print"
        )
        _add_options(subparser, job)
    return parser


def _get_optional_params(function: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each optional parameter of a function or dataclass."""
    hints = get_type_hints(function)
    parameters = inspect.signature(function).parameters.values()
    return [
        (p.name, hints[p.name], p.default)
        for p in parameters
        if p.default is not p.empty
    ]


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, defaults: Any = None
) -> None:
    for name, param_type, declared_default in _get_optional_params(function):
        default = getattr(defaults, name, declared_default)
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type, default)
        else:
            value_type = (get_args(param_type) or [param_type])[0]
            flag = f"--{name.replace('_', '-')}"
            nargs = "+" if get_origin(param_type) is Sequence else None
            parser.add_argument(
                flag,
                type=value_type,
                nargs=nargs,
                default=default,
                help=f"default: {default}",
            )


def _get_argument_value(args: argparse.Namespace, name: str, param_type: Any) -> Any:
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{
                field: getattr(args, field)
                for field, _, _ in _get_optional_params(param_type)
            }
        )
    return getattr(args, name)
