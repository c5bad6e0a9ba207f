"""Command-line interface: ``gaugeflow <job> <data folder> [options]``.

Options are generated from each job's keyword arguments. A dataclass argument, such as ``service``,
is flattened into one option per field: ``--service-url``, ``--service-connections``.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from gaugeflow.catalog import JOBS
from gaugeflow.session import build_session
from gaugeflow.sources.outputs import OutputFolder

_OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _iter_cli_parameters(func: Callable) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield each parameter that can be set from the command line, with its type."""
    for param in inspect.signature(func).parameters.values():
        param_type = param.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = (
                member for member in get_args(param_type) if member is not NoneType
            )
        if (
            param.name not in ("spark", "data_dir")
            and get_origin(param_type) is not Callable
        ):
            yield param, param_type


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_options(
    parser: argparse.ArgumentParser,
    func: Callable,
    prefix: str = "",
    optional: bool = False,
) -> None:
    for param, param_type in _iter_cli_parameters(func):
        name = prefix + param.name
        if dataclasses.is_dataclass(param_type):
            _add_options(
                parser, param_type, f"{name}_", param.default is not param.empty
            )
            continue
        if get_origin(param_type) is Mapping:
            arg_spec = {"type": _parse_key_value, "nargs": "+", "metavar": "KEY=VALUE"}
        elif get_origin(param_type) is Sequence:
            arg_spec = {"type": _OPTION_PARSERS[get_args(param_type)[0]], "nargs": "+"}
        elif param_type is bool:
            arg_spec = {"action": argparse.BooleanOptionalAction}
        else:
            arg_spec = {"type": _OPTION_PARSERS[param_type]}
        if isinstance(param.default, (tuple, *_OPTION_PARSERS)):
            arg_spec["help"] = f"default: {param.default}"
        required = param.default is param.empty and not optional
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **arg_spec
        )


def _build_kwargs(options: Mapping, func: Callable, prefix: str = "") -> dict:
    """Build the keyword arguments for ``func`` from the parsed options."""
    kwargs = {}
    for param, param_type in _iter_cli_parameters(func):
        name = prefix + param.name
        if dataclasses.is_dataclass(param_type):
            if overrides := _build_kwargs(options, param_type, f"{name}_"):
                defaults = (
                    vars(param.default) if isinstance(param.default, param_type) else {}
                )
                kwargs[param.name] = param_type(**defaults | overrides)
        elif name in options:
            is_mapping = get_origin(param_type) is Mapping
            kwargs[param.name] = dict(options[name]) if is_mapping else options[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gaugeflow", description="River-gauge jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save-to", metavar="FOLDER", help="store the result, not show it"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        _add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)

    spark, job = build_session(), JOBS[args.job]
    result = job(spark, args.data_dir, **_build_kwargs(vars(args), job))
    if args.save_to is None:
        result.show(args.show, truncate=False)
    else:
        OutputFolder(spark, args.save_to).save(args.job, result)
