"""The command line. Every entry point in `crashlens.queries` is a command, and its keyword arguments are options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from crashlens import queries
from crashlens.functions.times import as_utc
from crashlens.session import build_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of `(spark, data_dir)` in the query packages, by name."""
    found = {}
    for package in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(package.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                found[name] = function
    return found


def _duration(text: str) -> timedelta:
    if not (parts := re.fullmatch(r"([0-9]+)([smhd])", text)):
        raise ValueError(f"{text!r} is not a duration such as 30s, 12m, 2h or 4d")
    return timedelta(**{_DURATION_UNITS[parts[2]]: int(parts[1])})


_SCALAR_PARSERS = {
    date: date.fromisoformat,
    datetime: lambda text: as_utc(datetime.fromisoformat(text)),
    timedelta: _duration,
}


def _unwrap_optional(annotation: Any) -> Any:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _convert(value: Any, annotation: Any) -> Any:
    """Turn text or parsed JSON into the annotated type."""
    kind = _unwrap_optional(annotation)
    if value is None:
        return None
    if is_dataclass(kind):
        hints = get_type_hints(kind)
        if unknown := set(value) - set(hints):
            raise ValueError(
                f"{kind.__name__} has no {', '.join(sorted(unknown))}; it has {', '.join(hints)}"
            )
        return kind(
            **{name: _convert(item, hints[name]) for name, item in value.items()}
        )
    if get_origin(kind) is Mapping:
        return {
            name: _convert(item, get_args(kind)[1])
            for name, item in dict(value).items()
        }
    if get_origin(kind) is Sequence:
        return tuple(
            _convert(item, get_args(kind)[0])
            for item in (value if isinstance(value, list) else [value])
        )
    return _SCALAR_PARSERS.get(kind, kind)(value)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag, kind = "--" + parameter.name.replace("_", "-"), _unwrap_optional(
        parameter.annotation
    )
    required = parameter.default is parameter.empty
    if kind is bool:
        command.add_argument(flag, action="store_true", default=argparse.SUPPRESS)
        return
    several = get_origin(kind) is Sequence
    kind = get_args(kind)[0] if several else kind
    structured = is_dataclass(kind) or get_origin(kind) is Mapping

    def read(text: str) -> Any:
        try:
            return _convert(json.loads(text) if structured else text, kind)
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    command.add_argument(
        flag,
        type=read,
        required=required,
        default=argparse.SUPPRESS,
        metavar="JSON" if structured else kind.__name__.upper(),
        help=(
            None
            if required or structured or not parameter.default
            else f"default: {parameter.default}"
        ),
        **({"nargs": "+", "action": "extend"} if several else {}),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crashlens", description="Crash-report analytics on Apache Spark."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in sorted(discover_entry_points().items()):
        description = inspect.getdoc(function)
        command = commands.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(entry_point=function)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--where",
            metavar="SQL",
            default="true",
            help="keep only the result rows that meet this",
        )
        command.add_argument(
            "--result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crashlens").setLevel(logging.INFO)
    entry_point, condition, result_path = (
        options.pop(name) for name in ("entry_point", "where", "result")
    )
    result = entry_point(build_session(), **options).where(condition)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
