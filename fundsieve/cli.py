"""The command line: one command per named query, with one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import NoneType
from typing import get_args

from fundsieve.errors import VerificationError
from fundsieve.policy import Policy
from fundsieve.queries import build_query_registry
from fundsieve.queries.presentation import evaluate_assertions, sort_for_display
from fundsieve.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Policy: lambda path: Policy.from_json(Path(path).read_text(encoding="utf-8")),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one query, show or save its result, and return the exit status."""
    options = vars(build_parser().parse_args(arguments))
    query = options.pop("query")
    save_to = options.pop("save")
    shown = options.pop("show")
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        result, failed = evaluate_assertions(query, query(build_session(), **options))
    except (ValueError, VerificationError) as error:
        print(f"fundsieve: {error}", file=sys.stderr)
        return 1
    if save_to:
        result.write.parquet(save_to)
    else:
        sort_for_display(query, result).show(shown, truncate=False)
    if failed:
        print(f"fundsieve: failed assertions: {', '.join(failed)}", file=sys.stderr)
    return 1 if failed else 0


def build_parser() -> argparse.ArgumentParser:
    """The parser, derived from the signatures and docstrings of the named queries."""
    parser = argparse.ArgumentParser(
        "fundsieve", description="Transaction monitoring on Spark."
    )
    commands = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in build_query_registry().items():
        about = inspect.getdoc(query)
        command = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="folder that holds the input tables")
        _, _, *parameters = inspect.signature(query, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kind, *alternatives = get_args(parameter.annotation) or [parameter.annotation]
    settings = {"default": parameter.default, "help": "default: %(default)s"}
    if kind is bool:
        settings["action"] = argparse.BooleanOptionalAction
    else:
        settings["type"] = _make_arg_parser(kind, optional=NoneType in alternatives)
    if kind is Policy:
        settings["help"] = "JSON file with the thresholds that differ from the defaults"
    command.add_argument(f"--{parameter.name.replace('_', '-')}", **settings)


def _make_arg_parser(kind: type, optional: bool) -> Callable[[str], object]:
    """Turns an option's text into a value; ``none`` unsets an optional one."""

    def read(text: str) -> object:
        try:
            return None if optional and text == "none" else _ARG_PARSERS[kind](text)
        except (ValueError, ArithmeticError, OSError) as error:
            raise argparse.ArgumentTypeError(
                f"{text!r} is no {kind.__name__}: {error}"
            ) from error

    return read
