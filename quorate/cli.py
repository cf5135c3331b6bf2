"""CLI that exposes each scheduled job and query as a subcommand, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from quorate.catalog import QUERIES
from quorate.commands import COMMANDS
from quorate.session import build_session
from quorate.storage.csv_files import export_csv
from quorate.storage.snapshots import save_snapshot

WRITERS = {"parquet": save_snapshot, "csv": export_csv}


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    _, folder_param, *option_params = inspect.signature(func).parameters.values()
    parser.add_argument("folder", metavar=folder_param.name.upper())
    for param in option_params:
        flag = "--" + param.name.replace("_", "-")
        if param.default is param.empty:
            parser.add_argument(
                flag, type=int if param.annotation == "int" else str, required=True
            )
        elif param.default is False:
            parser.add_argument(flag, action="store_true")
        elif param.default is None:
            parser.add_argument(
                flag, type=int if param.annotation == "int | None" else str
            )
        else:
            parser.add_argument(
                flag,
                type=type(param.default),
                default=param.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result here instead of showing a preview",
    )
    parser.add_argument(
        "--format",
        choices=WRITERS,
        default="parquet",
        help="for --save; default: %(default)s",
    )


def build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quorate", description="Roll-call analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, func in (COMMANDS | QUERIES).items():
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=func)
        _add_options(subparser, func)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_argument_parser().parse_args(argv))
    name, func, folder, output_dir, output_format = map(
        options.pop, ("name", "function", "folder", "save", "format")
    )
    result_df = func(build_session(), folder, **options)
    if output_dir:
        WRITERS[output_format](result_df, output_dir, name)
    else:
        result_df.show(truncate=False)
