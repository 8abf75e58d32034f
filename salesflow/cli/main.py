"""Parse command-line arguments, run a subcommand and print its result as one line of JSON."""

import argparse
import inspect
import json
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.errors import AnalysisException

from salesflow.cli.commands import COMMANDS
from salesflow.cli.reports import REPORTS
from salesflow.errors import SalesflowError
from salesflow.plans.database import with_database_tables
from salesflow.plans.publishing import PublishMode
from salesflow.plans.warehouse import Warehouse
from salesflow.session import create_session_builder

# argparse settings for each command parameter. Parameters with no default in the signature are required.
_OPTIONS = {
    "source": {"help": "the Parquet dataset to read"},
    "delivery": {
        "help": "a name for the delivery, by which a repeat of it quarantines nothing twice"
    },
    "output": {"help": "a new folder to write the result to, as Parquet"},
    "inbox": {"help": "the folder in which deliveries arrive"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the time that names the run, in UTC (default: now)",
    },
    "run_date": {"type": date.fromisoformat, "help": "the day of the delivery"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the first day that a model may not learn from (default: today)",
    },
    "mode": {
        "choices": get_args(PublishMode),
        "help": "publish the new snapshots (default) or the whole history",
    },
    "size": {"type": int, "help": "the number of rows (default: %(default)s)"},
    "seed": {"type": int, "help": "the seed of the draw (default: %(default)s)"},
    "id_offset": {
        "type": int,
        "help": "the sale ids start after this one (default: %(default)s)",
    },
    "adopt": {
        "help": "a Parquet dataset of unique sales that a new fact table starts with, read where it lies"
    },
    "name": {
        "choices": list(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    root = options.pop("root")
    databases = options.pop("databases")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesflow").setLevel(logging.INFO)

    try:
        warehouse = with_database_tables(
            Warehouse.at(create_session_builder().getOrCreate(), root), databases
        )
        result = command(warehouse, **options)
    except (SalesflowError, AnalysisException) as error:
        print(f"salesflow: {error}", file=sys.stderr)
        return 1
    print(
        json.dumps(
            result,
            default=lambda value: asdict(value) if is_dataclass(value) else str(value),
        )
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesflow", description="Load, summarise and publish sales on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--root", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--databases",
            type=_toml_file,
            default={},
            help="a TOML file that names the tables kept in databases",
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def _toml_file(path: str) -> dict:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error
