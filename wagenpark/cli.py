"""Command-line interface. Exits with status 1 if an error-severity data test fails, so a scheduler can stop."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from wagenpark import commands
from wagenpark.catalog import discover_queries, get_public_functions
from wagenpark.ingest.capped import DEFAULT_PAGE_SIZE
from wagenpark.operators.checks import DataTestError
from wagenpark.session import session_builder
from wagenpark.settings import FIRST_YEAR
from wagenpark.sources.tables import FILES_PER_BATCH
from wagenpark.streaming.jobs import STREAMS

log = logging.getLogger("wagenpark")

_POSITIONAL = ("name", "job", "model", "statement")


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_argument_specs(now: datetime) -> dict[str, dict[str, Any]]:
    """Return the `add_argument` options for every command parameter, keyed by parameter name."""
    return {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": list(STREAMS)},
        "model": {"choices": list(commands.TRAINERS)},
        "statement": {
            "help": "SQL that names the tables as they are stored, such as registration_fact"
        },
        "source": {
            "help": "data folder with the input tables; where optional, the default is the target's raw zone"
        },
        "target": {"help": "the warehouse, or the folder that the job writes to"},
        "table": {"help": "folder of a stored table"},
        "pages": {"help": "Parquet file or folder of saved page responses"},
        "one_in": {"type": int, "default": 5, "help": "take one in so many vehicles"},
        "at": {
            "type": instant,
            "default": now,
            "help": "time of the run (default: now)",
        },
        "as_of": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "day of the report (default: today)",
        },
        "min_admission_year": {
            "type": int,
            "default": FIRST_YEAR,
            "help": "oldest admission year to take",
        },
        "cap": {"type": int, "help": "number of vehicles to take"},
        "page_size": {
            "type": int,
            "default": DEFAULT_PAGE_SIZE,
            "help": "vehicles per page",
        },
        "inclusive": {
            "action": "store_true",
            "help": "also land new records of the watermark's own day",
        },
        "full": {
            "action": "store_true",
            "help": "extract every vehicle, so that those which left are closed",
        },
        "incremental": {
            "action": "store_true",
            "help": "upsert the stored fact instead of replacing it",
        },
        "full_refresh": {
            "action": "store_true",
            "help": "start again from all raw rows",
        },
        "files_per_batch": {
            "type": int,
            "default": FILES_PER_BATCH,
            "help": "most input files in one micro-batch",
        },
        "every": {
            "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
        },
    }


def _with_spark_session(command: Callable[..., None]) -> Callable[..., None]:
    """Wrap a command to inject a Spark session, created lazily when the command runs."""
    return lambda **kwargs: command(session_builder().getOrCreate(), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per public function in `commands`, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(
        prog="wagenpark", description="A Spark warehouse for a vehicle register."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_specs = _build_argument_specs(datetime.now(UTC))
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        parameters = dict(inspect.signature(command).parameters)
        subparser.set_defaults(
            command=(
                _with_spark_session(command)
                if parameters.pop("spark", None)
                else command
            )
        )
        for parameter in parameters.values():
            options = dict(argument_specs[parameter.name])
            if parameter.default is not parameter.empty:
                options["default"] = parameter.default
            elif parameter.name in ("source", "target", "table", "pages"):
                options["required"] = True
            flag = (
                parameter.name
                if parameter.name in _POSITIONAL
                else f"--{parameter.name.replace('_', '-')}"
            )
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.pop("command")(**arguments)
    except DataTestError as error:
        log.error("%s", error)
        return 1
    return 0
