"""Shared CLI helpers that derive options from a job's signature and help from its docstring."""

import inspect
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession

CommandHandler = Callable[[SparkSession, Namespace], object]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


# Job and stage parameters exposed as CLI options, mapped to (type converter, help text).
_PARAMETERS = {
    "gold": (str, "the Gold table"),
    "silver": (str, "the Silver table"),
    "bronze": (str, "the Bronze table"),
    "report": (str, "the table of daily reports"),
    "listings": (str, "the table of listed symbols"),
    "baseline": (str, "the table of price statistics per symbol"),
    "store": (str, "the versioned table that merges go into"),
    "target": (str, "the table to write"),
    "kept": (str, "the table for trades that pass"),
    "quarantine": (str, "the table for rows that are held back"),
    "summary": (str, "the table for each rule's verdict"),
    "recovered": (str, "the table for repaired trades"),
    "errors": (str, "the table for rejected payloads"),
    "unidentified": (str, "the table for trades without an id"),
    "merge_id": (str, "a name for this merge; give the same one to rerun it"),
    "new_fields": (str, "further payload keys to keep, like 'venue STRING'"),
    "day": (date.fromisoformat, "a UTC date, like 2025-01-31"),
    "last_day": (date.fromisoformat, "the last UTC date to include"),
    "before": (instant, "an ISO 8601 time, in UTC unless it has an offset"),
    "deviations": (float, "how many standard deviations make an outlier"),
    "threshold": (float, "the relative change in price that raises an alert"),
    "gap_seconds": (int, "the silence that ends a session"),
    "tolerance_seconds": (int, "how far a trade's time may lie ahead of its arrival"),
    "max_file_rows": (int, "the most rows in one file"),
}


class Commands:
    """Subcommand registry that adds the Spark session options to every command."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._commands = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, doc_source: object, handler: CommandHandler
    ) -> ArgumentParser:
        """Add a subcommand that calls ``handler``, using ``doc_source``'s docstring as help."""
        description = inspect.getdoc(doc_source).replace("``", "")
        subparser = self._commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        session_group = subparser.add_argument_group("session")
        session_group.add_argument(
            "--conf",
            action="append",
            default=[],
            type=setting,
            help="a Spark setting, KEY=VALUE",
        )
        session_group.add_argument(
            "--bucket",
            action="append",
            help="a bucket of the store (default: those in spark.tickflow.store.buckets)",
        )
        return subparser


def add_parameters(parser: ArgumentParser, function: Callable, after: str) -> None:
    """Add a CLI option for each supported parameter of ``function`` that follows ``after``."""
    for parameter in _get_option_parameters(function, after):
        converter, help_text = _PARAMETERS[parameter.name]
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=converter,
            required=required,
            default=parameter.default,
            help=help_text if required else f"{help_text} (default: %(default)s)",
        )


def get_arguments(args: Namespace, function: Callable, after: str) -> dict[str, Any]:
    """Return the values of the options added by ``add_parameters``, keyed by parameter name."""
    return {
        p.name: getattr(args, p.name) for p in _get_option_parameters(function, after)
    }


def _get_option_parameters(function: Callable, after: str) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    remaining_names = list(parameters)[list(parameters).index(after) + 1 :]
    return [parameters[name] for name in remaining_names if name in _PARAMETERS]
