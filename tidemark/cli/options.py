"""Shared CLI options and helpers for declaring commands."""

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, Windows
from tidemark.operators.statistics import DEFAULT_SENSOR_ID

_UNITS_MS = {"ms": 1, "s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}


class Option:
    """A command-line argument and its ``ArgumentParser.add_argument`` settings."""

    def __init__(self, name: str, help_text: str, **settings: object) -> None:
        default_suffix = (
            f" (default {settings['default']})" if "default" in settings else ""
        )
        self._name = name
        self._settings = {"help": help_text + default_suffix, **settings}

    def add_to(self, parser: ArgumentParser) -> None:
        """Add this argument to a parser."""
        parser.add_argument(self._name, **self._settings)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand with its help text, handler and options."""

    help: str
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]


def summary(obj: object) -> str:
    """Return the first line of an object's docstring as plain text."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "'")


def parse_duration_ms(text: str) -> int:
    """Parse a duration such as ``6h``, ``15m`` or ``1d`` into milliseconds."""
    parsed = re.fullmatch(rf"([0-9]+)({'|'.join(_UNITS_MS)})", text)
    if parsed is None:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 6h, 15m or 1d")
    return int(parsed[1]) * _UNITS_MS[parsed[2]]


def duration_option(name: str, help_text: str, default: str) -> Option:
    """Create an option that parses a duration into milliseconds."""
    return Option(name, help_text, type=parse_duration_ms, default=default)


def windows_from_args(args: Namespace) -> Windows:
    """Build the window configuration from the ``WINDOW`` and ``GRACE`` options."""
    return Windows(args.window, args.grace)


WINDOW = duration_option("--window", "length of a window", "6h")
GRACE = duration_option("--grace", "how long a window stays open after its end", "0s")
SENSOR_ID = Option(
    "--sensor-id", "sensor to store rows under", type=int, default=DEFAULT_SENSOR_ID
)
