"""Event-time analytics for sensor readings. Paths may be on any file system that Spark reads."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.cli import batch, streams
from tidemark.cli.options import Command, summary
from tidemark.plans import catalogue
from tidemark.session import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if one is needed and none is given."""
    commands = streams.COMMANDS | batch.COMMANDS
    args = _build_parser(commands).parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalogue().items()):
            print(f"{name:28}{summary(query)}")
    else:
        spark = spark or session_builder(f"tidemark {args.command}").getOrCreate()
        commands[args.command].run(spark, args)


def _build_parser(commands: dict[str, Command]) -> ArgumentParser:
    parser = ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.help, description=command.help
        )
        for option in command.options:
            option.add_to(subparser)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
