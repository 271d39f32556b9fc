"""CLI commands for batch jobs and queries."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.cli.options import (
    GRACE,
    SENSOR_ID,
    WINDOW,
    Command,
    Option,
    duration_option,
    summary,
    windows_from_args,
)
from tidemark.jobs.backfill import Backfill
from tidemark.jobs.decode import decode
from tidemark.jobs.incremental import IncrementalMerge
from tidemark.jobs.migrate import migrate_late
from tidemark.jobs.publish import publish
from tidemark.jobs.repair import repair_rejects
from tidemark.jobs.retention import RETENTION_DAYS, Retention
from tidemark.jobs.snapshots import TABLE_KINDS, export, export_snapshot, open_table
from tidemark.operators.dashboard import panels
from tidemark.operators.latest import stored_late, stored_statistics
from tidemark.operators.replay import DELAYED_ONE_IN
from tidemark.plans import catalogue
from tidemark.schemas import INPUT_SCHEMAS, REJECTS_SCHEMA
from tidemark.sinks.tables import Table, late_table
from tidemark.sources.tables import read_path

_KIND_OPTION = Option("kind", "which table it is", choices=TABLE_KINDS)
_PATH_OPTIONS = [
    Option("input", "Parquet file or folder, or a table that another job keeps"),
    Option("output", "folder to write to"),
]


def _read_input(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return read_path(spark, path, INPUT_SCHEMAS[schema_name])


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the statistics and late tables from stored messages."""
    messages = _read_input(spark, args.input, "messages")
    Backfill(spark, args.output).run(
        messages, windows_from_args(args), args.include_open, args.sensor_id
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge readings added since the last run into the statistics and late tables."""
    job = IncrementalMerge(spark, args.output, windows_from_args(args))
    if args.start_from:
        statistics_path, late_path = args.start_from
        job.start_from(
            stored_statistics(_read_input(spark, statistics_path, "statistics_writes")),
            stored_late(_read_input(spark, late_path, "late_writes")),
        )
    job.run(_read_input(spark, args.input, "readings"), args.up_to_seq)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish recorded readings to a queue folder, delaying a fraction of them."""
    publish(
        _read_input(spark, args.input, "readings"),
        args.output,
        args.delayed_one_in,
        args.delay,
    )


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Decode stored messages into a table of readings."""
    decode(_read_input(spark, args.input, "messages"), args.output, args.rejects)


def _retention(spark: SparkSession, args: Namespace) -> None:
    """Split an archive into retained readings and partial aggregates of expired readings."""
    Retention(spark, args.output).run(
        _read_input(spark, args.input, "readings"), args.keep_days
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Merge late records in the legacy schema into a late table."""
    legacy_df = _read_input(spark, args.input, "late_epoch")
    migrate_late(legacy_df, late_table(spark, args.output), args.sensor_id)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write dashboard panel data computed from another job's output folder."""
    statistics_df = open_table(spark, "statistics", f"{args.input}/statistics").read()
    late_df = open_table(spark, "late", f"{args.input}/late").read()
    panels(statistics_df, late_df, args.window).write.partitionBy("panel").parquet(
        args.output
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current rows of a job's table as plain Parquet and print the output path."""
    export_fn = export_snapshot if args.snapshot else export
    print(export_fn(open_table(spark, args.kind, args.input), args.output))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a job's table into a single commit."""
    open_table(spark, args.kind, args.table).compact()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair rejects whose only defect is nonstandard whitespace or digits and add them to the readings."""
    readings = open_table(spark, "readings", args.readings)
    rejects = open_table(spark, "rejects", args.rejects)
    repair_rejects(readings, rejects, Table(spark, args.still_rejected, REJECTS_SCHEMA))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a folder of tables."""
    result = catalogue()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _make_command(
    handler: Callable[[SparkSession, Namespace], None], *options: Option
) -> Command:
    return Command(summary(handler), handler, options)


COMMANDS = {
    "backfill": _make_command(
        _backfill,
        *_PATH_OPTIONS,
        WINDOW,
        GRACE,
        SENSOR_ID,
        Option(
            "--include-open",
            "also store the window that is still open",
            action="store_true",
        ),
    ),
    "merge": _make_command(
        _merge,
        *_PATH_OPTIONS,
        WINDOW,
        GRACE,
        Option("--up-to-seq", "leave later arrivals for the next run", type=int),
        Option(
            "--start-from",
            "insert logs to import",
            nargs=2,
            metavar=("STATISTICS", "LATE"),
        ),
    ),
    "publish": _make_command(
        _publish,
        *_PATH_OPTIONS,
        Option(
            "--delayed-one-in",
            "one in so many is held back",
            type=int,
            default=DELAYED_ONE_IN,
        ),
        duration_option("--delay", "for how long", "6h"),
    ),
    "decode": _make_command(
        _decode,
        *_PATH_OPTIONS,
        Option("--rejects", "table for malformed messages, which otherwise fail"),
    ),
    "retention": _make_command(
        _retention,
        *_PATH_OPTIONS,
        Option("--keep-days", "days to retain", type=int, default=RETENTION_DAYS),
    ),
    "migrate": _make_command(_migrate, *_PATH_OPTIONS, SENSOR_ID),
    "dashboard": _make_command(_dashboard, *_PATH_OPTIONS, WINDOW),
    "repair": _make_command(
        _repair,
        Option("readings", "the table of decoded readings"),
        Option("rejects", "the table of quarantined messages"),
        Option("still_rejected", "table for the messages beyond repair"),
    ),
    "export": _make_command(
        _export,
        _KIND_OPTION,
        *_PATH_OPTIONS,
        Option(
            "--snapshot",
            "write a numbered folder below the output",
            action="store_true",
        ),
    ),
    "compact": _make_command(
        _compact, _KIND_OPTION, Option("table", "the table's folder")
    ),
    "query": _make_command(
        _query,
        Option(
            "name", "as shown by 'list'", choices=sorted(catalogue()), metavar="name"
        ),
        Option("data_dir", "folder with one <table>.parquet per input table"),
        Option("--output", "write Parquet here instead of showing the first rows"),
    ),
}
