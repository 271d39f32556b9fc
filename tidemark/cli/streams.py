"""CLI commands for streaming jobs."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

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
from tidemark.schemas import INPUT_SCHEMAS
from tidemark.sources.kafka import stream_kafka
from tidemark.sources.streams import replay_path, stream_folder
from tidemark.streaming import anomalies, archive, messages, readings, upserts, windows
from tidemark.streaming.job import StreamJob

_COMMON_OPTIONS = [
    Option("source", "folder in which Parquet files land"),
    Option("output", "folder for the job's tables and checkpoint"),
    Option("--every", "keep running at this interval, such as '1 minute'"),
    Option("--files-per-batch", "take at most so many files at a time", type=int),
]
_KAFKA_OPTION = Option(
    "--kafka", "take the source for a topic on these servers", metavar="SERVERS"
)
_REPLAY_OPTION = Option(
    "--replay",
    "put stored rows, such as an archive's, in arrival order",
    action="store_true",
)
_QUARANTINE_OPTION = Option(
    "--quarantine", "set malformed messages aside", action="store_true"
)


def _make_stream_command(
    job_factory: Callable[..., StreamJob],
    schema_name: str,
    get_job_args: Callable[[Namespace], list] = lambda args: [],
    *options: Option,
) -> Command:
    """Build a command that streams rows to ``job_factory(spark, output, *get_job_args(args))``."""
    source_options = {
        "messages": [_KAFKA_OPTION, _REPLAY_OPTION],
        "readings": [_REPLAY_OPTION],
    }.get(schema_name, [])
    schema = INPUT_SCHEMAS[schema_name]

    def run(spark: SparkSession, args: Namespace) -> None:
        if _KAFKA_OPTION in source_options and args.kafka:
            stream = stream_kafka(spark, args.kafka, args.source)
        elif _REPLAY_OPTION in source_options and args.replay:
            replay_dir = f"{args.output}/replay"
            stream = replay_path(
                spark, args.source, schema, replay_dir, args.files_per_batch
            )
        else:
            stream = stream_folder(spark, args.source, schema, args.files_per_batch)
        job_factory(spark, args.output, *get_job_args(args)).start(
            stream, args.every
        ).awaitTermination()

    return Command(
        f"Stream of {schema_name}. {summary(job_factory)}",
        run,
        [*_COMMON_OPTIONS, *source_options, *options],
    )


COMMANDS = {
    "queue": _make_stream_command(
        messages.QueueJob,
        "messages",
        lambda args: [windows_from_args(args), args.sensor_id, args.quarantine],
        WINDOW,
        GRACE,
        SENSOR_ID,
        _QUARANTINE_OPTION,
    ),
    "fleet": _make_stream_command(
        messages.FleetJob,
        "messages",
        lambda args: [windows_from_args(args), args.quarantine],
        WINDOW,
        GRACE,
        _QUARANTINE_OPTION,
    ),
    "daily": _make_stream_command(
        messages.DailyStatisticsJob,
        "messages",
        lambda args: [args.quarantine],
        _QUARANTINE_OPTION,
    ),
    "ingest": _make_stream_command(archive.MessageArchiveJob, "messages"),
    "log": _make_stream_command(archive.ReadingLogJob, "readings"),
    "late-split": _make_stream_command(
        readings.LateSplitJob,
        "readings",
        lambda args: [windows_from_args(args)],
        WINDOW,
        GRACE,
    ),
    "windows": _make_stream_command(
        windows.QueueWindowJob, "readings", lambda args: [args.window], WINDOW
    ),
    "running": _make_stream_command(
        readings.RunningStatisticsJob, "readings", lambda args: [args.window], WINDOW
    ),
    "grace": _make_stream_command(
        windows.GracePeriodWindowJob,
        "readings",
        lambda args: [windows_from_args(args)],
        WINDOW,
        duration_option("--grace", "how long a window stays open after its end", "6h"),
    ),
    "clock-guard": _make_stream_command(
        windows.FutureTimestampGuardJob,
        "readings",
        lambda args: [windows_from_args(args), args.tolerance],
        WINDOW,
        GRACE,
        duration_option(
            "--tolerance", "how far a stamp may lie after its arrival", "15m"
        ),
    ),
    "idle-timeout": _make_stream_command(
        windows.TimeoutWindowJob,
        "readings",
        lambda args: [args.window, args.timeout],
        WINDOW,
        duration_option(
            "--timeout", "how long after its end a window closes at the latest", "6h"
        ),
    ),
    "dedup": _make_stream_command(
        windows.DeduplicatedWindowJob, "readings", lambda args: [args.window], WINDOW
    ),
    "sliding": _make_stream_command(
        windows.SlidingWindowJob,
        "readings",
        lambda args: [args.window, args.span_windows],
        WINDOW,
        Option("--span-windows", "windows in a span", type=int, default=4),
    ),
    "alerts": _make_stream_command(readings.RangeAlertJob, "readings"),
    "anomalies": _make_stream_command(
        anomalies.AnomalyScoringJob, "readings", lambda args: [args.window], WINDOW
    ),
    "upsert-statistics": _make_stream_command(
        upserts.create_statistics_upsert_job, "statistics_writes"
    ),
    "upsert-late": _make_stream_command(upserts.create_late_upsert_job, "late_writes"),
    "daily-totals": _make_stream_command(upserts.DailyTotalsJob, "partials"),
}
