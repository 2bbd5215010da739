"""Run the lakehouse from the command line."""

import argparse
import logging
import os
import signal
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.loads import publish_log
from tillhouse.ingest.publish import count_records_per_file, publish, start_publishing
from tillhouse.jobs import all_jobs, get_job_settings
from tillhouse.maintenance.compaction import DEFAULT_FILE_BYTES, compact_silver
from tillhouse.maintenance.partitions import backfill_year
from tillhouse.maintenance.rebuild import compute_catalog_totals, rebuild_layers
from tillhouse.quality.losses import report_late_losses
from tillhouse.quality.peek import peek_bronze_rows, peek_messages
from tillhouse.serving.dashboard import refresh
from tillhouse.serving.samples import EXPORT_ROWS, export_month
from tillhouse.session import build_session
from tillhouse.sources.catalog import DEFAULT_DATABASE, Catalog
from tillhouse.sources.csv_files import list_csv_files, read_csv_records
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import VersionedFolder
from tillhouse.sources.topics import DEFAULT_TOPIC, KAFKA_SCHEME, open_topic
from tillhouse.streaming import (
    activity,
    alerts,
    dedup,
    layers,
    quarantine,
    replay,
    upserts,
)
from tillhouse.streaming.medallion import MedallionJob, get_layer_counts
from tillhouse.streaming.runtime import await_streams

MAX_DISPLAY_ROWS = 50

# Streams that `follow` can run alongside the medallion layers. The second group is bootstrapped
# from bronze history.
SIDE_STREAMS = {
    "quarantine": quarantine.start_quarantine,
    "dedup": dedup.start_resend_dedup,
    "sliding-revenue": activity.start_sliding_revenue,
    "sessions": activity.start_feed_sessions,
    "customers": upserts.start_customer_totals,
    "spikes": alerts.start_spike_alerts,
    "cancellations": alerts.start_quick_cancellations,
}
SIDE_STREAMS_WITH_HISTORY = {
    "orders": upserts.start_order_state,
    "daily-sales": upserts.start_daily_sales,
    "prices": alerts.start_price_alerts,
}
STATE_EVICTING_STREAMS = ("dedup", "cancellations")


def _read_bronze_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read the bronze table, raising if it is empty so that a mistyped root fails fast."""
    bronze_df = Lake(spark, lake_root).bronze.read()
    if bronze_df.isEmpty():
        raise FileNotFoundError(f"there are no bronze rows below {lake_root}")
    return bronze_df


def check_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the valid, rejected and blank records in CSV files without publishing them."""
    counts_df = count_records_per_file(read_csv_records(spark, args.files))
    return list_csv_files(spark, args.files).join(counts_df, "file_id")


def publish_command(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files to the topic, or resume their load, and quarantine invalid records."""
    lake = Lake(spark, args.lake)
    topic = open_topic(args.source, args.topic)
    report = publish(read_csv_records(spark, args.files), topic, lake, args.load)
    print(f"sent {report.sent}, rejected {report.rejected}")


def progress_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show per-file progress for running and completed loads, most recent first."""
    log_df = publish_log(Lake(spark, args.lake)).read()
    return log_df.orderBy(F.desc("logged_at"), F.desc("record_no"))


def watch_command(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files as they arrive in a folder, skipping those already published."""
    lake = Lake(spark, args.lake)
    topic = open_topic(args.source, args.topic)
    interval = None if args.once else args.interval
    with suppress(KeyboardInterrupt):
        await_streams(
            [("exports", start_publishing(args.inbox, topic, lake, interval))]
        )


def stream_command(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Stream the topic into the bronze, silver and gold layers."""
    job = MedallionJob(
        spark, args.source, args.lake, args.topic, args.clock, args.max_per_batch
    )
    if not (args.once or args.close_out):
        return job.run()
    job.catch_up()
    if args.close_out:
        job.close_out()
    return get_layer_counts(job.lake)


def follow_command(spark: SparkSession, args: Namespace) -> None:
    """Run alerts, live tables and other streams on the topic."""
    lake = Lake(spark, args.lake)
    topic = open_topic(args.source, args.topic)
    interval = None if args.once else args.interval

    def start_stream(name: str) -> StreamingQuery:
        if name in STATE_EVICTING_STREAMS and args.horizon:
            return SIDE_STREAMS[name](
                topic.stream(spark), lake, interval, horizon=args.horizon
            )
        if name in SIDE_STREAMS:
            return SIDE_STREAMS[name](topic.stream(spark), lake, interval)
        if not args.history:
            raise SystemExit(f"the {name} stream needs --history")
        history_df = _read_bronze_history(spark, args.history)
        return SIDE_STREAMS_WITH_HISTORY[name](
            topic.stream(spark), lake, interval, history=history_df
        )

    with suppress(KeyboardInterrupt):
        await_streams((name, start_stream(name)) for name in args.streams)


def replay_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the topic into the lake with rate limiting."""
    lake = Lake(spark, args.lake)
    replay.replay(open_topic(args.source, args.topic), lake, args.max_per_batch)
    return replay.replay_progress(lake).read()


def peek_topic_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first messages in the topic."""
    return peek_messages(open_topic(args.source, args.topic).read(spark))


def peek_bronze_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows of the bronze table."""
    return peek_bronze_rows(Lake(spark, args.lake))


def losses_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the late-arriving orders and units dropped from the gold layer, per minute."""
    lake = Lake(spark, args.lake)
    return report_late_losses(lake.silver.read(), lake, args.clock)


def catalog_command(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Register the layers as catalog tables, add new partitions and replace the gold view."""
    catalog = Catalog(Lake(spark, args.lake), args.database)
    catalog.set_up()
    return compute_catalog_totals(catalog) if args.count else None


def dashboard_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard once from the gold view."""
    catalog = Catalog(Lake(spark, args.lake), args.database)
    catalog.declare_gold()
    return refresh(catalog)


def export_command(spark: SparkSession, args: Namespace) -> None:
    """Export the first silver records of a month as CSV to a new folder."""
    silver_df = Lake(spark, args.lake).silver.read()
    export_month(silver_df, args.folder, args.year, args.month, args.limit)


def rebuild_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute and overwrite the silver and gold layers from bronze history."""
    history_df = _read_bronze_history(spark, args.history or args.lake)
    lake = Lake(spark, args.lake)
    rebuild_layers(history_df, lake)
    return get_layer_counts(lake)


def backfill_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one year of the silver table from bronze history."""
    history_df = _read_bronze_history(spark, args.history or args.lake)
    return backfill_year(history_df, Lake(spark, args.lake), args.year)


def compact_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the silver table."""
    target_lake = Lake(spark, args.into) if args.into else None
    return compact_silver(Lake(spark, args.lake), args.file_bytes, into=target_lake)


def unused_command(spark: SparkSession, args: Namespace) -> None:
    """List the folders that hold a table's earlier versions and failed writes."""
    table = VersionedFolder(spark, Lake(spark, args.lake).folder(args.table))
    for folder in table.unused_folders():
        print(folder)


def run_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a folder of raw tables."""
    supported = get_job_settings(args.job)
    if unknown := dict(args.settings).keys() - supported.keys():
        raise SystemExit(
            f"{args.job} takes the settings {list(supported)}, not {sorted(unknown)}"
        )
    return all_jobs()[args.job](spark, args.data_dir, **dict(args.settings))


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, converting the value to an integer or ISO date where possible."""
    name, _, value = text.partition("=")
    for parse in (int, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def build_parser(
    environment: Mapping[str, str] = os.environ,
) -> argparse.ArgumentParser:
    """Build the argument parser, with defaults from KAFKA_BROKER, KAFKA_TOPIC and LAKE_ROOT."""
    parser = argparse.ArgumentParser("tillhouse", description=__doc__)
    parser.add_argument(
        "--output", help="write the result as Parquet into this new folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    broker = environment.get("KAFKA_BROKER")
    lake_root = environment.get("LAKE_ROOT")
    options = {
        "files": dict(help="a CSV file, a folder of them or a pattern"),
        "folder": dict(help="a folder that does not exist yet"),
        "inbox": dict(help="the folder into which finished CSV files are moved"),
        "table": dict(help="the table's folder below the lake's root, such as silver"),
        "streams": dict(nargs="+", choices=[*SIDE_STREAMS, *SIDE_STREAMS_WITH_HISTORY]),
        "job": dict(
            choices=sorted(all_jobs()), metavar="job", help="one of %(choices)s"
        ),
        "data_dir": dict(help="the folder of the raw tables"),
        "settings": dict(
            nargs="*", type=_parse_setting, help="such as lake_root=/lake year=2021"
        ),
        "--source": dict(
            default=broker and KAFKA_SCHEME + broker,
            required=not broker,
            help="kafka://host:port, or a folder that stands in for the topic",
        ),
        "--topic": dict(default=environment.get("KAFKA_TOPIC", DEFAULT_TOPIC)),
        "--lake": dict(
            default=lake_root, required=not lake_root, help="the lake's root folder"
        ),
        "--history": dict(help="the root of the lake whose bronze is the history"),
        "--database": dict(default=DEFAULT_DATABASE),
        "--count": dict(action="store_true", help="then count every table's rows"),
        "--once": dict(action="store_true", help="handle what is there now, then stop"),
        "--close-out": dict(
            action="store_true", help="as --once, and close gold's open windows"
        ),
        "--clock": dict(
            default=layers.PROCESSING_CLOCK,
            choices=[layers.PROCESSING_CLOCK, layers.SENDER_CLOCK],
        ),
        "--interval": dict(default=layers.BRONZE_INTERVAL),
        "--horizon": dict(
            help="how long dedup and cancellations remember, such as '2 days'"
        ),
        "--load": dict(
            help="a name for this load; a new name sends the same files again"
        ),
        "--max-per-batch": dict(type=int, help="the most messages in one batch"),
        "--year": dict(type=int, required=True),
        "--month": dict(type=int, required=True),
        "--limit": dict(type=int, default=EXPORT_ROWS),
        "--file-bytes": dict(type=int, default=DEFAULT_FILE_BYTES),
        "--into": dict(
            help="the root of the lake that gets the compacted copy of streamed silver"
        ),
    }

    def add_command(name: str, action: Callable, *option_names: str) -> None:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in option_names:
            command.add_argument(option, **options[option])

    io_flags = ("--source", "--topic", "--lake")
    trigger_flags = ("--once", "--interval")
    add_command("check", check_command, "files")
    add_command("publish", publish_command, "files", *io_flags, "--load")
    add_command("progress", progress_command, "--lake")
    add_command("watch", watch_command, "inbox", *io_flags, *trigger_flags)
    add_command(
        "stream",
        stream_command,
        *io_flags,
        "--once",
        "--close-out",
        "--clock",
        "--max-per-batch",
    )
    add_command(
        "follow",
        follow_command,
        "streams",
        *io_flags,
        *trigger_flags,
        "--history",
        "--horizon",
    )
    add_command("replay", replay_command, *io_flags, "--max-per-batch")
    add_command("peek-topic", peek_topic_command, "--source", "--topic")
    add_command("peek-bronze", peek_bronze_command, "--lake")
    add_command("losses", losses_command, "--lake", "--clock")
    add_command("catalog", catalog_command, "--lake", "--database", "--count")
    add_command("dashboard", dashboard_command, "--lake", "--database")
    add_command(
        "export", export_command, "folder", "--lake", "--year", "--month", "--limit"
    )
    add_command("rebuild", rebuild_command, "--lake", "--history")
    add_command("backfill", backfill_command, "--lake", "--history", "--year")
    add_command("compact", compact_command, "--lake", "--file-bytes", "--into")
    add_command("unused", unused_command, "table", "--lake")
    add_command("run", run_command, "job", "data_dir", "settings")
    return parser


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, then write or display its result, if any."""
    result_df = args.action(spark, args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. SIGTERM and Ctrl+C both stop streams gracefully."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with build_session() as spark:
        # Override Spark's signal handler, which would cancel running batches and fail the streams.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
        execute(spark, args)
