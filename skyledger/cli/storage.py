"""Commands for writing and maintaining the archive."""

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from skyledger.cli import options
from skyledger.plans.archive.reading import count_table
from skyledger.plans.upkeep.from_files import CompactedArchive, DailySummary
from skyledger.plans.upkeep.managed_archive import ManagedArchive
from skyledger.schemas import ARCHIVE_SCHEMA
from skyledger.sources.archive_folder import ArchiveFolder, pack_folder
from skyledger.sources.catalog import read_archive_table, register_archive_table
from skyledger.streaming.archive import ARCHIVE_FORMATS, ArchiveSink, run_archive
from skyledger.streaming.running import (
    IMMEDIATE_TRIGGER,
    DRAIN_TRIGGER,
    REFRESH_INTERVAL,
)


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, "archive", archive)
    options.add_topic_argument(parser)
    options.add_trigger_arguments(parser, IMMEDIATE_TRIGGER)
    _add_folder_argument(parser)
    parser.add_argument(
        "--progress", required=True, help="folder of the saved progress"
    )
    parser.add_argument(
        "--format",
        nargs="+",
        choices=ARCHIVE_FORMATS,
        default=["csv"],
        help="several get subfolders",
    )
    parser.add_argument(
        "--show-every",
        default=REFRESH_INTERVAL,
        metavar="INTERVAL",
        help="pace of the console",
    )
    parser.add_argument("--quiet", action="store_true", help="show no batches")

    parser = options.add_command(subparsers, "register", register)
    _add_folder_argument(parser)
    options.add_table_argument(parser)

    parser = options.add_command(subparsers, "pack", pack)
    _add_folder_argument(parser)
    parser.add_argument(
        "--into",
        required=True,
        help="new Parquet table, such as DATA/archive_files.parquet",
    )

    parser = options.add_command(subparsers, "compact", compact)
    _add_folder_argument(parser)
    parser.add_argument("--into", required=True, help="folder of the compacted table")

    parser = options.add_command(subparsers, "summarize", summarize)
    _add_folder_argument(parser)
    parser.add_argument("--into", required=True, help="folder of the summary table")
    parser.add_argument("--seed", help="Parquet archive table to start from")

    parser = options.add_command(subparsers, "backfill", backfill)
    options.add_topic_argument(parser)
    _add_managed_archive_arguments(parser)

    parser = options.add_command(subparsers, "expire", expire)
    _add_managed_archive_arguments(parser)
    parser.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="local time, such as 2024-04-01",
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append every message from the topic to the archive and print the micro-batches."""
    sinks = []
    for file_format in args.format:
        subfolder = f"/{file_format}" if len(args.format) > 1 else ""
        sinks.append(
            ArchiveSink(
                args.folder + subfolder,
                args.progress + subfolder,
                file_format,
                args.trigger,
            )
        )
    console_trigger = (
        DRAIN_TRIGGER if args.trigger == DRAIN_TRIGGER else args.show_every
    )
    run_archive(
        args.topic.stream(spark), sinks, None if args.quiet else console_trigger
    )


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register an external table over the CSV archive, then print its row count and a preview."""
    table_name = register_archive_table(spark, args.folder, args.database, args.table)
    options.show(count_table(spark, table_name))
    options.show(read_archive_table(spark, table_name))


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the archive's files into a table with one row per file."""
    pack_folder(spark, args.folder).hint("rebalance").write.parquet(args.into)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the archive's new CSV files into a Parquet table partitioned by date."""
    print(
        f"added {CompactedArchive(spark, args.into).refresh(ArchiveFolder(spark, args.folder))} rows"
    )


def summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the daily summary from the archive's new CSV files."""
    summary = DailySummary(spark, args.into)
    if args.seed:
        summary.seed(spark.read.schema(ARCHIVE_SCHEMA).parquet(args.seed))
    summary.refresh(ArchiveFolder(spark, args.folder))
    options.show(summary.read())


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing readings from the topic into the archive table."""
    print(
        f"inserted {_open_managed_archive(spark, args).backfill(args.topic.read(spark)).count()} readings"
    )


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace archived readings older than the cutoff with daily summaries."""
    managed_archive = _open_managed_archive(spark, args)
    managed_archive.expire(args.before)
    options.show(managed_archive.tiers())
    for folder in managed_archive.store.unused_folders():
        print(f"no longer used: {folder}")


def _add_folder_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--folder", required=True, help="folder of the archive's files")


def _add_managed_archive_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--into", required=True, help="folder of the writable archive table"
    )
    parser.add_argument(
        "--seed", help="Parquet archive table to start from; it is never changed"
    )


def _open_managed_archive(
    spark: SparkSession, args: argparse.Namespace
) -> ManagedArchive:
    managed_archive = ManagedArchive(spark, args.into)
    if args.seed:
        managed_archive.start_from(args.seed)
    return managed_archive
