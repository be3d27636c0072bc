"""Commands for updating and displaying live views."""

import argparse
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from skyledger.cli import options
from skyledger.functions.clock import local_time_text
from skyledger.operators.boards import unpivot_metrics
from skyledger.operators.latest import DEFAULT_ROW_CAP
from skyledger.plans.boards.serving import BOARD_SOURCES, read_stored_board, serve_board
from skyledger.schemas import ARCHIVE_SCHEMA
from skyledger.sources.archive_folder import ArchiveFolder
from skyledger.sources.catalog import qualified_name
from skyledger.sources.part_files import DEFAULT_FILE_CAP
from skyledger.streaming.alerts import HeatAlerts, HistoryAnomalies
from skyledger.streaming.dashboard import REFRESH_SECONDS, Dashboard
from skyledger.streaming.following import RETRY_SECONDS
from skyledger.streaming.health import FeedHealth
from skyledger.streaming.live_state import (
    DEFAULT_RECENT_ROWS,
    DEFAULT_ROWS_PER_CITY,
    CurrentWeather,
    LiveBoard,
    LiveSnapshot,
    LiveTail,
    RecentPerCity,
)
from skyledger.streaming.running import REFRESH_INTERVAL
from skyledger.streaming.screening import MessageQuarantine, UniqueReadings
from skyledger.streaming.statistics import (
    FrequentCities,
    HourlyCityStats,
    ReportingSessions,
    SlidingThroughput,
)
from skyledger.streaming.view import LiveView, get_last_error

VIEWS: dict[str, Callable[[SparkSession, argparse.Namespace], LiveView]] = {
    "board": lambda spark, args: LiveBoard(
        spark, args.state, options.build_watchlist(spark, args)
    ),
    "snapshot": lambda spark, args: LiveSnapshot(
        spark, args.state, args.recent_rows, args.zone
    ),
    "health": lambda spark, args: FeedHealth(
        spark, args.state, options.build_watchlist(spark, args), args.zone
    ),
    "recent": lambda spark, args: RecentPerCity(spark, args.state, args.rows_per_city),
    "current": lambda spark, args: CurrentWeather(spark, args.state),
    "quarantine": lambda spark, args: MessageQuarantine(spark, args.state),
    "unique": lambda spark, args: UniqueReadings(spark, args.state),
    "hourly": lambda spark, args: HourlyCityStats(spark, args.state),
    "throughput": lambda spark, args: SlidingThroughput(spark, args.state),
    "sessions": lambda spark, args: ReportingSessions(spark, args.state),
    "frequent": lambda spark, args: FrequentCities(spark, args.state),
    "heat-alerts": lambda spark, args: HeatAlerts(spark, args.state),
    "anomalies": lambda spark, args: HistoryAnomalies(spark, args.state),
}


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, "follow", follow)
    _add_view_arguments(parser)
    options.add_topic_argument(parser)
    options.add_trigger_arguments(parser, REFRESH_INTERVAL)
    parser.add_argument(
        "--seed",
        help="Parquet archive table from which 'current' and 'anomalies' start",
    )

    parser = options.add_command(subparsers, "show", show)
    _add_view_arguments(parser)
    parser.add_argument(
        "--rows", type=int, default=options.DEFAULT_SHOW_ROWS, help="rows to print"
    )

    parser = options.add_command(subparsers, "dashboard", dashboard)
    options.add_topic_argument(parser)
    options.add_watchlist_arguments(parser)
    options.add_zone_argument(parser)
    parser.add_argument("--state", help="folder that keeps the board between runs")
    parser.add_argument(
        "--refresh", type=float, default=REFRESH_SECONDS, help="seconds between updates"
    )
    parser.add_argument(
        "--retry",
        type=float,
        default=RETRY_SECONDS,
        help="seconds to pause after a failed read",
    )

    parser = options.add_command(subparsers, "tail", tail)
    options.add_topic_argument(parser)
    parser.add_argument(
        "--refresh",
        type=float,
        default=10.0,
        metavar="SECONDS",
        help="time between updates",
    )

    parser = options.add_command(subparsers, "board", board)
    options.add_watchlist_arguments(parser)
    options.add_table_argument(parser)
    options.add_zone_argument(parser)
    parser.add_argument(
        "--source",
        choices=BOARD_SOURCES,
        default="auto",
        help="where the readings come from",
    )
    parser.add_argument("--state", help="folder that 'follow board' keeps")
    parser.add_argument(
        "--folder", help="CSV archive to read if the table is unavailable"
    )
    parser.add_argument(
        "--row-cap",
        type=options.optional_cap,
        default=DEFAULT_ROW_CAP,
        help="table rows, or 'all'",
    )
    parser.add_argument(
        "--file-cap",
        type=options.optional_cap,
        default=DEFAULT_FILE_CAP,
        help="files, or 'all'",
    )
    parser.add_argument(
        "--series", action="store_true", help="print one row per city and metric"
    )
    parser.add_argument(
        "--refresh",
        type=float,
        metavar="SECONDS",
        help="print again and again at this pace",
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously update a live view from the topic, resuming after every failure."""
    view = VIEWS[args.view](spark, args)
    if args.seed:
        if not isinstance(view, CurrentWeather | HistoryAnomalies):
            raise SystemExit(f"the view {args.view!r} takes no --seed")
        view.seed(spark.read.schema(ARCHIVE_SCHEMA).parquet(args.seed))
    view.supervise(args.topic, args.trigger)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a live view as of its last completed batch, along with any error blocking further updates."""
    view = VIEWS[args.view](spark, args)
    snapshot = view.store.snapshot()
    options.show(view.present(snapshot), args.rows)
    if get_last_error(snapshot):
        print(f"reading has failed: {get_last_error(snapshot)}")


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the topic and periodically print the live board and its status, even during outages."""
    watchlist = options.build_watchlist(spark, args)
    for board_df in Dashboard(
        spark, args.topic, watchlist, args.refresh, args.retry, args.state, args.zone
    ).refreshes():
        options.show(board_df, len(watchlist.cities))


def tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the topic from the latest offsets and periodically print the last reading per city."""
    live_tail = LiveTail(spark, args.topic)
    query = live_tail.start(f"{args.refresh} seconds")
    while not query.awaitTermination(args.refresh):
        options.show(live_tail.read().orderBy("city_name"))


def board(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the latest reading for each watchlist city and the source that served it."""
    watchlist = options.build_watchlist(spark, args)
    live_board = LiveBoard(spark, args.state, watchlist)
    table_name = qualified_name(args.database, args.table)

    def load_stored_board() -> DataFrame:
        folder = ArchiveFolder(spark, args.folder) if args.folder else None
        return read_stored_board(
            spark,
            table_name,
            folder,
            watchlist=watchlist,
            row_cap=args.row_cap,
            file_cap=args.file_cap,
        )

    while True:
        board_df = serve_board(args.source, live_board.read, load_stored_board)
        if args.series:
            board_df = unpivot_metrics(board_df, "origin", "slot", "city_name")
        timestamped_df = board_df.withColumn(
            "refreshed_at", local_time_text(current_timestamp(), args.zone)
        )
        options.show(timestamped_df, 2 * len(watchlist.cities))
        if args.refresh is None:
            return
        time.sleep(args.refresh)


def _add_view_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("view", choices=VIEWS)
    parser.add_argument(
        "--state", required=True, help="folder of the view's tables and saved progress"
    )
    parser.add_argument(
        "--recent-rows",
        type=int,
        default=DEFAULT_RECENT_ROWS,
        help="length of the snapshot's list",
    )
    parser.add_argument(
        "--rows-per-city",
        type=int,
        default=DEFAULT_ROWS_PER_CITY,
        help="buffer size of 'recent'",
    )
    options.add_watchlist_arguments(parser)
    options.add_zone_argument(parser)
