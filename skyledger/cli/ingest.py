"""Commands for ingesting readings and publishing them to the topic."""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli import options
from skyledger.plans.ingest.observations import ObservationTable
from skyledger.plans.ingest.publishing import publish_and_build_board
from skyledger.schemas import FETCH_SCHEMA, POLL_CITY_SCHEMA
from skyledger.sources.weather_service import DEFAULT_POLLED_CITIES, WeatherService
from skyledger.streaming.archive import ArchiveSink
from skyledger.streaming.poller import Poller, publish_fetches
from skyledger.streaming.running import IMMEDIATE_TRIGGER, DRAIN_TRIGGER, await_all
from skyledger.streaming.send_log import FetchLog, SendLog

API_KEY_ENV_VAR = "WEATHER_API_KEY"


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, "poll", poll)
    _add_publish_arguments(parser)
    options.add_trigger_arguments(parser, IMMEDIATE_TRIGGER)
    parser.add_argument(
        "--endpoint",
        required=True,
        help=f"the service's address; its key is ${API_KEY_ENV_VAR}",
    )
    parser.add_argument("--log", required=True, help="folder of the fetch log")
    city_group = parser.add_mutually_exclusive_group()
    city_group.add_argument(
        "--cities",
        nargs="+",
        default=DEFAULT_POLLED_CITIES,
        metavar="CITY",
        help="names to ask for",
    )
    city_group.add_argument(
        "--poll-list", help="Parquet table with city_id and city_query"
    )
    parser.add_argument(
        "--rate",
        type=float,
        help="requests per second; by default a sweep takes at most ten seconds",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=WeatherService.timeout_seconds,
        help="seconds to wait",
    )

    parser = options.add_command(subparsers, "publish", publish)
    _add_publish_arguments(parser)
    parser.add_argument("--log", required=True, help="the fetch log")

    parser = options.add_command(subparsers, "send", send)
    options.add_topic_argument(parser)
    options.add_zone_argument(parser)
    options.add_trigger_arguments(parser, IMMEDIATE_TRIGGER)
    parser.add_argument(
        "--log", required=True, help="folder in which finished fetches appear"
    )
    parser.add_argument(
        "--state", required=True, help="folder of the send log and saved progress"
    )

    parser = options.add_command(subparsers, "observe", observe)
    parser.add_argument("--log", required=True, help="the fetch log")
    parser.add_argument("--into", required=True, help="folder of the observation table")

    parser = options.add_command(subparsers, "store", store)
    options.add_topic_argument(parser)
    options.add_zone_argument(parser)
    options.add_table_argument(parser)
    options.add_watchlist_arguments(parser)
    parser.add_argument("--log", required=True, help="the fetch log")
    parser.add_argument("--folder", required=True, help="folder of the CSV archive")
    parser.add_argument(
        "--progress", required=True, help="folder of the archive's saved progress"
    )


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously poll the weather service for every city and publish the readings."""
    access_key = os.environ.get(API_KEY_ENV_VAR)
    if not access_key:
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the weather service's access key")
    service = WeatherService(access_key, args.endpoint, timeout_seconds=args.timeout)
    if args.poll_list:
        cities_df = spark.read.schema(POLL_CITY_SCHEMA).parquet(args.poll_list)
    else:
        cities_df = spark.createDataFrame(
            [(city_id, name, None) for city_id, name in enumerate(args.cities, 1)],
            POLL_CITY_SCHEMA,
        )
    poller = Poller(
        cities_df, service, args.topic, args.log, args.zone, args.quarantine, args.rate
    )
    if args.trigger == DRAIN_TRIGGER:
        poller.sweep()
    else:
        await_all([poller.start(args.trigger)])


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the readings from a fetch log."""
    publish_fetches(
        _read_fetch_log(spark, args.log), args.topic, args.zone, args.quarantine
    )


def send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new fetch log entries to the topic and log each sent message with a sequence number."""
    send_log = SendLog(spark, args.topic, args.state, args.zone)
    send_log.supervise(FetchLog(args.log), args.trigger)
    options.show(send_log.read().orderBy("message_no", ascending=False))


def observe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a fetch log into the typed, deduplicated observation table."""
    print(
        f"loaded {ObservationTable(spark, args.into).load(_read_fetch_log(spark, args.log))} fetches"
    )


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a fetch log to the topic, archive the messages and print the board from the archive table."""
    archive_sink = ArchiveSink(args.folder, args.progress)
    watchlist = options.build_watchlist(spark, args)
    fetches_df = _read_fetch_log(spark, args.log)
    options.show(
        publish_and_build_board(
            fetches_df,
            args.topic,
            archive_sink,
            args.database,
            args.table,
            watchlist,
            args.zone,
        )
    )


def _add_publish_arguments(parser: argparse.ArgumentParser) -> None:
    options.add_topic_argument(parser)
    options.add_zone_argument(parser)
    parser.add_argument(
        "--quarantine",
        help="put failed fetches in this folder instead of publishing placeholders",
    )


def _read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCH_SCHEMA).parquet(path, recursiveFileLookup=True)
