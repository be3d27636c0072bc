"""Argument and output helpers shared by the CLI commands."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.functions.names import DEFAULT_RULES
from skyledger.operators.boards import DEFAULT_CITIES, Watchlist
from skyledger.operators.names import MAX_INLINE_RULES, try_collect_rules
from skyledger.schemas import NAME_RULE_SCHEMA
from skyledger.sources.catalog import DEFAULT_DATABASE, DEFAULT_TABLE
from skyledger.sources.topics import Topic, open_topic
from skyledger.streaming.running import DRAIN_TRIGGER

Handler = Callable[[SparkSession, argparse.Namespace], None]

DEFAULT_SHOW_ROWS = 20


def add_command(subparsers, name: str, handler: Handler) -> argparse.ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name,
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(handler=handler)
    return parser


def add_topic_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        required=True,
        type=_topic,
        help="kafka://host:port/name, or a folder",
    )


def add_zone_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--zone", default=DEFAULT_ZONE, help="time zone of the wall clock"
    )


def add_trigger_arguments(parser: argparse.ArgumentParser, default: str) -> None:
    parser.add_argument(
        "--every",
        dest="trigger",
        default=default,
        metavar="INTERVAL",
        help="time between batches",
    )
    parser.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=DRAIN_TRIGGER,
        default=argparse.SUPPRESS,
        help="catch up and stop",
    )


def add_table_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="database of the archive table"
    )
    parser.add_argument(
        "--table", default=DEFAULT_TABLE, help="name of the archive table"
    )


def add_watchlist_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--watch",
        nargs="+",
        default=DEFAULT_CITIES,
        metavar="CITY",
        help="cities in display order",
    )
    parser.add_argument(
        "--rules",
        help="Parquet table of name rules to use instead of the built-in ones",
    )
    parser.add_argument(
        "--alias-winner",
        choices=("spelling", "newest"),
        default="spelling",
        help="which spelling of a city is shown",
    )


def build_watchlist(spark: SparkSession, args: argparse.Namespace) -> Watchlist:
    rules = (
        try_collect_rules(spark.read.schema(NAME_RULE_SCHEMA).parquet(args.rules))
        if args.rules
        else DEFAULT_RULES
    )
    if rules is None:
        raise SystemExit(f"a board takes at most {MAX_INLINE_RULES} name rules")
    return Watchlist(tuple(args.watch), rules, args.alias_winner)


def optional_cap(text: str) -> int | None:
    """Parse an integer limit, returning ``None`` (no limit) for ``all``."""
    return None if text == "all" else int(text)


def show(df: DataFrame, count: int = DEFAULT_SHOW_ROWS) -> None:
    df.show(count, truncate=False)


def _topic(address: str) -> Topic:
    try:
        return open_topic(address)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
