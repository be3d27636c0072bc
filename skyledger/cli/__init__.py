"""Poll a weather service, archive its readings, maintain live state and serve weather boards with Spark."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.cli import ingest, live, reports, storage
from skyledger.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_module in (ingest, storage, live, reports):
        command_module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.handler(SparkSession.getActiveSession() or build_session(), args)
