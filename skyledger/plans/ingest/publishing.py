"""Publish weather API responses as messages and build the board from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.operators.boards import Watchlist
from skyledger.operators.latest import get_latest_rows
from skyledger.operators.responses import to_readings
from skyledger.operators.splitting import split_at_median_time
from skyledger.schemas import READING_COLUMNS
from skyledger.sources import tables
from skyledger.sources.catalog import register_archive_table, get_working_database
from skyledger.sources.topics import EARLIEST_TIMESTAMP, FolderTopic, Topic
from skyledger.sources.workspace import new_folder, stage_as_parquet, unique_name
from skyledger.streaming.archive import ArchiveSink, run_archive
from skyledger.streaming.poller import (
    QUARANTINED_FETCH_SCHEMA,
    publish_fetches,
    publish_readings,
)
from skyledger.streaming.running import DRAIN_TRIGGER
from skyledger.streaming.send_log import FetchLog, SendLog


def ingest_publish(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Publish every logged fetch, using the placeholder for failures, and return each fetch's reading.

    If ``topic`` is omitted, messages are written to a new working directory.
    """
    readings = to_readings(tables.api_responses(spark, data_dir), zone)
    readings = stage_as_parquet(
        readings.select("fetch_id", *READING_COLUMNS, "is_placeholder")
    )
    publish_readings(readings, topic or FolderTopic(new_folder(spark, "topic")))
    return readings


def ingest_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only successful fetches, and return the quarantined fetches with their failure cause."""
    quarantine_dir = new_folder(spark, "failed_fetches")
    topic = FolderTopic(new_folder(spark, "topic"))
    report = publish_fetches(
        tables.api_responses(spark, data_dir), topic, quarantine_folder=quarantine_dir
    )
    published_count = (
        lit(report.messages_sent).cast("bigint").alias("published_messages")
    )
    failed_fetches = spark.read.schema(QUARANTINED_FETCH_SCHEMA).parquet(quarantine_dir)
    return failed_fetches.select(
        "fetch_id", "city_query", "fetched_at", "cause", published_count
    )


def publish_as_fetched(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the logged fetches incrementally, and return the numbered send log linking messages to requests.

    Fetches are replayed in arrival order as two batches: the first is published before the second is appended.
    """
    fetch_log = FetchLog(new_folder(spark, "fetch_log"))
    send_log = SendLog(spark, topic or FolderTopic(new_folder(spark, "topic")))
    for batch in split_at_median_time(
        tables.api_responses(spark, data_dir), "fetched_at", "fetch_id"
    ):
        fetch_log.append(batch)
        send_log.supervise(fetch_log, DRAIN_TRIGGER)
    return send_log.read()


def publish_and_build_board(
    fetches: DataFrame,
    topic: Topic,
    archive_sink: ArchiveSink,
    database: str,
    table: str,
    watchlist: Watchlist = Watchlist(),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run responses through the full storage pipeline: topic, CSV archive, external table and board.

    The returned board includes ``archived_rows``, the table's total row count.
    """
    spark = fetches.sparkSession
    publish_fetches(fetches, topic, zone)
    run_archive(
        topic.stream(spark, since=EARLIEST_TIMESTAMP),
        [replace(archive_sink, trigger=DRAIN_TRIGGER)],
        console_trigger=None,
    )
    table_name = register_archive_table(
        spark, archive_sink.folder, database, table, quoted_line_breaks=True
    )
    metrics = Observation()
    latest = stage_as_parquet(
        get_latest_rows(
            spark.table(table_name).observe(metrics, count("*").alias("rows"))
        )
    )
    return watchlist.stored_board(latest).withColumn(
        "archived_rows", lit(metrics.get["rows"]).cast("bigint")
    )


def fetch_to_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logged fetches through the full storage pipeline and return the resulting board."""
    return publish_and_build_board(
        tables.api_responses(spark, data_dir),
        FolderTopic(new_folder(spark, "topic")),
        ArchiveSink.for_one_run(spark),
        get_working_database(spark),
        unique_name("archive"),
    )
