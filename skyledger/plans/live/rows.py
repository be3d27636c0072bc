"""Decode, normalise, validate and deduplicate topic messages."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.messages import decode_messages, received_at, to_live_rows
from skyledger.operators.readings import with_event_time
from skyledger.schemas import ARCHIVE_COLUMNS, READING_COLUMNS
from skyledger.sources import tables
from skyledger.sources.topics import replay_topic
from skyledger.sources.workspace import new_folder
from skyledger.streaming.running import DRAIN_TRIGGER, await_all, start_file_sink
from skyledger.streaming.screening import MessageQuarantine, UniqueReadings


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each retained message into a typed reading with its partition, offset and broker timestamp."""
    readings = with_event_time(decode_messages(tables.topic_messages(spark, data_dir)))
    return readings.select(
        "partition_no", "msg_offset", "msg_time", *READING_COLUMNS, "event_time"
    )


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the accepted messages into a table of the rows that live views consume."""
    rows = to_live_rows(replay_topic(spark, data_dir)).select(
        "partition_no", "msg_offset", *ARCHIVE_COLUMNS, received_at()
    )
    output_dir = new_folder(spark, "live_rows")
    await_all(
        [
            start_file_sink(
                rows, f"{output_dir}/rows", f"{output_dir}/progress", DRAIN_TRIGGER
            )
        ]
    )
    return spark.read.schema(rows.schema).parquet(f"{output_dir}/rows")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream and return the quarantined messages with their rejection reason."""
    return (
        MessageQuarantine(spark)
        .drain(replay_topic(spark, data_dir))
        .select("partition_no", "msg_offset", "reason")
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return all emitted readings."""
    return UniqueReadings(spark).drain(replay_topic(spark, data_dir))
