"""The readings topic, backed by either Kafka or a folder of Parquet files.

Both return messages in ``MESSAGE_SCHEMA``, so every job runs unchanged on a live topic or a replay.
"""

import re
import time
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from skyledger.schemas import MESSAGE_SCHEMA, column_names
from skyledger.sources.filesystem import Folder, escape_glob
from skyledger.sources.tables import (
    create_empty_table,
    repartition_if_small,
    table_path,
)

KAFKA_SCHEME = "kafka://"
EARLIEST_TIMESTAMP = datetime(1970, 1, 1, tzinfo=timezone.utc)

REPLAY_BYTES_PER_CORE = 256 << 20

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


class Topic(Protocol):
    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's ``payload`` as an unkeyed message."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream messages, limited to those timestamped at or after ``since`` if it is given."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    A stream without a checkpoint starts at the latest offsets. ``options`` are passed to the connector and override
    the defaults, e.g. security settings, ``maxOffsetsPerTrigger``, or ``minPartitions`` to split a skewed partition.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def source_options(self, start: str | datetime) -> dict[str, str]:
        """Return connector options for reading from ``"earliest"``, ``"latest"`` or a timestamp."""
        if isinstance(start, datetime):
            start_ms = str(int(start.timestamp() * 1000))
            start_options = {
                "startingTimestamp": start_ms,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **start_options,
            **self.options,
        }

    def publish(self, payloads: DataFrame) -> None:
        records = payloads.select(col("payload").alias("value"))
        records.write.format("kafka").options(**self.sink_options()).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.source_options("earliest")).load()
        )

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        options = self.source_options(since or "latest")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("timestamp").alias("msg_time"),
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("value").alias("payload"),
    )


def stream_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Stream all existing and future Parquet files at ``path``."""
    if escape_glob(path) != path:
        raise ValueError(
            f"Spark's file stream repeats files whose path has pattern characters: {path}"
        )
    # By default the source ignores files over a week older than the newest, but a replay needs all of them.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    # Using a glob allows the path to be a single file or a folder that does not exist yet.
    return reader.parquet(re.sub(r"(\w)(\W*)$", r"[\1]\2", path))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder or single file. Streams replay it from the beginning.

    ``bytes_per_batch`` splits a backlog into micro-batches of whole files, oldest first.
    """

    path: str
    bytes_per_batch: int | None = None

    def publish(self, payloads: DataFrame) -> None:
        # Basing offsets on the current time in nanoseconds keeps them increasing without reading earlier messages.
        row_index = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        self.deliver(
            payloads.select(
                current_timestamp().alias("msg_time"),
                spark_partition_id().cast("bigint").alias("partition_no"),
                (row_index + time.time_ns()).alias("msg_offset"),
                "payload",
            )
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a timestamp, partition and offset."""
        messages.select(*column_names(MESSAGE_SCHEMA)).write.mode("append").parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not Folder(spark, self.path).exists():
            return create_empty_table(spark, MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(escape_glob(self.path))

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        limit_options = (
            {"maxBytesPerTrigger": self.bytes_per_batch} if self.bytes_per_batch else {}
        )
        messages = stream_parquet(spark, self.path, MESSAGE_SCHEMA, **limit_options)
        return (
            messages
            if since is None
            else messages.filter(col("msg_time") >= lit(since))
        )


class RetainedTopic(FolderTopic):
    """A static topic. Its size is known, so a small one is repartitioned to parse it on all cores."""

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        return repartition_if_small(
            super().stream(spark, since), self.path, "msg_offset"
        )


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value&...]``; any other address is a folder."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    location, _, query_string = address.removeprefix(KAFKA_SCHEME).partition("?")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location!r}")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def open_retained_topic(spark: SparkSession, data_dir: str) -> RetainedTopic:
    """Open the retained messages in ``data_dir`` as a topic, with whole-file micro-batches sized to the cluster."""
    batch_bytes = REPLAY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return RetainedTopic(table_path(data_dir, "topic_messages"), batch_bytes)


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all retained messages in ``data_dir``. See ``open_retained_topic``."""
    return open_retained_topic(spark, data_dir).stream(spark)
