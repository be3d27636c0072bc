"""Publish fetches as they complete and keep a sequentially numbered log of sent messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.operators.ranking import with_global_rank
from skyledger.operators.responses import to_readings
from skyledger.schemas import (
    FETCH_SCHEMA,
    READING_SCHEMA,
    READING_COLUMNS,
    column_names,
)
from skyledger.sources.table_set import Commit, Snapshot, TableSpec
from skyledger.sources.topics import Topic, stream_parquet
from skyledger.sources.workspace import cached
from skyledger.streaming.poller import publish_readings
from skyledger.streaming.view import LiveView


@dataclass(frozen=True)
class FetchLog:
    """A folder of Parquet files to which fetches are appended in completion order."""

    path: str

    def append(self, fetches: DataFrame) -> None:
        fetches.select(*column_names(FETCH_SCHEMA)).write.mode("append").parquet(
            self.path
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, FETCH_SCHEMA, recursiveFileLookup=True)


class SendLog(LiveView):
    """Publishes one message per streamed fetch (a placeholder if the fetch failed) and logs it after sending.

    ``message_no`` is a 1-based sequence number, ordered by batch and then by ``fetched_at`` and ``fetch_id``.
    Logging is exactly-once. Publishing is at-least-once: a crash between sending and logging resends the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str | None = None,
        zone: str = DEFAULT_ZONE,
    ):
        sent_spec = TableSpec(
            f"message_no bigint, fetch_id bigint, city_query string, {READING_SCHEMA}"
        )
        super().__init__(spark, folder, {"sent": sent_spec})
        self.topic = topic
        self.zone = zone

    def prepare(self, fetches: DataFrame) -> DataFrame:
        readings = to_readings(fetches, self.zone)
        return readings.select(
            "fetched_at", "fetch_id", "city_query", *READING_COLUMNS, "is_placeholder"
        )

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            ranked_df = with_global_rank(batch, ["fetched_at", "fetch_id"])
        previous_count = commit.notes.get("messages_sent", 0)
        commit.notes["messages_sent"] = (
            previous_count + publish_readings(ranked_df, self.topic).messages_sent
        )
        commit.append(
            "sent", ranked_df.withColumn("message_no", col("place") + previous_count)
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("sent")
