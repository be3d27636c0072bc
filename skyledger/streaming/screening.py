"""Streaming views that validate or deduplicate the topic's messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, when

from skyledger.functions.measures import (
    has_name,
    has_plausible_humidity,
    has_plausible_temperature,
)
from skyledger.operators.messages import decode_valid_messages, decode_messages
from skyledger.operators.readings import filter_timed_readings, with_event_time
from skyledger.schemas import (
    ARRIVAL_SCHEMA,
    ARRIVAL_COLUMNS,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READING_COLUMNS,
)
from skyledger.sources.table_set import Commit, Snapshot, TableSpec
from skyledger.sources.workspace import cached
from skyledger.streaming.view import LARGE_STATE_SETTINGS, LiveView


class MessageQuarantine(LiveView):
    """Routes each message to exactly one of two tables: valid typed readings or the quarantine.

    The view returns the quarantine, with each message's raw payload and its first failed check in ``reason``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        tables = {
            "passed": TableSpec(
                f"{ARRIVAL_SCHEMA}, {READING_SCHEMA}, event_time timestamp_ntz"
            ),
            "rejected": TableSpec(f"{MESSAGE_SCHEMA}, reason string"),
        }
        super().__init__(spark, folder, tables)

    def prepare(self, messages: DataFrame) -> DataFrame:
        rejection_reason = coalesce(
            "defect",
            when(~has_name(), "no_city")
            .when(col("event_time").isNull(), "bad_time")
            .when(~has_plausible_temperature().eqNullSafe(True), "bad_temperature")
            .when(~has_plausible_humidity().eqNullSafe(True), "bad_humidity"),
        )
        validated_df = with_event_time(decode_messages(messages)).withColumn(
            "reason", rejection_reason
        )
        rejected_payload = when(col("reason").isNotNull(), col("payload")).alias(
            "payload"
        )
        return validated_df.select(
            *ARRIVAL_COLUMNS, *READING_COLUMNS, "event_time", "reason", rejected_payload
        )

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            commit.append("passed", batch.filter(col("reason").isNull()))
            commit.append("rejected", batch.filter(col("reason").isNotNull()))

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("rejected")

    def passed(self) -> DataFrame:
        """Return the readings that passed validation."""
        return self.store.snapshot().read("passed")


class UniqueReadings(LiveView):
    """Deduplicates readings, appending each on first occurrence regardless of how often or how late it is resent.

    Streaming ``dropDuplicates`` shuffles all duplicates of a reading to one task. An aggregation removes them before
    the shuffle and tracks the first and last batch containing each reading. A reading is new if the two are equal.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder, {"readings": TableSpec(READING_SCHEMA)})

    def prepare(self, messages: DataFrame) -> DataFrame:
        # In a stream, current_timestamp is the micro-batch timestamp. It is checkpointed, so it is stable on replay.
        readings = filter_timed_readings(decode_valid_messages(messages)).withColumn(
            "batch_time", current_timestamp()
        )
        distinct_df = readings.groupBy(*READING_COLUMNS).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        return distinct_df.filter("is_new")

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append("readings", batch)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("readings")
