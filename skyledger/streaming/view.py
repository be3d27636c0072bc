"""Base class for materialized views that are updated incrementally from the topic."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import session_settings
from skyledger.sources.filesystem import Folder
from skyledger.sources.table_set import Commit, Snapshot, TableSpec, TableSet
from skyledger.sources.workspace import new_folder
from skyledger.streaming.following import RETRY_SECONDS, Follower
from skyledger.streaming.running import (
    DRAIN_TRIGGER,
    REFRESH_INTERVAL,
    await_all,
    with_trigger,
)

# For aggregations with few keys at any volume: tasks pre-aggregate their rows, so one state partition is enough.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "1"}
# For aggregations whose key cardinality grows with the data: keep state off-heap and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Open the stream. Called again on every restart."""


class LiveView(ABC):
    """A streaming query and the tables it maintains, stored under one folder.

    Each micro-batch is committed atomically with its batch ID. Any process can therefore ``read`` the running view
    without seeing partial batches, and replaying a batch after a restart is idempotent. If no folder is given,
    the view starts empty in a new working folder.
    """

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, spark: SparkSession, folder: str | None, tables: Mapping[str, TableSpec]
    ):
        self.spark = spark
        self.folder = folder or new_folder(spark, type(self).__name__)
        self.store = TableSet(spark, self.folder, tables)
        self._progress = Folder(spark, f"{self.folder}/progress")
        self._writing = threading.Lock()

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the rows passed to ``merge``."""

    @abstractmethod
    def merge(self, batch: DataFrame, commit: Commit) -> None:
        """Merge one micro-batch into the tables."""

    @abstractmethod
    def present(self, snapshot: Snapshot) -> DataFrame:
        """Return the view's result for the given snapshot."""

    def start(
        self, messages: DataFrame, trigger: str = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in the view's folder if there is one."""
        self._checked_query_id(self.store.snapshot())
        writer = (
            self.prepare(messages)
            .writeStream.outputMode(self.output_mode)
            .queryName(f"{type(self).__name__} in {self.folder}")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
        )
        with session_settings(self.spark, self.settings):
            return with_trigger(writer, trigger).start()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch unless it has already been committed."""
        with self._writing, self.store.commit() as commit:
            query_id = self._checked_query_id(commit)
            if batch_id > commit.notes.get("batch_id", -1):
                self.merge(batch, commit)
                commit.notes |= {
                    "query_id": query_id,
                    "batch_id": batch_id,
                    "error": None,
                }
            elif self.output_mode != "append":
                # Force evaluation: Spark only updates its state store when the batch is computed.
                batch.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.present(self.store.snapshot())

    def drain(self, messages: DataFrame) -> DataFrame:
        """Process all currently available messages and return the result."""
        await_all([self.start(messages, DRAIN_TRIGGER)])
        return self.read()

    def follower(
        self,
        source: StreamSource,
        trigger: str = REFRESH_INTERVAL,
        retry_seconds: float = RETRY_SECONDS,
    ) -> Follower:
        """Return a ``Follower`` that restarts the view on failure. With ``DRAIN_TRIGGER``, it raises instead.

        The error is committed with the view's tables and returned by ``get_last_error`` until a stream read succeeds.
        """
        retry_delay = None if trigger == DRAIN_TRIGGER else retry_seconds
        return Follower(
            lambda: self.start(source.stream(self.spark), trigger),
            self._record_error,
            retry_delay,
        )

    def supervise(
        self,
        source: StreamSource,
        trigger: str = REFRESH_INTERVAL,
        retry_seconds: float = RETRY_SECONDS,
    ) -> None:
        """Run a ``follower`` until the query is stopped or has drained the source."""
        with self.follower(source, trigger, retry_seconds) as follower:
            follower.attend()

    def _record_error(self, error_message: str | None) -> None:
        with self._writing, self.store.commit() as commit:
            if error_message != get_last_error(commit):
                commit.notes["error"] = error_message

    def _checked_query_id(self, snapshot: Snapshot) -> str | None:
        """Return the checkpoint's query ID, validated against the snapshot because batch IDs are scoped to a query."""
        query_id = (
            json.loads(self._progress.read_text("metadata"))["id"]
            if self._progress.holds("metadata")
            else None
        )
        if snapshot.notes.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"{self._progress.path} was reset or replaced; restore it or start in a new folder"
            )
        return query_id


def get_last_error(snapshot: Snapshot) -> str | None:
    """Return the error that stopped the view's query, or ``None`` if there was none or the query has recovered."""
    return snapshot.notes.get("error")
