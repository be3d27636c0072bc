"""Append every message from the topic to a file-based archive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.messages import to_archive_rows
from skyledger.schemas import ARCHIVE_SCHEMA
from skyledger.sources.filesystem import escape_glob
from skyledger.sources.workspace import new_folder
from skyledger.streaming.running import (
    IMMEDIATE_TRIGGER,
    DRAIN_TRIGGER,
    REFRESH_INTERVAL,
    await_all,
    start_file_sink,
    with_trigger,
)

ARCHIVE_FORMATS = ("csv", "json", "orc", "parquet")
CONSOLE_ROWS = 20


@dataclass(frozen=True)
class ArchiveSink:
    """An archive sink that writes unpartitioned five-column files, with its own checkpoint folder and trigger.

    CSV files have no header. A longer ``trigger`` interval produces fewer, larger files.
    """

    folder: str
    progress_folder: str
    file_format: str = "csv"
    trigger: str = IMMEDIATE_TRIGGER

    def __post_init__(self) -> None:
        if self.file_format not in ARCHIVE_FORMATS:
            raise ValueError(
                f"file_format must be one of {ARCHIVE_FORMATS}, not {self.file_format!r}"
            )

    @classmethod
    def for_one_run(
        cls, spark: SparkSession, file_format: str = "csv"
    ) -> "ArchiveSink":
        """Create a sink in the workspace that processes all available data and then stops."""
        root = new_folder(spark, f"{file_format}_archive")
        return cls(f"{root}/files", f"{root}/progress", file_format, DRAIN_TRIGGER)

    def start(self, df: DataFrame) -> StreamingQuery:
        return start_file_sink(
            df,
            self.folder,
            self.progress_folder,
            self.trigger,
            file_format=self.file_format,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the committed rows exactly as written. Quoted CSV fields may span multiple lines."""
        options = (
            {"multiLine": "true", "lineSep": "\n"} if self.file_format == "csv" else {}
        )
        return spark.read.load(
            escape_glob(self.folder), self.file_format, ARCHIVE_SCHEMA, **options
        )


def start_archive(
    messages: DataFrame,
    sinks: Sequence[ArchiveSink],
    console_trigger: str | None = REFRESH_INTERVAL,
) -> list[StreamingQuery]:
    """Start one query per sink, plus a console query unless ``console_trigger`` is None.

    Nothing is filtered: late and duplicate messages are archived, and malformed ones are written as nulls.
    """
    archive_df = to_archive_rows(messages)
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.start(archive_df))
        if console_trigger is not None:
            queries.append(start_console(archive_df, console_trigger))
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def run_archive(
    messages: DataFrame,
    sinks: Sequence[ArchiveSink],
    console_trigger: str | None = REFRESH_INTERVAL,
) -> None:
    """Run the archive queries until all terminate. If one fails, stop the rest and raise its error."""
    await_all(start_archive(messages, sinks, console_trigger))


def start_console(df: DataFrame, trigger: str = REFRESH_INTERVAL) -> StreamingQuery:
    """Print the schema, then the first rows of each micro-batch without truncating values.

    Spark's console sink collects the whole batch to print twenty rows; this collects only the rows it prints.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.show(CONSOLE_ROWS, truncate=False)

    df.printSchema()
    writer = df.writeStream.foreachBatch(show_batch).option(
        "checkpointLocation", new_folder(df.sparkSession, "console")
    )
    return with_trigger(writer, trigger).start()
