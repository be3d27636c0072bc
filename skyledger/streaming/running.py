"""Start streaming queries and await their termination."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# A trigger is an interval such as "10 seconds", or DRAIN_TRIGGER to process all available data and then stop.
DRAIN_TRIGGER = "drain"
REFRESH_INTERVAL = "10 seconds"
IMMEDIATE_TRIGGER = "0 seconds"

_POLL_SECONDS = 0.2


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """Return the writer configured with the given trigger."""
    return (
        writer.trigger(availableNow=True)
        if trigger == DRAIN_TRIGGER
        else writer.trigger(processingTime=trigger)
    )


def start_file_sink(
    df: DataFrame,
    folder: str,
    checkpoint_folder: str,
    trigger: str = REFRESH_INTERVAL,
    *,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to files with exactly-once semantics, including across restarts from ``checkpoint_folder``."""
    writer = df.writeStream.format(file_format).option(
        "checkpointLocation", checkpoint_folder
    )
    return with_trigger(writer, trigger).start(
        folder, queryName=f"{file_format} files in {folder}"
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the remaining queries and raise the error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
