"""Stream the topic to archive file sinks and read back the output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from skyledger.operators.splitting import split_at_median_time
from skyledger.schemas import ARRIVAL_COLUMNS
from skyledger.sources import tables
from skyledger.sources.topics import FolderTopic, replay_topic
from skyledger.sources.workspace import new_folder
from skyledger.streaming.archive import ArchiveSink, run_archive
from skyledger.streaming.running import DRAIN_TRIGGER


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as CSV while printing micro-batches to the console, and return the archived rows."""
    sink = ArchiveSink.for_one_run(spark)
    run_archive(replay_topic(spark, data_dir), [sink], console_trigger=DRAIN_TRIGGER)
    return sink.read(spark)


def archive_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery: archive half of the topic, stop, resume, and summarize the archive per city.

    The second half arrives while the query is stopped. A final restart has no new input and must not write any rows.
    """
    topic = FolderTopic(new_folder(spark, "topic"))
    sink = ArchiveSink.for_one_run(spark)
    for batch_df in split_at_median_time(
        tables.topic_messages(spark, data_dir), *ARRIVAL_COLUMNS
    ):
        topic.deliver(batch_df)
        run_archive(topic.stream(spark), [sink], console_trigger=None)
    run_archive(topic.stream(spark), [sink], console_trigger=None)
    return (
        sink.read(spark)
        .groupBy("city_name")
        .agg(
            count("*").alias("row_count"),
            F.sum("humidity").alias("humidity_sum"),
            F.max("creation_time").alias("newest_time"),
        )
    )


def compute_control_totals(spark: SparkSession, sink: ArchiveSink) -> DataFrame:
    """Return one row of control totals for reconciling archives written from the same messages."""
    return sink.read(spark).agg(
        lit(sink.file_format).alias("sink_format"),
        count("*").alias("row_count"),
        count("temperature").alias("temperature_rows"),
        F.sum("humidity").alias("humidity_sum"),
        count("creation_date").alias("dated_rows"),
    )


def stream_fanout_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the topic to CSV, JSON and ORC sinks, and return each sink's control totals."""
    sinks = [
        ArchiveSink.for_one_run(spark, file_format)
        for file_format in ("csv", "json", "orc")
    ]
    run_archive(replay_topic(spark, data_dir), sinks, console_trigger=None)
    return reduce(
        DataFrame.unionByName, (compute_control_totals(spark, sink) for sink in sinks)
    )
