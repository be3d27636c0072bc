"""Compact the archive by deduplicating readings and collapsing unchanged ones into SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from skyledger.functions.clock import wall_clock_from_seconds, wall_clock_to_seconds
from skyledger.operators.readings import filter_timed_readings
from skyledger.operators.shaping import get_shuffle_partitions
from skyledger.operators.timelines import Timeline, collapse_runs, sample_for_skew
from skyledger.schemas import ARCHIVE_SCHEMA
from skyledger.sources import tables
from skyledger.sources.table_set import Snapshot, TableSpec, TableSet
from skyledger.sources.workspace import new_folder

_DEDUP_TABLES = {
    "readings": TableSpec(f"{ARCHIVE_SCHEMA}, copies bigint, conflicting boolean"),
    "set_aside": TableSpec(ARCHIVE_SCHEMA),
}
_POLL_ORDER = ("seconds", "temperature", "humidity")


def write_deduplicated(archive_df: DataFrame, output_dir: str) -> Snapshot:
    """Write one row per city and second to ``readings``, and rows with a null city or time to ``set_aside``.

    Each key keeps its maximum row by (temperature, humidity, creation_date), along with the number of input rows
    and a flag for conflicting measurements.
    """
    has_key = col("city_name").isNotNull() & col("creation_time").isNotNull()
    aggregated_df = (
        archive_df.filter(has_key)
        .groupBy("city_name", "creation_time")
        .agg(
            F.max(struct("temperature", "humidity", "creation_date")).alias("kept"),
            F.min(struct("temperature", "humidity")).alias("lowest"),
            count("*").alias("copies"),
        )
    )
    has_conflict = (col("lowest") != struct("kept.temperature", "kept.humidity")).alias(
        "conflicting"
    )
    table_set = TableSet(archive_df.sparkSession, output_dir, _DEDUP_TABLES)
    with table_set.commit() as commit:
        commit.replace(
            "readings",
            aggregated_df.select(
                "city_name", "creation_time", "kept.*", "copies", has_conflict
            ),
        )
        commit.replace("set_aside", archive_df.filter(~has_key))
    return table_set.snapshot()


def archive_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by city and second into a new table, and return that table."""
    snapshot = write_deduplicated(
        tables.read_repartitioned_readings(spark, data_dir),
        new_folder(spark, "deduplicated"),
    )
    return snapshot.read("readings")


def build_scd2_history(
    readings_df: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Return one SCD Type 2 row per interval in which a city's temperature and humidity are unchanged.

    A version is valid from its first poll until the next version's first poll; the current version is open-ended.
    Pass a ``sample_for_skew`` of the same rows as ``sample_df`` if there is a cheaper way to read them for sampling.
    """
    sample_df = sample_for_skew(readings_df) if sample_df is None else sample_df
    # Halve the usual partition size to leave headroom for duplicate polls.
    timeline = Timeline(
        ["city_name"], _POLL_ORDER, partitions=2 * get_shuffle_partitions(readings_df)
    ).fitted(_select_polls(sample_df))
    polls_df = _select_polls(readings_df)
    # Each version counts its duplicates anyway. Pre-aggregating costs a shuffle, so only do it if they overload a task.
    if timeline.has_hot_copies:
        polls_df = polls_df.groupBy("city_name", *_POLL_ORDER).agg(
            count("*").alias("polls")
        )
    versions_df = collapse_runs(
        polls_df,
        timeline,
        state=["temperature", "humidity"],
        totals={"polls": F.sum, "seconds": F.min},
        peek="seconds",
    )
    return versions_df.select(
        "city_name",
        col("run_no").alias("version_no"),
        "temperature",
        "humidity",
        "polls",
        wall_clock_from_seconds(col("seconds")).alias("valid_from"),
        wall_clock_from_seconds(col("next_seconds")).alias("valid_to"),
    )


def reading_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive as an SCD Type 2 history of each city's weather, with validity intervals."""
    return build_scd2_history(
        tables.read_repartitioned_readings(spark, data_dir),
        sample_for_skew(tables.stored_readings(spark, data_dir)),
    )


def _select_polls(readings_df: DataFrame) -> DataFrame:
    return filter_timed_readings(readings_df).select(
        "city_name",
        wall_clock_to_seconds(col("event_time")).alias("seconds"),
        "temperature",
        "humidity",
        lit(1).alias("polls"),
    )
