"""Delivery checks: missing offsets, out-of-order messages, latency and topic-to-archive reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    HOUR,
    wall_clock_to_seconds,
    utc_bucket,
)
from skyledger.operators.bitmaps import summarize_bitmap_words, pack_bitmap_words
from skyledger.operators.messages import decode_valid_messages, to_archive_rows
from skyledger.operators.quantiles import exact_quantiles
from skyledger.operators.readings import (
    local_date,
    filter_timed_readings,
    with_event_time,
    with_utc_time,
)
from skyledger.operators.timelines import (
    Timeline,
    sample_for_skew,
    with_preceding_max,
    with_lag_and_lead,
)
from skyledger.schemas import ARRIVAL_COLUMNS, READING_COLUMNS
from skyledger.sources import tables
from skyledger.sources.task_sizes import split_large_partitions, derive_sized_session

_WORDS_PER_SLICE = 250_000


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and offset gaps for each topic partition.

    Offsets are packed into bitmaps, so a gap lies either within one word or between two adjacent words.
    """
    words = summarize_bitmap_words(
        pack_bitmap_words(messages, "partition_no", col("msg_offset"))
    )
    timeline = Timeline(["partition_no"], ["word_no"], col("word_no"), _WORDS_PER_SLICE)
    gap_before = col("first") - col("previous.last") - 1
    missing_count = aggregate(
        "sizes", lit(0).cast("bigint"), lambda total, size: total + size
    )
    return (
        with_lag_and_lead(words, timeline, ["last"])
        .withColumn(
            "sizes",
            when(gap_before > 0, array_append("holes", gap_before)).otherwise(
                col("holes")
            ),
        )
        .groupBy("partition_no")
        .agg(
            F.sum("members").alias("messages"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(F.size("sizes")).alias("gaps"),
            F.sum(missing_count).alias("missing_offsets"),
            coalesce(F.max(array_max("sizes")), lit(0)).alias("largest_gap"),
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost messages and skew across the topic's partitions."""
    return audit_offsets(tables.topic_messages(spark, data_dir))


def measure_lateness(messages: DataFrame) -> DataFrame:
    """Return the late message count and maximum lag for each city.

    A message is late if it arrives after one with a later event time. ``live_is_outdated`` is true when the most
    recent arrival, which live views show, is late.
    """
    timeline = Timeline(["city_name"], ARRIVAL_COLUMNS).fitted(
        _extract_arrivals(sample_for_skew(messages))
    )
    lag = greatest(col("newest_before") - col("seconds"), lit(0))
    return (
        with_preceding_max(
            _extract_arrivals(messages), timeline, "seconds", "newest_before"
        )
        .groupBy("city_name")
        .agg(
            count("*").alias("messages"),
            count_if(lag > 0).alias("late_messages"),
            F.max(lag).alias("max_lag_seconds"),
            max_by(lag > 0, struct(*ARRIVAL_COLUMNS)).alias("live_is_outdated"),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each city's readings arrive out of order."""
    return measure_lateness(tables.topic_messages(spark, data_dir))


def measure_delays(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute exact quantiles of fetch-to-topic latency, in whole seconds, per UTC hour of arrival.

    A high median indicates a slow producer or broker, and high upper quantiles indicate a backlog being flushed.
    A negative delay means a producer's clock is ahead. Readings whose local time does not map to exactly one UTC
    instant are excluded.
    """
    delays = _compute_delays(messages, zone)
    skew_sample = _compute_delays(sample_for_skew(messages), zone)
    return exact_quantiles(
        delays, skew_sample, ["hour_start"], {"delay": [0.5, 0.95, 0.99]}
    ).select(
        "hour_start",
        col("delay_count").alias("messages"),
        col("delay")[0].alias("median_seconds"),
        col("delay")[1].alias("p95_seconds"),
        col("delay")[2].alias("p99_seconds"),
    )


def delivery_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly latency between fetching a reading and its arrival in the topic."""
    return measure_delays(tables.topic_messages(spark, data_dir))


def reconcile(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Count each day's topic rows, archive rows and one-to-one matches on name, time and measurements."""
    topic_rows = to_archive_rows(messages).select(
        *READING_COLUMNS, lit(True).alias("in_topic")
    )
    stored_rows = archive.select(*READING_COLUMNS, lit(False).alias("in_topic"))
    reading_counts = (
        topic_rows.unionByName(stored_rows)
        .groupBy(*READING_COLUMNS)
        .agg(
            count_if("in_topic").alias("delivered"),
            count_if(~col("in_topic")).alias("stored"),
        )
    )
    matched_count = F.sum(least("delivered", "stored"))
    return (
        with_event_time(reading_counts)
        .filter(col("event_time").isNotNull())
        .groupBy(local_date())
        .agg(
            F.sum("delivered").alias("topic_rows"),
            F.sum("stored").alias("stored_rows"),
            matched_count.alias("matched_rows"),
            (F.sum("delivered") - matched_count).alias("topic_only"),
            (F.sum("stored") - matched_count).alias("stored_only"),
        )
    )


def topic_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive against the topic's messages for each day."""
    session = derive_sized_session(
        spark,
        *(
            tables.table_path(data_dir, name)
            for name in ("topic_messages", "stored_readings")
        ),
    )
    scan = tables.scan_stored_readings(session, data_dir)
    archive = split_large_partitions(
        scan, tables.table_path(data_dir, "stored_readings")
    )
    return reconcile(tables.topic_messages(session, data_dir), archive)


def _extract_arrivals(messages: DataFrame) -> DataFrame:
    seconds = wall_clock_to_seconds(col("event_time")).alias("seconds")
    return filter_timed_readings(decode_valid_messages(messages)).select(
        "city_name", *ARRIVAL_COLUMNS, seconds
    )


def _compute_delays(messages: DataFrame, zone: str) -> DataFrame:
    utc_readings = with_utc_time(decode_valid_messages(messages), zone).filter(
        col("time_status") == "ok"
    )
    return utc_readings.select(
        timestamp_seconds(utc_bucket(col("msg_time"), HOUR) * HOUR).alias("hour_start"),
        (unix_seconds("msg_time") - unix_seconds("utc_time")).alias("delay"),
    )
