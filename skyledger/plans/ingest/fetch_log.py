"""Reports on the fetch log, which records the failures masked by published placeholders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    HOUR,
    MINUTE,
    utc_bucket,
    local_time_text,
    utc_offset_seconds,
)
from skyledger.operators.responses import (
    CLIENT_ERROR,
    MISSING_KEY,
    NO_ANSWER,
    NOT_OBJECT,
    SERVER_ERROR,
    validate_fetches,
)
from skyledger.operators.timelines import Timeline, collapse_runs, sample_for_skew
from skyledger.sources import tables

_FETCH_ORDER = ("fetched_at", "fetch_id")
# IANA zone names that Java does not list. Spark resolves all but ROC, a legacy alias for Asia/Taipei.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST", "ROC")


def add_local_times(
    fetches: DataFrame, cities: DataFrame, default_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Convert each fetch time to its city's time zone. Unlisted cities and unknown zones use ``default_zone``."""
    zones = cities.filter(_is_iana_zone(cities.sparkSession, "display_zone")).select(
        "city_id", "display_zone"
    )
    zone_name = coalesce("display_zone", lit(default_zone))
    zone = when(zone_name == "ROC", "Asia/Taipei").otherwise(zone_name)
    fetched_at = col("fetched_at")
    return fetches.join(zones, "city_id", "left").select(
        "fetch_id",
        zone_name.alias("zone_name"),
        local_time_text(fetched_at, zone).alias("local_time"),
        (utc_offset_seconds(fetched_at, zone) / MINUTE)
        .cast("int")
        .alias("utc_offset_minutes"),
    )


def fetch_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's local time in its city's display time zone."""
    return add_local_times(
        tables.api_responses(spark, data_dir), tables.poll_cities(spark, data_dir)
    )


def count_failures_by_hour(fetches: DataFrame) -> DataFrame:
    """Count total fetches and failures by cause for each UTC hour."""
    cause = col("cause")
    hour_start = timestamp_seconds(utc_bucket(col("fetched_at"), HOUR) * HOUR).alias(
        "hour_start"
    )
    return (
        validate_fetches(fetches)
        .groupBy(hour_start)
        .agg(
            count("*").alias("fetches"),
            count_if(cause == NO_ANSWER).alias("no_answers"),
            count_if(cause == CLIENT_ERROR).alias("client_errors"),
            count_if(cause == SERVER_ERROR).alias("server_errors"),
            count_if(cause.isin(NOT_OBJECT, MISSING_KEY)).alias("bad_bodies"),
            (count(cause) / count("*")).alias("failure_rate"),
        )
    )


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather API failure counts by hour and cause."""
    return count_failures_by_hour(tables.api_responses(spark, data_dir))


def find_failure_streaks(fetches: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find each city's runs of consecutive failed fetches; ``recovered_at`` is null for ongoing runs."""
    timeline = Timeline(["city_id"], _FETCH_ORDER).fitted(
        _get_fetch_outcomes(sample_for_skew(fetches))
    )
    aggregates = {"start": F.min, "fetched_at": F.max, "failures": F.sum}
    runs = collapse_runs(
        _get_fetch_outcomes(fetches), timeline, ["failed"], aggregates, peek="start"
    )
    return runs.filter(col("failed") & (col("failures") >= min_failures)).select(
        "city_id",
        col("start.fetch_id").alias("first_fetch_id"),
        "failures",
        col("start.fetched_at").alias("started_at"),
        col("fetched_at").alias("last_failed_at"),
        col("next_start.fetched_at").alias("recovered_at"),
    )


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a polled city had three or more consecutive failed fetches."""
    return find_failure_streaks(tables.api_responses(spark, data_dir))


def _get_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    return validate_fetches(fetches.filter(col("city_id").isNotNull())).select(
        "city_id",
        *_FETCH_ORDER,
        col("cause").isNotNull().alias("failed"),
        struct(*_FETCH_ORDER).alias("start"),
        lit(1).alias("failures"),
    )


def _is_iana_zone(spark: SparkSession, column: str) -> Column:
    """Check ``column`` against the IANA zones known to Spark's JVM, rejecting non-IANA offsets and abbreviations."""
    jvm_zone_ids = spark.sql(
        "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    zones = {
        zone
        for zone in jvm_zone_ids.strip("[]").split(", ")
        if not zone.startswith("SystemV/")
    }
    return expr(f"{column} IN {tuple(sorted(zones.union(_UNLISTED_ZONES)))}")
