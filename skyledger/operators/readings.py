"""Timestamp parsing for readings, and the base filters shared by reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from skyledger.functions.clock import (
    DAY,
    DEFAULT_ZONE,
    HOUR,
    wall_clock_bucket,
    wall_clock_to_seconds,
    local_seconds,
    parse_clock,
    utc_offset_seconds,
)
from skyledger.functions.measures import (
    has_finite_temperature,
    has_plausible_temperature,
)
from skyledger.operators.shaping import evaluate_once


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` by parsing ``creation_time``. Invalid values become null."""
    return evaluate_once(readings, "event_time", parse_clock(col("creation_time")))


def with_utc_time(readings: DataFrame, time_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Convert ``creation_time`` from ``time_zone`` to UTC, adding ``utc_time`` and ``time_status``.

    The status is ``ok``, ``ambiguous`` (DST overlap; the earlier instant is used), ``skipped`` (DST gap) or
    ``invalid``. For the last two, ``utc_time`` is null.
    """
    wall_seconds = col("shown")
    instant = col("instant")
    parsed = with_event_time(readings).withColumn(
        "shown", wall_clock_to_seconds(col("event_time"))
    )
    converted = evaluate_once(
        parsed, "instant", to_utc_timestamp(timestamp_seconds(wall_seconds), time_zone)
    )
    # A local time is ambiguous if it also maps to a later instant under the next day's UTC offset.
    next_day = timestamp_seconds(unix_seconds(instant) + DAY)
    alt_instant = timestamp_seconds(
        wall_seconds - utc_offset_seconds(next_day, time_zone)
    )
    local_time_exists = local_seconds(instant, time_zone) == wall_seconds
    status = (
        when(wall_seconds.isNull(), "invalid")
        .when(~local_time_exists, "skipped")
        .when(
            (alt_instant > instant)
            & (local_seconds(alt_instant, time_zone) == wall_seconds),
            "ambiguous",
        )
        .otherwise("ok")
    )
    return converted.select(
        *readings.columns,
        when(local_time_exists, instant).alias("utc_time"),
        status.alias("time_status")
    )


def local_date() -> Column:
    """Return the calendar date of ``event_time``."""
    return col("event_time").cast("date").alias("local_date")


def filter_timed_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null city name and a valid timestamp, which is added as ``event_time``."""
    return with_event_time(readings.filter(col("city_name").isNotNull())).filter(
        col("event_time").isNotNull()
    )


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Apply ``filter_timed_readings`` to readings with a finite temperature, even an implausible one."""
    return filter_timed_readings(readings.filter(has_finite_temperature()))


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Apply ``filter_timed_readings`` to readings with a plausible temperature."""
    return filter_timed_readings(readings.filter(has_plausible_temperature()))


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean_temperature`` of plausible readings per city and ``hour_no`` (wall-clock hours since 1970).

    Each city has at most 24 rows per day regardless of its volume, so windows partitioned by city stay small.
    """
    hour_no = wall_clock_bucket(col("event_time"), HOUR).alias("hour_no")
    grouped = filter_plausible_readings(readings).groupBy("city_name", hour_no)
    return grouped.agg(avg("temperature").alias("mean_temperature"))
