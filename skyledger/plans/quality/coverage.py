"""Coverage checks: cities with stale data, and gaps in a city's time series."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lead,
    lit,
    size,
    struct,
    transform,
    when,
)

from skyledger.functions.clock import (
    DAY,
    HOUR,
    wall_clock_from_seconds,
    wall_clock_literal,
    wall_clock_to_seconds,
)
from skyledger.functions.names import DEFAULT_RULES, NameRule
from skyledger.operators.bitmaps import (
    WORD_BITS,
    summarize_bitmap_words,
    pack_bitmap_words,
)
from skyledger.operators.names import with_canonical_name
from skyledger.operators.readings import filter_timed_readings
from skyledger.operators.shaping import as_lookup
from skyledger.sources import tables

STALENESS_CHECKED_AT = datetime(2024, 4, 15)


def find_stale_cities(
    cities: DataFrame,
    archive: DataFrame,
    checked_at: datetime,
    max_staleness_seconds: int = DAY,
    rules: Sequence[NameRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the polled cities whose latest reading, under any spelling, is stale or missing as of ``checked_at``."""
    now = wall_clock_literal(checked_at)
    latest_per_spelling = (
        filter_timed_readings(archive)
        .filter(col("event_time") <= now)
        .groupBy("city_name")
        .agg(F.max("event_time").alias("last_time"))
    )
    canonicalized = with_canonical_name(latest_per_spelling, rules=rules)
    latest_per_city = canonicalized.groupBy("canonical_name").agg(
        F.max("last_time").alias("last_time")
    )
    polled_cities = with_canonical_name(
        cities.filter(col("city_query").isNotNull()), "city_query", rules
    )
    staleness = wall_clock_to_seconds(now) - wall_clock_to_seconds(col("last_time"))
    return (
        polled_cities.join(as_lookup(latest_per_city), "canonical_name", "left")
        .filter(staleness.isNull() | (staleness > max_staleness_seconds))
        .select(
            "city_id", "canonical_name", "last_time", staleness.alias("silent_seconds")
        )
    )


def stale_cities(
    spark: SparkSession, data_dir: str, checked_at: datetime = STALENESS_CHECKED_AT
) -> DataFrame:
    """Return the polled cities with no archived reading in the last 24 hours."""
    return find_stale_cities(
        tables.poll_cities(spark, data_dir),
        tables.stored_readings(spark, data_dir),
        checked_at,
    )


def find_gaps(
    archive: DataFrame, min_seconds: int = HOUR, median_multiplier: int = 3
) -> DataFrame:
    """Find intervals between a city's readings exceeding both ``min_seconds`` and a multiple of its median interval."""
    if min_seconds < WORD_BITS:
        raise ValueError(f"min_seconds must be at least {WORD_BITS}")
    interval = col("step")
    city_window = Window.partitionBy("city_name")
    reaches_median = 2 * F.sum("steps").over(city_window.orderBy("step")) >= F.sum(
        "steps"
    ).over(city_window)
    with_median = (
        _count_intervals(archive, min_seconds)
        .withColumn("upper_half", when(reaches_median, interval))
        .withColumn("usual", F.min("upper_half").over(city_window))
    )
    return with_median.filter(
        (interval > min_seconds) & (interval > median_multiplier * col("usual"))
    ).select(
        "city_name",
        wall_clock_from_seconds(col("start")).alias("gap_start"),
        wall_clock_from_seconds(col("start") + interval).alias("gap_end"),
        interval.alias("gap_seconds"),
        col("usual").alias("usual_step_seconds"),
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's time series, relative to its own polling interval."""
    return find_gaps(tables.read_repartitioned_readings(spark, data_dir))


def _count_intervals(archive: DataFrame, min_seconds: int) -> DataFrame:
    """Count the intervals (``steps``) of each length (``step``) between a city's distinct timestamps.

    Intervals longer than ``min_seconds`` also have a ``start``. Timestamps are packed into bitmaps first, so a
    city's window processes less than one row per minute regardless of polling frequency.
    """
    words = pack_bitmap_words(
        filter_timed_readings(archive),
        "city_name",
        wall_clock_to_seconds(col("event_time")),
    )
    to_next_word = lead("first").over(
        Window.partitionBy("city_name").orderBy("word_no")
    ) - col("last")

    def make_interval(length: Column | int, count: Column | int = 1) -> Column:
        return struct(
            lit(length).cast("bigint").alias("step"), lit(count).alias("steps")
        )

    gap_intervals = transform("holes", lambda gap_size: make_interval(gap_size + 1))
    others = array(
        make_interval(1, col("members") - 1 - size("holes")),
        make_interval(col("to_next_word")),
    )
    return (
        summarize_bitmap_words(words.repartition("city_name"))
        .withColumn("to_next_word", to_next_word)
        .select("city_name", "last", inline(concat(gap_intervals, others)))
        .filter(col("step").isNotNull() & (col("steps") > 0))
        .groupBy(
            "city_name",
            "step",
            when(col("step") > min_seconds, col("last")).alias("start"),
        )
        .agg(F.sum("steps").alias("steps"))
    )
