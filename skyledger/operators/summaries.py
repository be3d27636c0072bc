"""Mergeable aggregates of readings. Summaries store sums and counts; means are derived in the final step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from skyledger.functions.measures import has_finite_temperature, plausible_humidity

SUMMARY_SCHEMA = (
    "readings bigint, temperature_count bigint, temperature_sum double, min_temperature double, "
    "max_temperature double, humidity_count bigint, humidity_sum bigint"
)
DAILY_KEYS = ("city_name", "local_date")
DAILY_SUMMARY_SCHEMA = f"city_name string, local_date date, {SUMMARY_SCHEMA}"


def summarize(readings_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate readings by key. All rows are counted; statistics use only finite temperatures and plausible humidities."""
    temperature = when(has_finite_temperature(), col("temperature"))
    humidity = plausible_humidity()
    return readings_df.groupBy(*keys).agg(
        count("*").alias("readings"),
        count(temperature).alias("temperature_count"),
        F.sum(temperature).alias("temperature_sum"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        count(humidity).alias("humidity_count"),
        F.sum(humidity).alias("humidity_sum"),
    )


def summary_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial summaries."""
    additive_columns = (
        "readings",
        "temperature_count",
        "temperature_sum",
        "humidity_count",
        "humidity_sum",
    )
    return [
        *(F.sum(name).alias(name) for name in additive_columns),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries into one row per key."""
    return summaries.groupBy(*keys).agg(*summary_merge_aggregates())


def temperature_stats() -> list[Column]:
    """Return columns for a summary's ``readings`` count and its min, max and mean temperature."""
    mean = try_divide("temperature_sum", "temperature_count").alias("mean_temperature")
    return [col("readings"), col("min_temperature"), col("max_temperature"), mean]


def mean_humidity() -> Column:
    """Return a summary's mean humidity, or null if it has no humidity values."""
    return try_divide("humidity_sum", "humidity_count").alias("mean_humidity")
