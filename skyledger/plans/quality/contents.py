"""Content checks on the raw archive: invalid rows, placeholders and timestamps affected by DST transitions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, when

from skyledger.functions.measures import (
    PLACEHOLDER_CITY,
    has_name,
    has_plausible_humidity,
    has_plausible_temperature,
    is_placeholder,
)
from skyledger.operators.readings import (
    local_date,
    filter_plausible_readings,
    with_event_time,
    with_utc_time,
)
from skyledger.schemas import ARCHIVE_COLUMNS, READING_COLUMNS
from skyledger.sources import tables


def profile_days(archive: DataFrame) -> DataFrame:
    """Count the rows failing each check per day. Counts can overlap; rows with no valid timestamp get a null date."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    distinct_rows = archive.groupBy(*ARCHIVE_COLUMNS).agg(count("*").alias("copies"))
    return (
        with_event_time(distinct_rows)
        .groupBy(local_date())
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(reduce(and_, map(isnull, ARCHIVE_COLUMNS))).alias(
                "all_null_rows"
            ),
            count_rows_where(~has_name()).alias("nameless_rows"),
            count_rows_where(isnull("temperature")).alias("missing_temperatures"),
            count_rows_where(isnull("humidity")).alias("missing_humidities"),
            count_rows_where(~has_plausible_temperature()).alias(
                "implausible_temperatures"
            ),
            count_rows_where(~has_plausible_humidity()).alias("implausible_humidities"),
            F.sum(col("copies") - 1).alias("surplus_copies"),
        )
    )


def archive_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily data quality profile of the archive table."""
    return profile_days(tables.read_repartitioned_readings(spark, data_dir))


def measure_placeholders(archive: DataFrame) -> DataFrame:
    """Compute the placeholder city's daily mean temperature with and without placeholder rows."""
    is_placeholder_row = is_placeholder()
    return (
        filter_plausible_readings(archive.filter(col("city_name") == PLACEHOLDER_CITY))
        .groupBy(local_date())
        .agg(
            count("*").alias("readings"),
            count_if(is_placeholder_row).alias("placeholders"),
            avg("temperature").alias("mean_all"),
            avg(when(~is_placeholder_row, col("temperature"))).alias("mean_real"),
        )
    )


def placeholder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the placeholders for failed fetches bias Rabat's daily mean temperature."""
    return measure_placeholders(tables.stored_readings(spark, data_dir))


def stored_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived reading with its local time converted to UTC."""
    return with_utc_time(
        tables.stored_readings(spark, data_dir).select(*READING_COLUMNS)
    )
