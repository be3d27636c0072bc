"""Reports that pre-aggregate to one row per city and day, so high-volume cities do not skew downstream stages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    grouping,
    inline,
    min_by,
    regr_slope,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from skyledger.operators.latest import top_per_key
from skyledger.operators.readings import (
    filter_finite_readings,
    local_date,
    filter_plausible_readings,
)
from skyledger.operators.summaries import (
    mean_humidity,
    summary_merge_aggregates,
    summarize,
    temperature_stats,
)
from skyledger.sources import tables


def summarize_periods(archive_df: DataFrame) -> DataFrame:
    """Roll up temperature and humidity at four ``grain`` levels: ``day``, ``month``, ``city`` and ``all``."""
    daily_df = summarize(
        filter_plausible_readings(archive_df), ["city_name", local_date()]
    )
    grain = (
        when(grouping("city_name") == 1, "all")
        .when(grouping("month") == 1, "city")
        .when(grouping("local_date") == 1, "month")
        .otherwise("day")
    )
    period_start = coalesce("local_date", "month").alias("period_start")
    return (
        daily_df.withColumn("month", trunc("local_date", "month"))
        .rollup("city_name", "month", "local_date")
        .agg(grain.alias("grain"), *summary_merge_aggregates())
        .select(
            "grain", "city_name", period_start, *temperature_stats(), mean_humidity()
        )
    )


def city_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive per city by day and month, with city subtotals and a grand total."""
    return summarize_periods(tables.stored_readings(spark, data_dir))


def rank_hottest_cities(archive_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` hottest cities with their peak temperature and the time it was first reached.

    Ties are broken by city name in ascending order.
    """
    peaks_df = (
        filter_plausible_readings(archive_df)
        .groupBy("city_name", local_date())
        .agg(_peak_temperature_agg().alias("peak"))
    )
    ranked_df = top_per_key(
        peaks_df, ["local_date"], [desc("peak.temperature"), asc("city_name")], top_n
    )
    return ranked_df.select(
        "local_date",
        "place",
        "city_name",
        col("peak.temperature").alias("max_temperature"),
        col("peak.event_time").alias("peak_time"),
    )


def daily_hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities for each day."""
    return rank_hottest_cities(tables.read_repartitioned_readings(spark, data_dir))


def find_heat_spells(
    archive_df: DataFrame, temperature_threshold: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Find each city's runs of at least ``min_days`` consecutive days that reached ``temperature_threshold``.

    The temperature filter is pushed down to the scan.
    """
    hot_days_df = (
        filter_plausible_readings(
            archive_df.filter(col("temperature") >= temperature_threshold)
        )
        .groupBy("city_name", local_date())
        .agg(F.max("temperature").alias("peak"))
    )
    # Gaps and islands: date minus row number is constant across consecutive dates, so it identifies the run.
    spell_id = unix_date("local_date") - row_number().over(
        Window.partitionBy("city_name").orderBy("local_date")
    )
    return (
        hot_days_df.withColumn("spell", spell_id)
        .groupBy("city_name", "spell")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            count("*").cast("int").alias("hot_days"),
            F.max("peak").alias("peak_temperature"),
        )
        .filter(col("hot_days") >= min_days)
        .drop("spell")
    )


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days on which a city reached 35 degrees."""
    return find_heat_spells(tables.stored_readings(spark, data_dir))


def fit_trends(archive_df: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute the least-squares slope of each city's daily mean temperature, weighting all observed days equally."""
    daily_df = (
        filter_plausible_readings(archive_df)
        .groupBy("city_name", local_date())
        .agg(avg("temperature").alias("daily_mean"))
    )
    return (
        daily_df.groupBy("city_name")
        .agg(
            count("*").alias("observed_days"),
            avg("daily_mean").alias("mean_temperature"),
            regr_slope("daily_mean", unix_date("local_date")).alias("degrees_per_day"),
        )
        .filter(col("observed_days") >= min_days)
    )


def city_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's warming or cooling rate over the archived period."""
    return fit_trends(tables.stored_readings(spark, data_dir))


def downsample_for_chart(archive_df: DataFrame) -> DataFrame:
    """Keep the first, last, minimum and maximum point per city and day to preserve the shape of a line chart.

    This is the M4 aggregation of Jugel et al. (VLDB 2014) with one pixel column per day.
    """
    point = struct("event_time", "temperature")
    min_point = min_by(point, struct("temperature", "event_time"))
    m4_points = array_distinct(
        array(F.min(point), F.max(point), min_point, _peak_temperature_agg())
    )
    daily_df = (
        filter_finite_readings(archive_df)
        .groupBy("city_name", local_date())
        .agg(m4_points.alias("points"))
    )
    return daily_df.select("city_name", inline("points"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's temperature history to at most four points per day."""
    return downsample_for_chart(tables.read_repartitioned_readings(spark, data_dir))


def _peak_temperature_agg() -> Column:
    """Return an aggregate expression for the maximum ``temperature`` and the earliest ``event_time`` it was recorded."""
    return min_by(
        struct("event_time", "temperature"), struct(-col("temperature"), "event_time")
    )
