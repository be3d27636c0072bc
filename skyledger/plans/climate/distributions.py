"""Distribution statistics: exact and approximate quantiles and sigma-clipped means per city, and distinct city counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from skyledger.functions.measures import has_finite_temperature
from skyledger.operators.clipping import sigma_clip
from skyledger.operators.quantiles import exact_quantiles
from skyledger.operators.readings import (
    filter_finite_readings,
    local_date,
    filter_timed_readings,
)
from skyledger.operators.timelines import sample_for_skew
from skyledger.sources import tables

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_hours(
    archive_df: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Compute the exact p10, p50 and p90 temperature and the median humidity per city and hour of day.

    Pass a ``sample_for_skew`` sample of the same rows as ``sample_df`` if there is a cheaper source to sample from.
    """
    sample_df = sample_for_skew(archive_df) if sample_df is None else sample_df
    keys = ["city_name", "hour_of_day"]
    probabilities = {"temperature": [0.1, 0.5, 0.9], "humidity": [0.5]}
    quantiles_df = exact_quantiles(
        _with_hour_of_day(archive_df), _with_hour_of_day(sample_df), keys, probabilities
    )
    return quantiles_df.select(
        *keys,
        col("temperature_count").alias("readings"),
        col("temperature")[0].alias("p10_temperature"),
        col("temperature")[1].alias("median_temperature"),
        col("temperature")[2].alias("p90_temperature"),
        col("humidity")[0].alias("median_humidity"),
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's typical temperature and humidity by hour of day."""
    return profile_hours(
        tables.read_repartitioned_readings(spark, data_dir),
        sample_for_skew(tables.stored_readings(spark, data_dir)),
    )


def estimate_quantiles(archive_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each city's p05, p50 and p95 temperature using a mergeable sketch sized by ``rank_error``."""
    percentiles = percentile_approx(
        "temperature", [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    return (
        _select_city_temperatures(archive_df)
        .groupBy("city_name")
        .agg(
            count("*").alias("readings"),
            percentiles[0].alias("p05"),
            percentiles[1].alias("p50"),
            percentiles[2].alias("p95"),
        )
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's p05, p50 and p95 temperature over the full archive."""
    return estimate_quantiles(tables.stored_readings(spark, data_dir))


def compute_sigma_clipped_baselines(
    archive_df: DataFrame, sigma: float = 3.0
) -> DataFrame:
    """Compute each city's sigma-clipped temperature mean and standard deviation.

    Outliers are removed until every remaining reading is within ``sigma`` standard deviations of the mean.
    """
    baselines_df = sigma_clip(_select_city_temperatures(archive_df), sigma)
    return baselines_df.toDF(
        "city_name",
        "kept_rows",
        "discarded_rows",
        "mean_temperature",
        "stddev_temperature",
    )


def clipped_city_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's baseline temperature, excluding outliers."""
    return compute_sigma_clipped_baselines(
        tables.read_repartitioned_readings(spark, data_dir)
    )


def estimate_reporting_cities(archive_df: DataFrame) -> DataFrame:
    """For each day with data, count readings and estimate distinct city names for that day and the trailing seven days.

    Weekly estimates are the union of seven daily HyperLogLog sketches, so city names are never shuffled.
    """
    # Hash the names first, because the sketch would otherwise ignore empty strings.
    name_sketch = hll_sketch_agg(xxhash64("city_name"), _SKETCH_BITS).alias("names")
    daily_df = (
        filter_timed_readings(archive_df)
        .groupBy(local_date())
        .agg(count("*").alias("readings"), name_sketch)
    )
    is_same_day = col("days_later") == 0
    return (
        daily_df.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("local_date", "days_later").alias("local_date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            F.max(when(is_same_day, hll_sketch_estimate("names"))).alias("cities_day"),
            hll_sketch_estimate(hll_union_agg("names")).alias("cities_week"),
        )
        .filter(col("readings").isNotNull())
    )


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct cities reported each day and over the trailing week."""
    return estimate_reporting_cities(tables.stored_readings(spark, data_dir))


def _with_hour_of_day(archive_df: DataFrame) -> DataFrame:
    return filter_finite_readings(archive_df).withColumn(
        "hour_of_day", hour("event_time")
    )


def _select_city_temperatures(archive_df: DataFrame) -> DataFrame:
    return archive_df.filter(
        col("city_name").isNotNull() & has_finite_temperature()
    ).select("city_name", "temperature")
