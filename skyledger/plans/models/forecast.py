"""Forecast each city's mean temperature one hour ahead.

The forecast is the previous hour's mean plus the expected change for that hour of the day. The expected change is
the city's own average, shrunk toward the global average. If the previous hour was an isolated spike, such as a
faulty reading causes, the forecast starts from that hour's expected temperature instead.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    pmod,
    when,
)

from skyledger.functions.clock import (
    HOUR,
    wall_clock_from_seconds,
    wall_clock_literal,
    wall_clock_bucket,
)
from skyledger.functions.measures import clamp
from skyledger.operators.readings import compute_hourly_means
from skyledger.sources import tables

TRAINING_CUTOFF = datetime(2024, 4, 8)

# Hourly changes larger than this many degrees are treated as faulty readings.
MAX_PLAUSIBLE_CHANGE = 4.0
# Weight of the global hourly pattern as a prior, in days of a city's own history.
SHARED_PATTERN_DAYS = 8


def forecast_next_hour(archive: DataFrame, trained_until: datetime) -> DataFrame:
    """Train on the hours before ``trained_until`` and forecast every later hour that follows an observed one."""
    hour_no = col("hour_no")
    change = col("mean_temperature") - col("previous_temperature")
    is_training = hour_no < wall_clock_bucket(wall_clock_literal(trained_until), HOUR)
    hourly_changes = (
        compute_hourly_means(archive)
        .withColumn("previous_temperature", _lag_hours("mean_temperature", 1))
        .filter(col("previous_temperature").isNotNull())
        .withColumn("hour_of_day", pmod(hour_no, 24))
        .withColumn(
            "lesson",
            when(
                is_training, clamp(change, -MAX_PLAUSIBLE_CHANGE, MAX_PLAUSIBLE_CHANGE)
            ),
        )
    )
    # Safe to broadcast: one row per hour of the day.
    global_pattern = broadcast(
        hourly_changes.groupBy("hour_of_day").agg(avg("lesson").alias("shared_change"))
    )
    prior = coalesce("shared_change", lit(0.0))
    by_city_hour = Window.partitionBy("city_name", "hour_of_day")
    expected_change = (
        coalesce(F.sum("lesson").over(by_city_hour), lit(0.0))
        + SHARED_PATTERN_DAYS * prior
    ) / (count("lesson").over(by_city_hour) + SHARED_PATTERN_DAYS)
    with_residuals = (
        hourly_changes.join(global_pattern, "hour_of_day", "left")
        .withColumn("usual_change", expected_change)
        .withColumn("surprise", change - col("usual_change"))
        .withColumns(
            {
                "last_surprise": _lag_hours("surprise", 1),
                "surprise_before": _lag_hours("surprise", 2),
            }
        )
    )
    # A jump that only reverses the previous one is a return to normal, not a spike.
    net_residual = col("last_surprise") + coalesce("surprise_before", lit(0.0))
    was_spike = (F.abs("last_surprise") > MAX_PLAUSIBLE_CHANGE) & (
        F.abs(net_residual) > MAX_PLAUSIBLE_CHANGE
    )
    correction = when(was_spike, col("last_surprise")).otherwise(0.0)
    return with_residuals.filter(~is_training).select(
        "city_name",
        wall_clock_from_seconds(hour_no * HOUR).alias("hour_start"),
        col("mean_temperature").alias("actual_temperature"),
        "previous_temperature",
        (col("previous_temperature") - correction + col("usual_change")).alias(
            "predicted_temperature"
        ),
    )


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return next-hour forecasts for the holdout period, with the actual and previous-hour temperatures."""
    return forecast_next_hour(tables.stored_readings(spark, data_dir), trained_until)


def _lag_hours(column: str, hours: int) -> Column:
    """Lag ``column`` by ``hours`` within each city, returning null if the series has a gap in that span."""
    city_window = Window.partitionBy("city_name").orderBy("hour_no")
    is_contiguous = lag("hour_no", hours).over(city_window) == col("hour_no") - hours
    return when(is_contiguous, lag(column, hours).over(city_window))
