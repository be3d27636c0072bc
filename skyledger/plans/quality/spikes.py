"""Detect isolated temperature spikes, such as those caused by sensor faults or incorrect units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from skyledger.functions.clock import (
    HOUR,
    wall_clock_from_seconds,
    wall_clock_to_seconds,
)
from skyledger.operators.readings import filter_finite_readings
from skyledger.operators.timelines import Timeline, sample_for_skew, with_lag_and_lead
from skyledger.sources import tables


def find_spikes(
    archive: DataFrame,
    min_jump: float = 10.0,
    max_distance_seconds: int = 6 * HOUR,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Find points at least ``min_jump`` degrees (rounded to two decimals) above or below both neighbours.

    Both neighbours must be within ``max_distance_seconds``. Pass a ``sample_for_skew`` sample of the same rows as
    ``probed`` if it can be read more cheaply than by sampling ``archive``.
    """
    probed = sample_for_skew(archive) if probed is None else probed
    seconds = col("seconds")
    temperature = col("temperature")
    timeline = Timeline(["city_name"], ["seconds", "temperature"]).fitted(
        _get_distinct_points(probed)
    )
    with_neighbours = with_lag_and_lead(_get_distinct_points(archive), timeline)

    prev_temp = col("previous.temperature")
    next_temp = col("next.temperature")
    jump = greatest(
        temperature - greatest(prev_temp, next_temp),
        least(prev_temp, next_temp) - temperature,
    )
    is_spike = (
        (seconds - col("previous.seconds") <= max_distance_seconds)
        & (col("next.seconds") - seconds <= max_distance_seconds)
        # Rounding is slow, so prefilter with a cheap comparison.
        & (jump > min_jump - 0.01)
        & (F.round(jump, 2) >= min_jump)
    )
    return with_neighbours.filter(is_spike).select(
        "city_name",
        wall_clock_from_seconds(seconds).alias("event_time"),
        temperature,
        prev_temp.alias("previous_temperature"),
        next_temp.alias("next_temperature"),
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived temperatures that are at least ten degrees above or below both neighbours."""
    return find_spikes(
        tables.read_repartitioned_readings(spark, data_dir),
        probed=sample_for_skew(tables.stored_readings(spark, data_dir)),
    )


def _get_distinct_points(archive: DataFrame) -> DataFrame:
    seconds = wall_clock_to_seconds(col("event_time")).alias("seconds")
    return (
        filter_finite_readings(archive)
        .select("city_name", seconds, "temperature")
        .distinct()
    )
