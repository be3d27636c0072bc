"""Impute missing or out-of-range humidity from a reading's city, time and temperature.

The model is a linear regression with per-city intercepts and shared slopes. A single aggregation computes each
city's means and covariances; only the small pooled scatter matrix is solved on the driver.
"""

from datetime import datetime
from itertools import combinations_with_replacement
from math import tau

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    lit,
    sin,
    when,
)

from skyledger.functions.clock import DAY, wall_clock_literal, wall_clock_to_seconds
from skyledger.functions.measures import (
    HUMIDITY_RANGE,
    PLACEHOLDER_CITY,
    PLACEHOLDER_HUMIDITY,
    PLACEHOLDER_TEMPERATURE,
    clamp,
    plausible_humidity,
)
from skyledger.operators.readings import filter_plausible_readings
from skyledger.sources import tables
from skyledger.sources.workspace import stage_as_parquet

TRAINING_CUTOFF = datetime(2024, 4, 8)

# Clamp seasonal drift to these days around the training cutoff, so timestamps that are years off have limited effect.
DRIFT_DAYS = (-45.0, 14.0)
# Weight of the global intercept as a prior, equivalent to this many of a city's own readings.
GLOBAL_PRIOR_WEIGHT = 0.1
RIDGE_PENALTY = 1.0

_FEATURES = ("temperature", "day_sine", "day_cosine", "drift")
_VARIABLES = (*_FEATURES, "known_humidity")
_COVARIANCE_PAIRS = tuple(combinations_with_replacement(range(len(_VARIABLES)), 2))


def estimate_humidity(archive: DataFrame, trained_until: datetime) -> DataFrame:
    """Train on known humidity before ``trained_until``; predict unknown values and, as a holdout, all later rows."""
    days = (
        wall_clock_to_seconds(col("event_time"))
        - wall_clock_to_seconds(wall_clock_literal(trained_until))
    ) / DAY
    readings = filter_plausible_readings(archive).withColumns(
        {
            "known_humidity": plausible_humidity(),
            "day_sine": sin(tau * days),
            "day_cosine": cos(tau * days),
            "drift": clamp(days, *DRIFT_DAYS),
        }
    )
    # Valid timestamps sort lexicographically, so comparing strings lets each scan filter rows before parsing them.
    is_training = col("known_humidity").isNotNull() & (
        col("creation_time") < trained_until.isoformat(sep=" ")
    )
    # Placeholders are not real observations. Match on name and temperature only, to avoid target leakage.
    is_placeholder = (col("city_name") == PLACEHOLDER_CITY) & (
        col("temperature") == PLACEHOLDER_TEMPERATURE
    )

    moments = _compute_city_moments(readings.filter(is_training & ~is_placeholder))
    slopes, intercept = _fit(moments)
    effect = sum(slope * col(name) for slope, name in zip(slopes, _FEATURES))
    weight = col("readings") / (col("readings") + GLOBAL_PRIOR_WEIGHT)
    offsets = moments.select(
        "city_name",
        (weight * (col("known_humidity") - effect - intercept)).alias("own_level"),
    )

    estimate = clamp(
        intercept + coalesce("own_level", lit(0.0)) + effect, *HUMIDITY_RANGE
    )
    return (
        readings.filter(~is_training)
        .join(offsets, "city_name", "left")
        .withColumn(
            "estimated_humidity",
            when(is_placeholder, PLACEHOLDER_HUMIDITY).otherwise(estimate),
        )
        .select(
            "city_name",
            "creation_time",
            "temperature",
            "known_humidity",
            "estimated_humidity",
        )
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate humidity for archived readings that lack a valid value, and for the holdout period."""
    return estimate_humidity(tables.stored_readings(spark, data_dir), trained_until)


def _compute_city_moments(training: DataFrame) -> DataFrame:
    """Compute each city's ``readings`` count, variable means (under the same names) and pairwise ``covariances``."""
    covariances = array(
        *(covar_pop(_VARIABLES[i], _VARIABLES[j]) for i, j in _COVARIANCE_PAIRS)
    )
    means = (avg(name).alias(name) for name in _VARIABLES)
    return stage_as_parquet(
        training.groupBy("city_name").agg(
            count("*").alias("readings"), *means, covariances.alias("covariances")
        )
    )


def _fit(moments: DataFrame) -> tuple[list[float], float]:
    """Fit the ridge regression and return the shared slopes and the global intercept used for unseen cities."""
    pooled = (
        F.sum(col("readings") * col("covariances")[pair])
        for pair in range(len(_COVARIANCE_PAIRS))
    )
    totals = moments.agg(
        count("*").alias("cities"),
        array(*map(avg, _VARIABLES)).alias("means"),
        array(*pooled).alias("scatter"),
    ).first()
    if totals.cities == 0:
        return [0.0] * len(_FEATURES), sum(HUMIDITY_RANGE) / 2
    scatter = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    for (i, j), total in zip(_COVARIANCE_PAIRS, totals.scatter):
        scatter[i, j] = scatter[j, i] = total
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(len(_FEATURES)), scatter[:-1, -1]
    )
    return slopes.tolist(), float(totals.means[-1] - slopes @ totals.means[:-1])
