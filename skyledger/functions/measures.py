"""Range checks for measurements, and the placeholder reading used for failed fetches."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TEMPERATURE_RANGE = (-90.0, 60.0)
HUMIDITY_RANGE = (0, 100)
KELVIN_OFFSET = 273.15

# Placeholder reading published for a failed fetch, regardless of the requested city.
PLACEHOLDER_CITY = "Rabat"
PLACEHOLDER_TEMPERATURE = 25.0
PLACEHOLDER_HUMIDITY = 50


def has_name() -> Column:
    """Check whether ``city_name`` is neither null nor empty. Whitespace-only names pass."""
    return col("city_name").isNotNull() & (col("city_name") != "")


def has_finite_temperature() -> Column:
    """Check whether ``temperature`` is neither infinite nor NaN; null for null input."""
    return (col("temperature") > float("-inf")) & (col("temperature") < float("inf"))


def has_plausible_temperature() -> Column:
    """Check whether ``temperature`` is a plausible air temperature in degrees Celsius; null for null input."""
    return col("temperature").between(*TEMPERATURE_RANGE)


def has_kelvin_temperature() -> Column:
    """Check whether ``temperature`` is plausible when interpreted as Kelvin; null for null input."""
    return (col("temperature") - KELVIN_OFFSET).between(*TEMPERATURE_RANGE)


def has_plausible_humidity() -> Column:
    """Check whether ``humidity`` is a valid percentage; null for null input."""
    return col("humidity").between(*HUMIDITY_RANGE)


def plausible_humidity() -> Column:
    """Return ``humidity`` if it is a valid percentage, otherwise null."""
    return when(has_plausible_humidity(), col("humidity"))


def is_placeholder() -> Column:
    """Check whether a reading has the placeholder values, the only way to detect one once published. Never null."""
    return (
        col("city_name").eqNullSafe(PLACEHOLDER_CITY)
        & col("temperature").eqNullSafe(PLACEHOLDER_TEMPERATURE)
        & col("humidity").eqNullSafe(PLACEHOLDER_HUMIDITY)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
