"""Build a cleaned view of the archive for analysis. The raw archive retains every message, even invalid ones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, first, lower, percentile, when

from skyledger.functions.clock import DAY, DEFAULT_ZONE, wall_clock_bucket, utc_bucket
from skyledger.functions.measures import (
    KELVIN_OFFSET,
    has_kelvin_temperature,
    has_plausible_temperature,
    is_placeholder,
    plausible_humidity,
)
from skyledger.functions.names import DEFAULT_RULES, NameRule, strip_spaces
from skyledger.operators.names import with_canonical_name
from skyledger.operators.readings import with_event_time, with_utc_time
from skyledger.sources import tables

# A day is an outlier if its distance outside the quartiles exceeds both this many IQRs and this many days.
STRAY_RANGES, STRAY_DAYS = 3, 30


def clean_archive(
    archive: DataFrame,
    rules: Sequence[NameRule] = DEFAULT_RULES,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return one row per city and UTC timestamp, averaging the measurements of its distinct ``readings``.

    Canonical names that differ only in case are merged under the most frequent variant. Kelvin is converted to
    Celsius, and other out-of-range measurements are set to null. Placeholder rows are dropped, as are rows with no
    name, no valid local time in ``zone``, or no measurements.

    ``time_status`` is ``ok`` unless the timestamp is unreliable. ``stray`` marks outliers far from the rest of the
    archive, such as after a clock reset. ``ambiguous`` marks local times that occur twice in a DST overlap: the row
    uses the earlier instant and may combine readings from both.
    """
    celsius = when(has_plausible_temperature(), col("temperature")).when(
        has_kelvin_temperature(), col("temperature") - KELVIN_OFFSET
    )
    cleaned = (
        archive.filter(~is_placeholder())
        .withColumns({"temperature": celsius, "humidity": plausible_humidity()})
        .dropna(how="all", subset=["temperature", "humidity"])
    )
    utc_readings = with_utc_time(cleaned, zone).filter(col("utc_time").isNotNull())
    is_inlier = utc_bucket(col("utc_time"), DAY).between(
        *_get_inlier_day_range(archive)
    )
    time_status = when(is_inlier, col("time_status")).otherwise("stray")
    return (
        utc_readings.join(_map_spellings_to_cities(archive, rules), "city_name")
        .select(
            col("city").alias("city_name"),
            "utc_time",
            "time_status",
            "temperature",
            "humidity",
        )
        .distinct()
        .groupBy("city_name", "utc_time", time_status.alias("time_status"))
        .agg(
            avg("temperature").alias("temperature"),
            avg("humidity").alias("humidity"),
            count("*").alias("readings"),
        )
    )


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with canonical names, UTC times and fixed units, minus placeholders, bad rows and duplicates."""
    return clean_archive(tables.read_repartitioned_readings(spark, data_dir))


def _map_spellings_to_cities(
    archive: DataFrame, rules: Sequence[NameRule]
) -> DataFrame:
    """Map each non-blank ``city_name`` to ``city``, its most frequent canonical variant. Ties are broken by name."""
    counts = archive.groupBy("city_name").count()
    spellings = with_canonical_name(counts, rules=rules).filter(
        strip_spaces(col("city_name")) != ""
    )
    variants = spellings.withColumn(
        "count", F.sum("count").over(Window.partitionBy("canonical_name"))
    )
    frequency_window = Window.partitionBy(lower("canonical_name")).orderBy(
        desc("count"), "canonical_name"
    )
    return variants.select(
        "city_name", first("canonical_name").over(frequency_window).alias("city")
    )


def _get_inlier_day_range(archive: DataFrame) -> tuple[int, int]:
    """Return the inclusive range of non-outlier epoch days, using quartiles weighted by daily row counts."""
    day = wall_clock_bucket(col("event_time"), DAY).alias("day")
    daily_counts = with_event_time(archive).groupBy(day).count()
    q1, q3 = daily_counts.agg(percentile("day", [0.25, 0.75], col("count"))).first()[
        0
    ] or (0, 0)
    margin = max(STRAY_RANGES * (q3 - q1), STRAY_DAYS)
    return math.ceil(q1 - margin), math.floor(q3 + margin)
