"""Query the latest archived readings, overall and per city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.names import DEFAULT_RULES, NameRule
from skyledger.operators.boards import unpivot_metrics
from skyledger.operators.latest import (
    DEFAULT_ROW_CAP,
    READING_SORT_COLUMNS,
    greatest_per_key,
    get_latest_per_name,
)
from skyledger.operators.names import with_canonical_name
from skyledger.operators.ranking import rank_top_rows, with_global_rank
from skyledger.schemas import ARCHIVE_COLUMNS, READING_COLUMNS
from skyledger.sources import tables
from skyledger.sources.catalog import read_archive_table, stored_readings_table


def newest_readings(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_ROW_CAP
) -> DataFrame:
    """Return the latest ``count`` archived readings across all cities (500 by default).

    Timestamps are compared as strings, so malformed values can rank first.
    """
    with stored_readings_table(spark, data_dir) as table:
        return rank_top_rows(
            read_archive_table(spark, table, count), READING_SORT_COLUMNS, count
        )


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived reading for each city name, ranked by name."""
    latest_df = get_latest_per_name(tables.read_repartitioned_readings(spark, data_dir))
    return with_global_rank(latest_df.select(*ARCHIVE_COLUMNS), ["city_name"])


def latest_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each city name's latest temperature and humidity into one row per metric, for a bar chart."""
    latest_df = get_latest_per_name(
        tables.read_repartitioned_readings(spark, data_dir).select(*READING_COLUMNS)
    )
    return unpivot_metrics(latest_df, "city_name")


def get_latest_per_canonical_name(
    readings_df: DataFrame, rules: Sequence[NameRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the latest reading for each canonical city name.

    ``spellings`` counts the city's name variants, and ``raw_name`` is the selected reading's original name.
    """
    normalized_df = with_canonical_name(
        get_latest_per_name(readings_df.select(*READING_COLUMNS)), rules=rules
    ).drop("rule_no")
    sort_columns = [name for name in READING_SORT_COLUMNS if name in READING_COLUMNS]
    return greatest_per_key(
        normalized_df, ["canonical_name"], sort_columns, spellings=F.count("*")
    ).select(
        "canonical_name",
        col("city_name").alias("raw_name"),
        "temperature",
        "humidity",
        "creation_time",
        "spellings",
    )


def latest_per_canonical_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived reading for each city across all of its name variants."""
    return get_latest_per_canonical_name(
        tables.read_repartitioned_readings(spark, data_dir)
    )
