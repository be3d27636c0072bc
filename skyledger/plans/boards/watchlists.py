"""Build boards and extracts for all users' watchlists at once. Entries are matched verbatim against canonical names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.names import DEFAULT_RULES, NameRule
from skyledger.operators.names import with_canonical_name
from skyledger.operators.shaping import as_lookup
from skyledger.plans.boards.newest import get_latest_per_canonical_name
from skyledger.sources import tables


def filter_watched_readings(
    readings_df: DataFrame,
    watchlists_df: DataFrame,
    rules: Sequence[NameRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return readings for cities on any watchlist, with canonical city names. The semi join never duplicates rows."""
    normalized_df = with_canonical_name(
        readings_df.filter(col("city_name").isNotNull()), rules=rules
    )
    renamed_df = normalized_df.withColumn("city_name", col("canonical_name")).select(
        *readings_df.columns
    )
    return renamed_df.join(
        as_lookup(watchlists_df.select("city_name").distinct()),
        "city_name",
        "left_semi",
    )


def watched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the cities on any watchlist."""
    return filter_watched_readings(
        tables.stored_readings(spark, data_dir), tables.read_watchlists(spark, data_dir)
    )


def build_boards(
    watchlists_df: DataFrame,
    readings_df: DataFrame,
    rules: Sequence[NameRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest reading for each city on each board. Repeated entries are deduplicated to the lowest slot."""
    slots_df = watchlists_df.groupBy("board_id", "city_name").agg(
        F.min("slot").alias("slot")
    )
    latest_df = get_latest_per_canonical_name(readings_df, rules).withColumnRenamed(
        "canonical_name", "city_name"
    )
    joined_df = slots_df.join(as_lookup(latest_df), "city_name")
    return joined_df.select(
        "board_id", "slot", "city_name", "creation_time", "humidity", "temperature"
    )


def watchlist_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every user's board from the full archive."""
    return build_boards(
        tables.read_watchlists(spark, data_dir),
        tables.read_repartitioned_readings(spark, data_dir),
    )
