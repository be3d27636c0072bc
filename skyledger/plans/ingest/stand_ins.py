"""Nearest-neighbour fallback readings for failed fetches, as an alternative to the placeholder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from skyledger.functions.clock import HOUR
from skyledger.functions.measures import has_plausible_temperature
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.nearest import find_nearest_recent_sites
from skyledger.operators.responses import validate_fetches
from skyledger.operators.timelines import Timeline, sample_for_skew, with_preceding_max
from skyledger.schemas import GEO_RESPONSE_JSON_SCHEMA
from skyledger.sources import tables
from skyledger.sources.workspace import stage_as_parquet


def find_fallback_readings(
    fetches: DataFrame, max_age_seconds: int = HOUR
) -> DataFrame:
    """For each failed fetch, return the reading of the nearest *donor* that is at most ``max_age_seconds`` older.

    A donor is a successful fetch with valid coordinates and a plausible temperature. A failed fetch uses the
    coordinates of its city's latest donor as of the fetch time. Distance ties, to the metre, go to the latest donor.
    The reading is null if there are no coordinates or no recent donor. Later fetches never change a result row.
    """
    outcomes = stage_as_parquet(_select_failures_and_donors(fetches))
    failures = outcomes.filter("failed").select(
        col("fetch_id").alias("query_id"), "city_id", "time"
    )
    donors = outcomes.filter(~col("failed"))

    located_failures = _asof_join_donors(
        failures, donors, ["city_id"], ["latitude", "longitude"]
    )
    queries = located_failures.select(
        "query_id", "time", "newest.latitude", "newest.longitude"
    )
    sites = find_nearest_recent_sites(
        stage_as_parquet(queries), donors, max_age_seconds * 1_000_000
    )
    candidates = _asof_join_donors(
        sites, donors, ["latitude", "longitude"], ["name", "temperature", "humidity"]
    )
    best_matches = greatest_per_key(
        candidates.select("query_id", "newest", "distance_km"), ["query_id"], ["newest"]
    )
    return failures.join(best_matches, "query_id", "left").select(
        col("query_id").alias("fetch_id"),
        "city_id",
        col("newest.fetch_id").alias("donor_fetch_id"),
        col("newest.name").alias("donor_name"),
        "newest.temperature",
        "newest.humidity",
        "distance_km",
    )


def failed_fetch_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed fetch, return the geographically nearest valid reading from the preceding hour."""
    return find_fallback_readings(tables.api_responses(spark, data_dir))


def _select_failures_and_donors(fetches: DataFrame) -> DataFrame:
    outcomes = validate_fetches(fetches, GEO_RESPONSE_JSON_SCHEMA).select(
        "fetch_id",
        "city_id",
        unix_micros("fetched_at").alias("time"),
        col("cause").isNotNull().alias("failed"),
        col("answer.coord.lat").alias("latitude"),
        col("answer.coord.lon").alias("longitude"),
        "answer.name",
        col("answer.main.temp").alias("temperature"),
        "answer.main.humidity",
    )
    has_valid_coordinates = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    return outcomes.filter(
        col("failed") | (has_valid_coordinates & has_plausible_temperature())
    )


def _asof_join_donors(
    queries: DataFrame,
    donors: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """As-of join on ``keys``: add the latest donor at or before each query as ``newest``; drop unmatched queries."""
    donor_rows = donors.select(
        *keys,
        "time",
        "fetch_id",
        struct("time", "fetch_id", *value_cols).alias("donor"),
    )
    combined = donor_rows.unionByName(queries, allowMissingColumns=True).dropna(
        subset=list(keys)
    )
    # Donors have a null query_id, so they sort before queries with the same timestamp.
    timeline = Timeline(keys, ["time", "query_id", "fetch_id"]).fitted(
        sample_for_skew(combined)
    )
    return with_preceding_max(combined, timeline, "donor", "newest").dropna(
        subset=["query_id", "newest"]
    )
