"""Map spellings to cities using rules, fuzzy matching and weather API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from skyledger.functions.names import fold_name
from skyledger.operators.components import connected_components
from skyledger.operators.fuzzy import find_closest_matches
from skyledger.operators.names import apply_rule_table
from skyledger.operators.responses import validate_fetches
from skyledger.operators.shaping import as_lookup
from skyledger.sources import tables
from skyledger.sources.workspace import materialize


def count_spellings(readings: DataFrame) -> DataFrame:
    """Return each distinct city name, including null, as ``raw_name`` with its ``row_count``."""
    return readings.groupBy(col("city_name").alias("raw_name")).agg(
        count("*").alias("row_count")
    )


def canonical_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived spelling to its canonical name using the rule table."""
    spellings = count_spellings(tables.stored_readings(spark, data_dir))
    canonicalized = apply_rule_table(
        spellings, tables.name_rules(spark, data_dir), "raw_name"
    )
    return canonicalized.select("raw_name", "canonical_name", "rule_no", "row_count")


def suggest_names(entries: DataFrame, readings: DataFrame) -> DataFrame:
    """Suggest the closest archived name within edit distance 2, if any, for each watchlist name with no readings.

    Matching ignores case and padding. Ties are broken by highest reading count, then by name in ascending order.
    """
    spellings = (
        count_spellings(readings)
        .dropna()
        .withColumn("known", fold_name(col("raw_name")))
    )
    spellings = materialize(spellings)
    watched_names = (
        entries.select(col("city_name").alias("watched_name")).dropna().distinct()
    )
    unmatched = watched_names.join(
        spellings, col("watched_name") == col("raw_name"), "left_anti"
    )
    unmatched = materialize(
        unmatched.withColumn("wanted", fold_name(col("watched_name")))
    )

    tiebreaker = struct((-col("row_count")).alias("rarity"), "raw_name")
    candidates = spellings.groupBy("known").agg(F.min(tiebreaker))
    matches = find_closest_matches(unmatched.select("wanted").distinct(), candidates)
    return unmatched.join(as_lookup(matches), "wanted", "left").select(
        "watched_name", col("preference.raw_name").alias("suggestion"), "edit_distance"
    )


def watchlist_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely city name for each unmatched watchlist entry."""
    return suggest_names(
        tables.read_watchlists(spark, data_dir), tables.stored_readings(spark, data_dir)
    )


def group_aliases(fetches: DataFrame) -> DataFrame:
    """Group normalized names into connected components, linking each valid fetch's query and response names."""
    name_pairs = (
        validate_fetches(fetches)
        .filter(col("cause").isNull())
        .select("city_query", "answer.name")
        .distinct()
    )
    edges = name_pairs.select(
        fold_name(col("city_query")).alias("asked"),
        fold_name(col("name")).alias("answered"),
    )
    members = connected_components(edges.filter("asked <> '' AND answered <> ''")).toDF(
        "alias_name", "group_name"
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return members.join(as_lookup(group_sizes), "group_name").select(
        "alias_name", "group_name", "group_size"
    )


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate alias groups from the fetch log, each named after its lexicographically smallest member."""
    return group_aliases(tables.api_responses(spark, data_dir))
