"""Build weather API request URLs from the poll list and audit it for entries that waste requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from skyledger.functions.names import DEFAULT_RULES, NameRule, strip_spaces
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.names import with_canonical_name
from skyledger.operators.responses import validate_fetches
from skyledger.operators.shaping import as_lookup
from skyledger.sources import tables
from skyledger.sources.weather_service import build_request_urls
from skyledger.sources.workspace import materialize


def poll_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL for every named city on the poll list, without the API key."""
    return build_request_urls(tables.poll_cities(spark, data_dir)).select(
        "city_id", "url"
    )


def audit_poll_list(
    cities: DataFrame, fetches: DataFrame, rules: Sequence[NameRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each entry's fetch counts, most frequently returned canonical city (``answered_as``) and ``verdict``.

    * ``never_fetched``: the entry has no fetches in the log.
    * ``failing``: most of its fetches fail, each adding a placeholder to the archive.
    * ``duplicate``: a non-failing entry with a lower ID (``duplicate_of``) already fetches the same city.
    * ``ok``: none of the above.
    """
    entry_stats = cities.select("city_id", "city_query").join(
        _get_most_common_answers(fetches, rules), "city_id", "left"
    )
    entries = materialize(entry_stats.fillna(0, ["fetches", "failures"]))
    is_failing = 2 * col("failures") > col("fetches")
    first_ids = (
        entries.filter(~is_failing)
        .groupBy("answered_as")
        .agg(F.min("city_id").alias("first_id"))
    )
    verdict = (
        when(col("fetches") == 0, "never_fetched")
        .when(is_failing, "failing")
        .when(col("first_id") < col("city_id"), "duplicate")
        .otherwise("ok")
    )
    return entries.join(as_lookup(first_ids), "answered_as", "left").select(
        *entries.columns,
        verdict.alias("verdict"),
        when(verdict == "duplicate", col("first_id")).alias("duplicate_of"),
    )


def poll_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag poll list entries that are never fetched, mostly fail, or duplicate another entry's city."""
    return audit_poll_list(
        tables.poll_cities(spark, data_dir), tables.api_responses(spark, data_dir)
    )


def _get_most_common_answers(
    fetches: DataFrame, rules: Sequence[NameRule]
) -> DataFrame:
    """Return each entry's fetch counts and most frequent non-blank response city, breaking ties by greatest name."""
    name = when(
        col("cause").isNull(), nullif(strip_spaces(col("answer.name")), lit(""))
    )
    counts_by_name = (
        validate_fetches(fetches)
        .groupBy("city_id", name.alias("name"))
        .agg(count("*").alias("fetches"), count("cause").alias("failures"))
    )
    totals = {"fetches": F.sum("fetches"), "failures": F.sum("failures")}
    counts_by_city = (
        with_canonical_name(counts_by_name, "name", rules)
        .groupBy(
            "city_id",
            when(col("name").isNotNull(), col("canonical_name")).alias("answered_as"),
        )
        .agg(*(total.alias(column) for column, total in totals.items()))
        .withColumn("answers", when(col("answered_as").isNotNull(), col("fetches")))
    )
    most_common = greatest_per_key(
        counts_by_city, ["city_id"], ["answers", "answered_as"], **totals
    )
    return most_common.select("city_id", *totals, "answered_as")
