"""Detect schema drift in producer payloads, including fields that the archive's fixed schema drops."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    count,
    date_from_unix_date,
    greatest,
    inline,
    size,
    when,
)

from skyledger.functions.clock import DAY, utc_bucket
from skyledger.functions.json_text import extract_member_types
from skyledger.operators.messages import decode_messages
from skyledger.operators.shaping import evaluate_once
from skyledger.sources import tables
from skyledger.sources.workspace import stage_as_parquet

# The fields of a reading and the value types that the archive accepts for each.
EXPECTED_FIELD_TYPES = {
    "CityName": ("text", "null"),
    "Temperature": ("integer", "decimal", "null"),
    "Humidity": ("integer", "null"),
    "CreationTime": ("text", "null"),
}


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count ``messages`` by UTC date, top-level field and value type, with their ``share`` of the daily total.

    Only payloads that are a single JSON object are counted, including empty objects. Duplicate keys use the last
    value. ``first_seen`` is the earliest occurrence of the field with that type across all dates.
    """
    valid_messages = decode_messages(messages).filter(col("defect").isNull())
    parsed = evaluate_once(
        valid_messages, "members", extract_member_types(col("payload").cast("string"))
    )
    utc_date = date_from_unix_date(utc_bucket(col("msg_time"), DAY)).alias("utc_date")
    # Append a null sentinel per message so that the same pass also computes the daily message totals.
    fields = parsed.select(
        utc_date,
        "msg_time",
        inline(array_append(_deduplicate_fields(col("members")), None)),
    )
    per_field = fields.groupBy(
        "utc_date", col("name").alias("field_name"), col("kind").alias("value_type")
    )
    counts = stage_as_parquet(
        per_field.agg(count("*").alias("messages"), F.min("msg_time").alias("earliest"))
    )

    name = col("field_name")
    dtype = col("value_type")
    totals = counts.filter(name.isNull()).select(
        "utc_date", col("messages").alias("total")
    )
    is_expected = greatest(
        *(
            (name == field) & dtype.isin(*types)
            for field, types in EXPECTED_FIELD_TYPES.items()
        )
    )
    return (
        counts.filter(name.isNotNull())
        .join(totals, "utc_date")
        .withColumn("share", col("messages") / col("total"))
        .withColumn(
            "first_seen", F.min("earliest").over(Window.partitionBy(name, dtype))
        )
        .withColumn("expected", is_expected)
        .drop("earliest", "total")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types found in the topic's messages each day."""
    return profile_fields(tables.topic_messages(spark, data_dir))


def _deduplicate_fields(members: Column) -> Column:
    names = members["name"]

    def is_last(member: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size(names)), member["name"])

    return when(
        size(array_distinct(names)) < size(names), F.filter(members, is_last)
    ).otherwise(members)
