"""Serialize and deserialize topic messages. Every transformation supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    archive_date_text,
    date_or_time_prefix,
    local_time_text,
)
from skyledger.functions.csv_text import normalize_csv_text
from skyledger.functions.json_text import (
    encode_object,
    is_well_formed,
    parse_document,
    decode_utf8,
)
from skyledger.functions.measures import has_name
from skyledger.operators.shaping import evaluate_once
from skyledger.schemas import ARRIVAL_COLUMNS, PAYLOAD_JSON_SCHEMA

UNDECODABLE = "undecodable"
NOT_OBJECT = "not_object"


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading as a JSON ``payload``."""
    payload = encode_object(
        CityName=col("city_name"),
        Temperature=col("temperature"),
        Humidity=col("humidity"),
        CreationTime=col("creation_time"),
    )
    return readings.select(payload.alias("payload"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload and add the four reading fields, plus ``creation_date`` if present.

    No messages are dropped. Missing or wrongly typed fields are null. If the payload is not a JSON object, all
    fields are null and ``defect`` holds the reason: ``undecodable`` or ``not_object``.
    """
    payload = col("payload")
    is_json = col("is_json")
    value = col("document.value")
    parsed = evaluate_once(
        messages, "document", parse_document(decode_utf8(payload), PAYLOAD_JSON_SCHEMA)
    )
    return evaluate_once(
        parsed, "is_json", is_well_formed(payload.cast("string"), col("document"))
    ).select(
        *messages.columns,
        when(is_json, value["CityName"]).alias("city_name"),
        when(is_json, value["Temperature"]).alias("temperature"),
        when(is_json, value["Humidity"]).alias("humidity"),
        when(is_json, value["CreationTime"]).alias("creation_time"),
        when(is_json, value["CreationDate"]).alias("creation_date"),
        when(~is_json, UNDECODABLE).when(value.isNull(), NOT_OBJECT).alias("defect"),
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that have a city name."""
    return decode_messages(messages).filter(has_name())


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Convert every message, valid or not, to the five-column archive schema."""
    return decode_messages(messages).select(
        normalize_csv_text(col("city_name")).alias("city_name"),
        "temperature",
        "humidity",
        normalize_csv_text(col("creation_time")).alias("creation_time"),
        archive_date_text(col("creation_time")).alias("creation_date"),
    )


def to_live_rows(messages: DataFrame) -> DataFrame:
    """Convert valid messages to live view rows.

    A missing time defaults to an empty string, and a missing date is derived from the time.
    """
    time_text = coalesce("creation_time", lit(""))
    return decode_valid_messages(messages).select(
        *ARRIVAL_COLUMNS,
        "city_name",
        "temperature",
        "humidity",
        time_text.alias("creation_time"),
        date_or_time_prefix(col("creation_date"), time_text).alias("creation_date"),
    )


def received_at(time_zone: str = DEFAULT_ZONE) -> Column:
    """Return the time the topic received the message, formatted in the display time zone."""
    return local_time_text(col("msg_time"), time_zone).alias("received_at")
