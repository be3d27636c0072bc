"""Validate weather service responses and convert them to readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    get_json_object,
    json_object_keys,
    when,
)

from skyledger.functions.clock import DEFAULT_ZONE, local_time_text
from skyledger.functions.json_text import is_well_formed, parse_document
from skyledger.functions.measures import (
    PLACEHOLDER_CITY,
    PLACEHOLDER_HUMIDITY,
    PLACEHOLDER_TEMPERATURE,
)
from skyledger.operators.shaping import evaluate_once
from skyledger.schemas import RESPONSE_JSON_SCHEMA

NO_ANSWER = "no_answer"
CLIENT_ERROR = "client_error"
SERVER_ERROR = "server_error"
NOT_OBJECT = "not_object"
MISSING_KEY = "missing_key"


def validate_fetches(
    fetches: DataFrame, schema: str = RESPONSE_JSON_SCHEMA
) -> DataFrame:
    """Add ``answer``, the body parsed with ``schema``, and ``cause``, the first failure reason (null on success).

    A key with a null or wrongly typed value counts as present, so the fetch succeeds with a null in its reading.
    """
    parsed = evaluate_once(fetches, "document", parse_document(col("body"), schema))
    status = col("http_status")
    response = col("document.value")
    failure_reason = (
        when(status.isNull(), NO_ANSWER)
        .when(status.between(400, 499), CLIENT_ERROR)
        .when(status.between(500, 599), SERVER_ERROR)
        .when(
            ~is_well_formed(col("body"), col("document")) | response.isNull(),
            NOT_OBJECT,
        )
        .when(_has_missing_key(col("body"), response), MISSING_KEY)
    )
    return evaluate_once(parsed, "cause", failure_reason).select(
        *fetches.columns, response.alias("answer"), "cause"
    )


def to_readings(fetches: DataFrame, time_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the failure ``cause`` and the reading columns to each fetch. Failed fetches get placeholder values.

    The city name comes from the response, not the request. ``creation_time`` is the fetch time.
    """
    is_failed = col("cause").isNotNull()
    return validate_fetches(fetches).select(
        *fetches.columns,
        "cause",
        when(is_failed, PLACEHOLDER_CITY)
        .otherwise(col("answer.name"))
        .alias("city_name"),
        when(is_failed, PLACEHOLDER_TEMPERATURE)
        .otherwise(col("answer.main.temp"))
        .alias("temperature"),
        when(is_failed, PLACEHOLDER_HUMIDITY)
        .otherwise(col("answer.main.humidity"))
        .alias("humidity"),
        local_time_text(col("fetched_at"), time_zone).alias("creation_time"),
        is_failed.alias("is_placeholder"),
    )


def _has_missing_key(body: Column, response: Column) -> Column:
    """Check whether a required key is missing from the body.

    A missing key always parses as null, so the body is only re-parsed for the few rows with a null field.
    """

    def is_missing(parent: Column, parent_json: Column, key: str) -> Column:
        return parent[key].isNull() & ~array_contains(
            json_object_keys(parent_json), key
        )

    main = response["main"]
    main_json = get_json_object(body, "$.main")
    return (
        main.isNull()
        | is_missing(response, body, "name")
        | is_missing(main, main_json, "temp")
        | is_missing(main, main_json, "humidity")
    )
