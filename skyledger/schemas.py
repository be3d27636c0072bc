"""Explicit schemas for all inputs and outputs. Schema inference is never used."""

READING_SCHEMA = (
    "city_name string, temperature double, humidity int, creation_time string"
)
ARCHIVE_SCHEMA = f"{READING_SCHEMA}, creation_date string"

# The columns that define message arrival order.
ARRIVAL_SCHEMA = "msg_time timestamp, partition_no bigint, msg_offset bigint"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, payload binary"
LIVE_ROW_SCHEMA = f"{ARRIVAL_SCHEMA}, {ARCHIVE_SCHEMA}"

# JSON wire formats: the message payload and the API response fields that are used.
PAYLOAD_JSON_SCHEMA = "CityName string, Temperature double, Humidity int, CreationTime string, CreationDate string"
RESPONSE_JSON_SCHEMA = "name string, main struct<temp: double, humidity: int>"
GEO_RESPONSE_JSON_SCHEMA = (
    f"{RESPONSE_JSON_SCHEMA}, coord struct<lat: double, lon: double>"
)
# A string field would coerce JSON numbers to text; a variant preserves the original type.
OBSERVATION_JSON_SCHEMA = (
    "name variant, dt bigint, coord struct<lat: double, lon: double>, "
    "main struct<temp: double, humidity: int, pressure: int>, wind struct<speed: double>, weather variant"
)

FETCH_SCHEMA = (
    "fetch_id bigint, city_id bigint, city_query string, http_status int, "
    "body string, error_text string, fetched_at timestamp"
)
PACKED_FILE_SCHEMA = "file_name string, modified_at timestamp, file_text string"
POLL_CITY_SCHEMA = "city_id bigint, city_query string, display_zone string"
WATCHLIST_ENTRY_SCHEMA = "board_id bigint, slot int, city_name string"
NAME_RULE_SCHEMA = (
    "rule_no bigint, match_kind string, match_text string, canonical_name string"
)


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema, in order."""
    return tuple(field.split()[0] for field in schema.split(","))


READING_COLUMNS = column_names(READING_SCHEMA)
ARCHIVE_COLUMNS = column_names(ARCHIVE_SCHEMA)
ARRIVAL_COLUMNS = column_names(ARRIVAL_SCHEMA)
