"""Column expressions for wall-clock times and instants.

Readings store local time as a string with no UTC offset, which parses to a *wall-clock time* (``timestamp_ntz``).
Brokers and pollers record *instants* (``timestamp``). Nothing here depends on the session time zone, which
rules out ``date_trunc`` and ``date_format``: both shift wall-clock times that fall in that zone's DST gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    floor,
    from_utc_timestamp,
    get_json_object,
    lit,
    to_json,
    unix_seconds,
    when,
)

DEFAULT_ZONE = "Africa/Casablanca"
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_WALL_CLOCK_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = datetime(1970, 1, 1)


def wall_clock_literal(wall_clock: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{wall_clock.isoformat(sep=' ')}'")


def parse_clock(text: Column) -> Column:
    """Parse a wall-clock time, returning null unless it is valid and matches ``WALL_CLOCK_FORMAT`` exactly."""
    return when(text.rlike(_WALL_CLOCK_REGEX), text.try_cast("timestamp_ntz"))


def wall_clock_to_seconds(wall_clock: Column) -> Column:
    """Convert a wall-clock time to seconds since 1970-01-01 00:00:00, treating every day as 86,400 seconds."""
    return (wall_clock - wall_clock_literal(_EPOCH)).cast("bigint")


def wall_clock_from_seconds(seconds: Column) -> Column:
    """Convert seconds back to a wall-clock time; the inverse of ``wall_clock_to_seconds``."""
    return wall_clock_literal(_EPOCH) + seconds.cast("interval second")


def wall_clock_bucket(wall_clock: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket, such as an hour or a day, that contains a wall-clock time."""
    return floor(wall_clock_to_seconds(wall_clock) / bucket_seconds)


def utc_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width UTC bucket that contains an instant."""
    return floor(unix_seconds(instant) / bucket_seconds)


def local_seconds(instant: Column, zone: Column | str) -> Column:
    """Convert an instant to wall-clock seconds in ``zone``, truncating fractional seconds."""
    return unix_seconds(from_utc_timestamp(instant, zone))


def utc_offset_seconds(instant: Column, zone: Column | str) -> Column:
    """Return the zone's UTC offset in seconds at an instant, positive when ahead of UTC."""
    return local_seconds(instant, zone) - unix_seconds(instant)


def local_time_text(
    instant: Column, zone: Column | str = DEFAULT_ZONE, pattern: str = WALL_CLOCK_FORMAT
) -> Column:
    """Format an instant as local time in ``zone``. During a DST overlap, two instants map to the same string."""
    wall_clock = wall_clock_from_seconds(local_seconds(instant, zone))
    if pattern == WALL_CLOCK_FORMAT:
        return wall_clock.cast("string")
    return get_json_object(
        to_json(array(wall_clock), {"timestampNTZFormat": pattern}), "$[0]"
    )


def archive_date_text(time_text: Column) -> Column:
    """Format a time for the archive's fifth column, e.g. ``2024-04-11T10:00:00.000Z``; null if the time is invalid.

    Despite the ``Z`` suffix, the value is local time. The format is kept for compatibility with existing archives.
    """
    iso_text = concat(
        time_text.substr(1, 10), lit("T"), time_text.substr(12, 8), lit(".000Z")
    )
    return when(parse_clock(time_text).isNotNull(), iso_text)


def date_or_time_prefix(date_text: Column, time_text: Column) -> Column:
    """Return the display date: ``date_text`` unless null or empty, else the first ten characters of ``time_text``."""
    return when(date_text != "", date_text).otherwise(time_text.substr(1, 10))
