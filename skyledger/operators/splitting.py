"""Split a table by time so that it can be replayed as two batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    lit,
    sort_array,
    struct,
    unix_micros,
    xxhash64,
)

from skyledger.operators.latest import get_top_rows

_SAMPLE_SIZE = 101


def split_at_median_time(
    df: DataFrame, timestamp_col: str, *tie_breakers: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into an earlier and a later part at the approximate median of the timestamp and tie-breakers.

    Both parts are non-empty if there are at least two distinct sort keys.
    """
    sort_key = struct(unix_micros(timestamp_col), *tie_breakers)
    sample = get_top_rows(
        df.select(sort_key.alias("key"), xxhash64(sort_key).alias("draw")),
        ["draw"],
        _SAMPLE_SIZE,
    )
    keys = sample.agg(sort_array(collect_set("key"))).first()[0]
    if not keys:
        return df, df
    is_earlier = sort_key <= struct(*map(lit, keys[(len(keys) - 1) // 2])).cast(
        sample.schema["key"].dataType
    )
    return df.filter(is_earlier), df.filter(~is_earlier)
