"""Select the latest row per key or the latest rows overall.

"Latest" has two meanings. Live views use *arrival* order; stored views use the maximum ``creation_time``,
compared as a string. Ties are broken by the remaining columns, with nulls sorting lowest, so results never
depend on input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

DEFAULT_ROW_CAP = 500
READING_SORT_COLUMNS = (
    "creation_time",
    "city_name",
    "temperature",
    "humidity",
    "creation_date",
)

_MAX_MERGED_ROWS = 10_000_000


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the greatest row by ``order`` for each key, along with any per-key aggregates given in ``totals``.

    This is an aggregation, so each task shuffles one row per key regardless of skew, and it also works on streams.
    An aggregate in ``totals`` replaces the column of the same name.
    """
    sort_cols = [name for name in order if name not in keys]
    other_cols = [
        name for name in rows.columns if name not in {*keys, *sort_cols, *totals}
    ]
    max_row = F.max(struct(*sort_cols, *other_cols)).alias("greatest")
    grouped = rows.groupBy(*keys).agg(
        max_row, *(expr.alias(name) for name, expr in totals.items())
    )
    return grouped.select(*keys, "greatest.*", *totals)


def get_latest_per_name(readings: DataFrame) -> DataFrame:
    """Return the latest stored reading for each non-null city name, without normalizing names."""
    order = [name for name in READING_SORT_COLUMNS if name in readings.columns]
    return greatest_per_key(
        readings.filter(col("city_name").isNotNull()), ["city_name"], order
    )


def get_top_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rows in descending ``order``, without a global sort.

    Each task keeps its own top rows, and a single task merges them. The input is only coalesced if that task would
    receive more than ten million rows, which takes 20,000 partitions at a board's default row cap.
    """
    return (
        rows.coalesce(1 + _MAX_MERGED_ROWS // max(count, 1))
        .orderBy(*map(desc, order))
        .limit(count)
    )


def get_latest_rows(readings: DataFrame, count: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Return the latest stored readings across all cities. Duplicates count towards the limit."""
    return get_top_rows(readings, READING_SORT_COLUMNS, count)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with the row number as ``place``.

    Spark applies the per-key limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)
