"""Assign row numbers so that the sort order can be restored after rows are stored or sent."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from skyledger.operators.latest import get_top_rows
from skyledger.sources.workspace import materialize

# monotonically_increasing_id stores the position within the partition in this many low bits, below the partition ID.
_POSITION_BITS = 33


def with_global_rank(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a one-based row number in ascending order, to a DataFrame of any size.

    An unpartitioned window would move all rows into one task. Instead, rows are sorted globally and numbered within
    each partition, and only the partition sizes are collected to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("row_id", monotonically_increasing_id())
    )
    partition_id = shiftright("row_id", _POSITION_BITS).cast("int")
    position = col("row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return sorted_df.select(
        (lit(list(offsets))[partition_id] + position).alias("place"), *df.columns
    )


def rank_top_rows(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rows in descending ``order``, with a one-based row number as ``place``."""
    row_struct = struct(*order, *(name for name in df.columns if name not in order))
    ranking = get_top_rows(df, order, count).agg(
        sort_array(collect_list(row_struct), asc=False).alias("ranking")
    )
    indexed = ranking.select(posexplode("ranking").alias("index", "row"))
    return indexed.select((col("index") + 1).alias("place"), "row.*").select(
        "place", *df.columns
    )
