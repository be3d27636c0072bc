"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct


def with_exclusive_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    shard: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over the group's preceding rows.

    Rows are ordered by ``shard`` and then by ``order``. A single window would move the whole group into one task.
    Here each window covers one shard's rows or one total per shard, so about ``sqrt(n)`` shards keep both small.
    """
    sharded_df = df.withColumn("shard", struct(*group_cols, shard.alias("number")))
    shard_totals = sharded_df.groupBy("shard").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(
        *(f"shard.{name}" for name in group_cols)
    ).orderBy("shard.number")
    offsets = shard_totals.withColumns(
        {name: _exclusive_prefix_sum(col(name), group_window) for name in values}
    )
    shard_window = Window.partitionBy("shard").orderBy(*order)
    prefix_sums = {
        name: col(name) + _exclusive_prefix_sum(value, shard_window)
        for name, value in values.items()
    }
    return sharded_df.join(offsets, "shard").withColumns(prefix_sums).drop("shard")


def _exclusive_prefix_sum(value: Column, window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
