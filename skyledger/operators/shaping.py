"""Helpers for tuning the physical plan without changing query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when

_TASKS_PER_CORE = 3


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_cluster_size(df: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, so their count scales with cluster size rather than table size."""
    return df.coalesce(
        max(
            get_shuffle_partitions(df),
            _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a ``withColumn`` expression into the filter, which would parse each payload once per
    condition. Spark does not push filters on a generator's output below it, and exploding a single-element array
    has negligible cost. Filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, explode(array(expr)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter a DataFrame that is shared with another branch of the plan.

    With a plain ``where``, predicate pushdown and column pruning would cause the input to be scanned and parsed
    twice. A generator that references every column blocks both optimizations, so the branches reuse one shuffle.
    """
    filter_generator = explode(when(condition, array(F.hash(*df.columns))))
    return df.select("*", filter_generator).select(*df.columns)


def as_lookup(df: DataFrame) -> DataFrame:
    """Prepare an aggregate for joining to a DataFrame whose join key may be skewed.

    Spark broadcasts the aggregate if it is small enough. Otherwise both sides are shuffled and AQE splits the
    skewed partition, but only if neither side reuses an existing partitioning, as an aggregate on the join key
    would. Rebalancing the small side discards that partitioning.
    """
    return df.hint("rebalance")
