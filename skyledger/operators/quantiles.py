"""Compute exact per-key quantiles from histograms.

Spark's ``percentile`` keeps all of a key's values on the heap. Here duplicate values are aggregated before the
shuffle, and ranks come from a running sum over the distinct values. Hot keys are range-partitioned by value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count_if, floor, posexplode, when

from skyledger.operators.timelines import Timeline, with_running_sums


def exact_quantiles(
    df: DataFrame,
    skew_sample: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Return an array of linearly interpolated quantiles per key for each column in ``probabilities``.

    ``skew_sample`` holds the input rows selected by ``sample_for_skew``. Values must be finite or null. Nulls are
    ignored, and ``<column>_count`` is the non-null count. Keys with only null values are omitted.
    """
    measures = list(probabilities)
    value_order = Timeline(keys, ["value"]).fitted(
        _build_histogram(skew_sample, keys, measures)
    )
    cumulative_counts = with_running_sums(
        _build_histogram(df, keys, measures), value_order, measures
    )
    return cumulative_counts.groupBy(*keys).agg(
        *(
            array(*(_quantile(name, p) for p in probabilities[name])).alias(name)
            for name in measures
        ),
        *(F.sum(name).alias(f"{name}_count") for name in measures),
    )


def _build_histogram(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count occurrences per key and ``value``, with one count column named after each measure."""
    values = array(*(col(name).cast("double") for name in measures))
    return (
        df.select(*keys, posexplode(values).alias("measure", "value"))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(
            *(
                count_if(col("measure") == index).alias(name)
                for index, name in enumerate(measures)
            )
        )
    )


def _quantile(measure: str, probability: float) -> Column:
    def value_at(index: Column) -> Column:
        return F.min(when(col(f"{measure}_so_far") > index, col("value")))

    position = when(col(measure) > 0, (col(f"{measure}_total") - 1) * probability)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
