"""Iterative sigma clipping: remove outliers per key until none remain.

Clipping runs on a per-key histogram, so duplicate values are aggregated before the shuffle. Sensors have a fixed
resolution, which keeps nearly every histogram small enough to process in a single task. Keys with larger
histograms run the same algorithm as a sequence of distributed aggregations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    least,
    pmod,
    sqrt,
    xxhash64,
)

from skyledger.operators.shaping import get_shuffle_partitions
from skyledger.schemas import column_names
from skyledger.sources.workspace import stage_as_parquet

MAX_VALUES_PER_TASK = 1_000_000

_VALUES_PER_BUCKET = 100_000
_BUCKETS_PER_TASK = 8
# Histogram sizes only select between two exact methods, so a cheap approximation is sufficient.
_SIZE_ERROR = 0.15
# Floating-point tolerance, so that a value exactly on the threshold is kept.
_TOLERANCE = 1e-9
_RESULT_SCHEMA = "key string, kept bigint, discarded bigint, mean double, stddev double"


def sigma_clip(
    samples: DataFrame,
    num_stddevs: float = 3.0,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip a two-column DataFrame of string keys and finite values.

    Returns the ``kept`` and ``discarded`` row counts per ``key``, with the ``mean`` and population ``stddev`` of the
    kept values. Each iteration discards all values more than ``num_stddevs`` standard deviations from the mean of
    the remaining values.
    """
    samples = samples.toDF("key", "value")
    sizes = samples.groupBy("key").agg(
        approx_count_distinct("value", _SIZE_ERROR).alias("values")
    )
    total_size, max_size = sizes.agg(F.sum("values"), F.max("values")).first()
    num_buckets = max(
        (total_size or 0) // _VALUES_PER_BUCKET,
        _BUCKETS_PER_TASK * get_shuffle_partitions(samples),
    )
    if (max_size or 0) <= max_values_per_task:
        return _clip_by_bucket(_build_histogram(samples), num_stddevs, num_buckets)
    large_keys = stage_as_parquet(
        sizes.filter(col("values") > max_values_per_task).select("key")
    )
    return _clip_by_bucket(
        _build_histogram(samples.join(large_keys, "key", "left_anti")),
        num_stddevs,
        num_buckets,
    ).unionByName(
        _clip_distributed(
            stage_as_parquet(
                _build_histogram(samples.join(large_keys, "key", "left_semi"))
            ),
            num_stddevs,
        )
    )


def _build_histogram(samples: DataFrame) -> DataFrame:
    return samples.groupBy("key", "value").agg(count("*").alias("weight"))


def _clip_by_bucket(
    histogram: DataFrame, num_stddevs: float, num_buckets: int
) -> DataFrame:
    """Clip keys in hash buckets, since the overhead of one Python call per key would outweigh the computation."""

    def clip(bucket: pa.Table) -> pa.Table:
        return _clip_bucket(bucket, num_stddevs)

    bucketed = histogram.withColumn("bundle", pmod(xxhash64("key"), num_buckets))
    return bucketed.groupBy("bundle").applyInArrow(clip, _RESULT_SCHEMA)


def _clip_bucket(histogram: pa.Table, num_stddevs: float) -> pa.Table:
    ordered = histogram.sort_by("value")
    keys = ordered["key"].combine_chunks().dictionary_encode()
    key_ids = keys.indices.to_numpy()
    values = ordered["value"].to_numpy()
    weights = ordered["weight"].to_numpy()
    total_counts = np.bincount(key_ids, weights).astype("int64")
    while True:
        kept_counts = np.bincount(key_ids, weights).astype("int64")
        normalized_weights = weights / kept_counts[key_ids]
        mean = np.bincount(key_ids, normalized_weights * values)
        abs_deviation = np.where(weights > 0, np.abs(values - mean[key_ids]), 0.0)
        stddev = np.sqrt(np.bincount(key_ids, normalized_weights * abs_deviation**2))
        is_outlier = abs_deviation > num_stddevs * stddev[key_ids] + _TOLERANCE
        if not is_outlier.any():
            return pa.table(
                [
                    keys.dictionary,
                    kept_counts,
                    total_counts - kept_counts,
                    mean,
                    stddev,
                ],
                names=column_names(_RESULT_SCHEMA),
            )
        weights = np.where(is_outlier, 0, weights)


def _clip_distributed(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Clip large histograms using distributed aggregations.

    The remaining values always form a range, so each iteration only stores a key's ``low`` and ``high`` bounds.
    """
    value = col("value")
    weight = col("weight")
    mean = col("mean")
    threshold = num_stddevs * col("stddev") + _TOLERANCE
    initial_aggs = [
        F.sum(weight).alias("total"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    bounds = stage_as_parquet(histogram.groupBy("key").agg(*initial_aggs))
    while True:
        inliers = histogram.join(bounds, "key").filter(
            value.between(col("low"), col("high"))
        )
        means = stage_as_parquet(
            inliers.groupBy("key").agg(
                (F.sum(value * weight) / F.sum(weight)).alias("mean")
            )
        )
        stats = stage_as_parquet(
            inliers.join(means, "key")
            .groupBy("key", "total", "mean")
            .agg(
                F.sum(weight).alias("kept"),
                sqrt(
                    F.sum((value - mean) * (value - mean) * weight) / F.sum(weight)
                ).alias("stddev"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
            .withColumns(
                {
                    "low": greatest("least", mean - threshold),
                    "high": least("greatest", mean + threshold),
                }
            )
        )
        if stats.filter("least < low OR greatest > high").isEmpty():
            return stats.withColumn("discarded", col("total") - col("kept")).select(
                *column_names(_RESULT_SCHEMA)
            )
        bounds = stats.select("key", "total", "low", "high")
