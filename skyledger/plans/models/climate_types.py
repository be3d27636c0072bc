"""Cluster cities with similar weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, stddev_pop

from skyledger.functions.measures import (
    has_plausible_humidity,
    has_plausible_temperature,
)
from skyledger.operators.clustering import with_cluster
from skyledger.sources import tables

FEATURES = ("mean_temperature", "stddev_temperature", "mean_humidity")


def cluster_cities(
    archive: DataFrame, num_clusters: int = 4, min_readings: int = 100
) -> DataFrame:
    """Return the features and cluster of each city with enough plausible readings; cluster 0 is the coldest."""
    city_stats = (
        archive.filter(
            col("city_name").isNotNull()
            & has_plausible_temperature()
            & has_plausible_humidity()
        )
        .groupBy("city_name")
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("mean_temperature"),
            stddev_pop("temperature").alias("stddev_temperature"),
            avg("humidity").alias("mean_humidity"),
        )
    )
    return with_cluster(
        city_stats.filter(col("readings") >= min_readings).drop("readings"),
        FEATURES,
        num_clusters,
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's cities into four climate types."""
    return cluster_cities(tables.stored_readings(spark, data_dir))
