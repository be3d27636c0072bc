"""Streaming statistics and alerts computed by replaying the retained topic."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import tables
from skyledger.sources.topics import replay_topic
from skyledger.streaming.alerts import HeatAlerts, HistoryAnomalies
from skyledger.streaming.statistics import (
    FrequentCities,
    HourlyCityStats,
    ReportingSessions,
    SlidingThroughput,
)


def stream_hourly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and humidity per city and hour, including late-arriving readings."""
    return HourlyCityStats(spark).drain(replay_topic(spark, data_dir))


def stream_sliding_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, accepted and placeholder messages over a one-hour window that slides every 15 minutes."""
    return SlidingThroughput(spark).drain(replay_topic(spark, data_dir))


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's readings into sessions separated by gaps of more than four hours."""
    return ReportingSessions(spark).drain(replay_topic(spark, data_dir))


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for at least 1% of messages (heavy hitters), using bounded memory."""
    return FrequentCities(spark).drain(replay_topic(spark, data_dir))


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat alerts, raised at 35 degrees and cleared at 30, including those still open."""
    return HeatAlerts(spark).drain(replay_topic(spark, data_dir))


def stream_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose temperature is far from the historical baseline for that city and hour."""
    anomalies = HistoryAnomalies(spark)
    anomalies.seed(tables.stored_readings(spark, data_dir))
    return anomalies.drain(replay_topic(spark, data_dir))
