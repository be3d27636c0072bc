"""Live state built by replaying the retained topic."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import tables
from skyledger.sources.topics import replay_topic, open_retained_topic
from skyledger.streaming.health import FeedHealth
from skyledger.streaming.live_state import (
    CurrentWeather,
    LiveSnapshot,
    LiveTail,
    RecentPerCity,
)
from skyledger.streaming.running import DRAIN_TRIGGER, await_all

TAIL_START_TIME = datetime(2024, 4, 16, tzinfo=timezone.utc)


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a consistent snapshot of the latest reading per city, the 200 most recent readings and the counters."""
    return LiveSnapshot(spark).drain(replay_topic(spark, data_dir))


def live_tail_latest(
    spark: SparkSession, data_dir: str, start_time: datetime = TAIL_START_TIME
) -> DataFrame:
    """Return the latest reading per city for a consumer that starts at ``start_time`` and skips the backlog."""
    tail = LiveTail(spark, open_retained_topic(spark, data_dir))
    await_all([tail.start(DRAIN_TRIGGER, start_time)])
    return tail.read()


def live_recent_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent readings for each city."""
    return RecentPerCity(spark).drain(replay_topic(spark, data_dir))


def live_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's liveness, accepted and dropped message counts, and last message time."""
    health = FeedHealth(spark)
    health.supervise(open_retained_topic(spark, data_dir), DRAIN_TRIGGER)
    return health.read()


def latest_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a current-weather table from the archive, upsert readings from the topic, and return the table."""
    current_weather = CurrentWeather(spark)
    current_weather.seed(tables.read_repartitioned_readings(spark, data_dir))
    return current_weather.drain(replay_topic(spark, data_dir))
