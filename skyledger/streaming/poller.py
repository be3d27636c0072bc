"""Poll the weather service and publish the readings to the topic."""

import logging
import math
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.operators.messages import encode_readings
from skyledger.operators.ranking import with_global_rank
from skyledger.operators.responses import to_readings
from skyledger.schemas import FETCH_SCHEMA, column_names
from skyledger.sources.filesystem import escape_glob
from skyledger.sources.topics import Topic
from skyledger.sources.weather_service import (
    WeatherService,
    fetch_weather,
    build_request_urls,
)
from skyledger.sources.workspace import cached, new_folder, unique_name
from skyledger.streaming.running import IMMEDIATE_TRIGGER, with_trigger

QUARANTINED_FETCH_SCHEMA = f"{FETCH_SCHEMA}, cause string"

# Target duration of a polling cycle when no request rate is given. Matches the board's refresh interval.
SWEEP_SECONDS = 10.0
MIN_REQUESTS_PER_SECOND = 1.0

_log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    messages_sent: int
    fetches_failed: int


def publish_readings(readings: DataFrame, topic: Topic) -> PublishReport:
    """Publish one message per row of ``to_readings`` output, including placeholders."""
    metrics = Observation()
    observed_df = readings.observe(
        metrics, count("*").alias("sent"), count_if("is_placeholder").alias("failed")
    )
    topic.publish(encode_readings(observed_df))
    return _build_publish_report(metrics.get["sent"], metrics.get["failed"])


def publish_fetches(
    fetches: DataFrame,
    topic: Topic,
    zone: str = DEFAULT_ZONE,
    quarantine_folder: str | None = None,
) -> PublishReport:
    """Publish one message per fetch, timestamped in the given time zone.

    Failed fetches are published as placeholder readings. If ``quarantine_folder`` is set, they are appended there
    instead, with the failure cause and original response, and only successful fetches are published.
    """
    readings = to_readings(fetches, zone)
    is_failed = col("is_placeholder")
    if quarantine_folder is None:
        return publish_readings(readings, topic)
    with cached(readings.withColumn("body", when(is_failed, col("body")))) as cached_df:
        cached_df.filter(is_failed).select(
            *column_names(QUARANTINED_FETCH_SCHEMA)
        ).write.mode("append").parquet(quarantine_folder)
        topic.publish(encode_readings(cached_df.filter(~is_failed)))
        return _build_publish_report(
            *cached_df.agg(count_if(~is_failed), count_if(is_failed)).first()
        )


def _build_publish_report(sent: int, failed: int) -> PublishReport:
    _log.info("sent %d messages; %d fetches failed", sent, failed)
    return PublishReport(sent, failed)


class Poller:
    """Repeatedly polls the weather service for every configured city.

    Each polling cycle is split into chunks of ``chunk_seconds`` worth of requests. A chunk is published as soon as its
    responses arrive, while later chunks are in flight; at one request per second, readings are published individually.
    The default rate covers the full city list once per board refresh.

    A chunk's responses are persisted to the fetch log and published from there, so losing an executor never triggers
    a refetch that could return a different response for an already published city.
    """

    def __init__(
        self,
        cities: DataFrame,
        service: WeatherService,
        topic: Topic,
        log_folder: str,
        zone: str = DEFAULT_ZONE,
        quarantine_folder: str | None = None,
        requests_per_second: float | None = None,
        chunk_seconds: float = 1.0,
    ):
        self._spark = cities.sparkSession
        self._cities = cities
        self._service = service
        self._topic = topic
        self._log_folder = log_folder
        self._zone = zone
        self._quarantine_folder = quarantine_folder
        self._requests_per_second = requests_per_second
        self._chunk_seconds = chunk_seconds
        self._next_start = -math.inf
        self._pacing = threading.Lock()
        self._publishing = threading.Lock()

    def sweep(self) -> PublishReport:
        """Run one polling cycle: fetch every city once and publish the readings."""
        ranked_cities = self._numbered_cities()
        city_count = ranked_cities.count()
        rate = self._requests_per_second or max(
            city_count / SWEEP_SECONDS, MIN_REQUESTS_PER_SECOND
        )
        chunk_size = math.ceil(rate * self._chunk_seconds)

        def poll_chunk(offset: int) -> PublishReport:
            self._await_turn(min(chunk_size, city_count - offset) / rate)
            return self._poll(
                ranked_cities.filter(
                    col("place").between(offset + 1, offset + chunk_size)
                ),
                rate,
            )

        with ThreadPoolExecutor(
            2 + math.ceil(self._service.timeout_seconds * rate / chunk_size)
        ) as pool:
            reports = list(pool.map(poll_chunk, range(0, city_count, chunk_size)))
        return PublishReport(
            sum(sent for sent, _ in reports), sum(failed for _, failed in reports)
        )

    def start(self, trigger: str = IMMEDIATE_TRIGGER) -> StreamingQuery:
        """Run one polling cycle per trigger until the query is stopped."""
        ticks = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

        def on_tick(_tick: DataFrame, _batch_id: int) -> None:
            self.sweep()

        writer = ticks.writeStream.foreachBatch(on_tick).option(
            "checkpointLocation", new_folder(self._spark, "poller")
        )
        return with_trigger(writer, trigger).start()

    def fetch_log(self) -> DataFrame:
        """Return the logged responses from all polling cycles so far."""
        return self._spark.read.schema(FETCH_SCHEMA).parquet(
            escape_glob(self._log_folder), recursiveFileLookup=True
        )

    def _numbered_cities(self) -> DataFrame:
        """Return the cities to poll, with the ``place`` rank used to assign them to chunks."""
        return with_global_rank(
            build_request_urls(self._cities).drop("url"), ["city_id"]
        )

    def _await_turn(self, seconds: float) -> None:
        """Rate-limit chunks: wait for the previous chunk's time slot to end, then reserve the next ``seconds``."""
        with self._pacing:
            time.sleep(max(self._next_start - time.monotonic(), 0))
            self._next_start = time.monotonic() + seconds

    def _fetch(self, cities: DataFrame, rate: float) -> DataFrame:
        return fetch_weather(cities, self._service, rate)

    def _poll(self, cities: DataFrame, rate: float) -> PublishReport:
        path = f"{self._log_folder}/{unique_name('chunk')}"
        self._fetch(cities, rate).write.parquet(path)
        fetches = self._spark.read.schema(FETCH_SCHEMA).parquet(escape_glob(path))
        with self._publishing:
            return publish_fetches(
                fetches, self._topic, self._zone, self._quarantine_folder
            )
