"""Fetch the current weather for a table of cities from an HTTP service, in parallel tasks."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    timestamp_micros,
    url_encode,
    xxhash64,
)

DEFAULT_ENDPOINT = "https://api.weather.example/current"
# Cities to poll when no poll list is given.
DEFAULT_POLLED_CITIES = ("Rabat", "Casablanca", "Marrakech")

Transport = Callable[[str, float], tuple[int, str]]

_RATE_PER_TASK = 100
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error_text", pa.string()),
        ("fetched_ns", pa.int64()),
    ]
)
_FETCH_RESULT_SCHEMA = "city_id bigint, city_query string, http_status int, body string, error_text string, fetched_ns bigint"


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, even for HTTP errors. Raise if there is no response."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Weather API client. The access key is added in the task and kept out of columns, plans and stored responses."""

    access_key: str = field(repr=False)
    endpoint: str = DEFAULT_ENDPOINT
    key_parameter: str = "appid"
    timeout_seconds: float = 10.0
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("the weather service needs an access key")

    def ask(self, url: str) -> dict:
        """Send one request and return the result. Transport errors are recorded in the result, not raised."""
        try:
            authenticated_url = (
                f"{url}&{self.key_parameter}={quote_plus(self.access_key)}"
            )
            status, body = self.transport(authenticated_url, self.timeout_seconds)
            result = {"http_status": status, "body": self._without_key(body)}
        except (OSError, HTTPException) as error:
            result = {
                "error_text": self._without_key(f"{type(error).__name__}: {error}")
            }
        return {**result, "fetched_ns": time.time_ns()}

    def _without_key(self, text: str) -> str:
        return text.replace(quote_plus(self.access_key), "***").replace(
            self.access_key, "***"
        )


def build_request_urls(
    cities: DataFrame, endpoint: str = DEFAULT_ENDPOINT
) -> DataFrame:
    """Build a form-encoded ``url`` requesting metric units for each row with a non-empty ``city_query``."""
    url = concat(lit(f"{endpoint}?q="), url_encode("city_query"), lit("&units=metric"))
    return cities.filter(col("city_query") != "").select(
        "city_id", "city_query", url.alias("url")
    )


def fetch_weather(
    cities: DataFrame, service: WeatherService, requests_per_second: float = 1.0
) -> DataFrame:
    """Return one fetch log row per listed city. Every action on the result resends the requests, so write it once.

    The request rate determines the number of tasks, capped at a quarter of the cores. Each task sends requests at a
    fixed interval without waiting for earlier responses, so a slow response does not block other requests.
    """
    num_cores = cities.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(min(requests_per_second / _RATE_PER_TASK, num_cores / 4))
    requests = build_request_urls(cities, service.endpoint).repartition(num_tasks)
    return requests.mapInArrow(
        partial(_fetch_batches, service, num_tasks / requests_per_second),
        _FETCH_RESULT_SCHEMA,
    ).select(
        xxhash64("city_id", "fetched_ns").alias("fetch_id"),
        "city_id",
        "city_query",
        "http_status",
        "body",
        "error_text",
        timestamp_micros(expr("fetched_ns div 1000")).alias("fetched_at"),
    )


def _fetch_batches(
    service: WeatherService, pause: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        futures = []
        with ThreadPoolExecutor(
            math.ceil(service.timeout_seconds * _RATE_PER_TASK)
        ) as pool:
            for url in batch["url"].to_pylist():
                time.sleep(pause if futures else 0)
                futures.append(pool.submit(service.ask, url))
        responses = pa.RecordBatch.from_pylist(
            [future.result() for future in futures], _RESPONSE_ARROW_SCHEMA
        )
        cities = batch.select(["city_id", "city_query"])
        yield pa.record_batch(
            cities.columns + responses.columns,
            names=cities.column_names + responses.column_names,
        )
