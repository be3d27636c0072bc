import glob
import io
import time
import urllib.error
import urllib.request
from datetime import datetime

import pytest

from skyledger.operators.messages import decode_messages
from skyledger.plans.ingest.observations import ObservationTable
from skyledger.schemas import POLL_CITY_SCHEMA
from skyledger.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from skyledger.sources.weather_service import WeatherService, fetch_weather, http_get
from skyledger.streaming.poller import Poller, publish_fetches
from skyledger.streaming.send_log import FetchLog, SendLog
from tests.builders import START_TIME, make_fetch_log, make_df, make_response
from tests.comparison import assert_same_rows, get_physical_plan

# Dummy API key for these tests; not a real credential.
ACCESS_KEY = "not a/real key"
CITIES = [(1, "Marrakech"), (2, "Slow & Far"), (3, "Nowhere"), (4, ""), (5, None)]


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def make_fake_service() -> WeatherService:
    body = make_response("Marrakesh", 26.0, 30)

    def transport(url, timeout_seconds):
        assert (
            url.endswith("&units=metric&appid=not+a%2Freal+key")
            and timeout_seconds == 10
        )
        if "q=Slow+%26+Far&" in url:
            raise TimeoutError(f"no answer from {url}")
        return (200, body) if "q=Marrakech&" in url else (404, f"nothing at {url}")

    return WeatherService(ACCESS_KEY, transport=transport)


def read_published_messages(spark, topic):
    return decode_messages(topic.read(spark)).select(
        "city_name", "temperature", "humidity"
    )


def test_each_poll_cycle_publishes_reading_or_placeholder_per_named_city(
    spark, topic, tmp_path
):
    poller = Poller(
        make_df(spark, CITIES, POLL_CITY_SCHEMA),
        make_fake_service(),
        topic,
        str(tmp_path / "log"),
    )
    assert [poller.sweep(), poller.sweep()] == [(3, 2), (3, 2)]
    assert_same_rows(
        read_published_messages(spark, topic),
        [("Marrakesh", 26.0, 30)] * 2 + [("Rabat", 25.0, 50)] * 4,
    )
    assert poller.fetch_log().select("fetch_id").distinct().count() == 6
    assert (
        topic.read(spark).select("partition_no", "msg_offset").distinct().count() == 6
    )


def test_poller_runs_until_stopped(spark, topic, tmp_path):
    query = Poller(
        make_df(spark, CITIES[:1], POLL_CITY_SCHEMA),
        make_fake_service(),
        topic,
        str(tmp_path / "log"),
    ).start()
    deadline = time.monotonic() + 120
    try:
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert read_published_messages(spark, topic).count() >= 2


def test_api_key_is_required_and_not_leaked(spark):
    with pytest.raises(ValueError, match="access key"):
        WeatherService("")
    log_df = fetch_weather(
        make_df(spark, CITIES, POLL_CITY_SCHEMA), make_fake_service()
    )
    combined_output = f"{log_df.collect()} {get_physical_plan(log_df, 'extended')} {make_fake_service()}"
    assert "TimeoutError" in combined_output and "real" not in combined_output


def test_requests_follow_rate_limit_regardless_of_response_latency(spark):
    def slow_transport(url, timeout_seconds):
        time.sleep(2)
        return 404, ""

    log_df = fetch_weather(
        make_df(spark, CITIES, POLL_CITY_SCHEMA),
        WeatherService(ACCESS_KEY, transport=slow_transport),
        2,
    )
    fetch_times = sorted(row.fetched_at.timestamp() for row in log_df.collect())
    assert [
        later - earlier for earlier, later in zip(fetch_times, fetch_times[1:])
    ] == pytest.approx([0.5, 0.5], abs=0.2)


def test_readings_are_published_while_earlier_request_is_in_flight(
    spark, topic, tmp_path
):
    def transport(
        url, timeout_seconds, topic_dir=topic.path, body=make_response("Answered")
    ):
        deadline = time.monotonic() + 60
        while "q=Marrakech&" in url and not glob.glob(f"{topic_dir}/part-*"):
            if time.monotonic() > deadline:
                raise TimeoutError("nothing was published meanwhile")
            time.sleep(0.05)
        return 200, body

    service = WeatherService(ACCESS_KEY, transport=transport)
    assert Poller(
        make_df(spark, CITIES[:2], POLL_CITY_SCHEMA),
        service,
        topic,
        str(tmp_path / "log"),
    ).sweep() == (2, 0)


def test_chunked_polling_fetches_each_city_once(spark, topic, tmp_path):
    cities_df = make_df(
        spark,
        [(city_id, f"Town {city_id}") for city_id in range(250)],
        POLL_CITY_SCHEMA,
    )
    log_dir = tmp_path / "log"
    poller = Poller(
        cities_df,
        make_fake_service(),
        topic,
        str(log_dir),
        requests_per_second=400,
        chunk_seconds=0.25,
    )
    assert poller.sweep() == (250, 250) and len(list(log_dir.iterdir())) == 3
    assert_same_rows(poller.fetch_log().select("city_id"), cities_df.select("city_id"))


def test_fetches_are_published_incrementally_with_sequence_numbers(
    spark, topic, tmp_path
):
    log_df = make_fetch_log(
        spark,
        [(200, make_response("First")), (None, None), (200, make_response("Third"))],
    )
    fetch_log = FetchLog(str(tmp_path / "log"))
    for predicate, expected_total in [
        ("fetch_id < 2", 2),
        ("fetch_id = 2", 3),
        ("false", 3),
    ]:
        fetch_log.append(log_df.filter(predicate))
        sent_df = SendLog(spark, topic, str(tmp_path / "sent")).drain(
            fetch_log.stream(spark)
        )
        assert (
            read_published_messages(spark, topic).count()
            == sent_df.count()
            == expected_total
        )
    assert_same_rows(
        sent_df.select("message_no", "city_name"),
        [(1, "First"), (2, "Rabat"), (3, "Third")],
    )


def test_observation_upsert_is_idempotent_and_takes_all_fields_from_latest_response(
    spark, tmp_path
):
    bodies = [
        make_response("Fès", dt=60, wind={"speed": 1}, weather=[{"main": "Rain"}]),
        make_response(
            "Fès",
            21.0,
            47.5,
            dt=60,
            wind={"speed": "1"},
            weather=[{"main": "Clear"}, {"main": "Mist"}],
        ),
        make_response(7, dt=60),
        make_response("Fès", dt=60.0),
    ]
    log_df = make_fetch_log(spark, [(200, body) for body in bodies])
    table = ObservationTable(spark, str(tmp_path))
    assert [
        table.load(log_df.filter("fetch_id > 0")),
        table.load(log_df),
        table.load(log_df),
    ] == [1, 1, 0]
    expected = (
        "Fès",
        datetime(1970, 1, 1, 0, 1),
        None,
        None,
        21.0,
        None,
        None,
        None,
        "Clear",
        2,
    )
    assert_same_rows(table.read().drop("first_fetched_at"), [expected])
    assert table.store.snapshot().number == 2


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://api.weather.example/current", 10) == (429, "slow down")


def test_failed_fetches_are_quarantined_with_response_body(spark, topic, tmp_path):
    log_df = make_fetch_log(spark, [(200, make_response("Fès")), (503, "<html>")])
    quarantine_dir = str(tmp_path / "quarantine")
    assert publish_fetches(log_df, topic, "Asia/Kolkata", quarantine_dir) == (1, 1)
    sent_df = decode_messages(topic.read(spark)).select("city_name", "creation_time")
    assert_same_rows(sent_df, [("Fès", "2024-04-15 15:30:00")])
    assert_same_rows(
        spark.read.parquet(quarantine_dir).select("body", "cause"),
        [("<html>", "server_error")],
    )


def test_open_topic_parses_uris():
    assert open_topic("kafka://one:9092,two:9092/readings") == KafkaTopic(
        "one:9092,two:9092", "readings"
    )
    assert open_topic("kafka://one:9092/readings?minPartitions=64").options == {
        "minPartitions": "64"
    }
    assert open_topic("hdfs:///topics/readings") == FolderTopic(
        "hdfs:///topics/readings"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_kafka_options():
    kafka_topic = KafkaTopic("one:9092", "readings", {"minPartitions": "64"})
    common_options = {"kafka.bootstrap.servers": "one:9092", "minPartitions": "64"}
    assert kafka_topic.sink_options() == common_options | {"topic": "readings"}
    assert kafka_topic.source_options("latest") == common_options | {
        "subscribe": "readings",
        "startingOffsets": "latest",
    }
    assert (
        kafka_topic.source_options(START_TIME)["startingTimestamp"] == "1713175200000"
    )


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    records_df = make_df(
        spark, [(None, b"{}", "readings", 3, 17, START_TIME, 1)], schema
    )
    assert_same_rows(
        from_kafka_records(records_df), [(datetime(2024, 4, 15, 10), 3, 17, b"{}")]
    )
