"""Live views produce the same result regardless of micro-batch boundaries or when a failure occurs."""

import random
import shutil
from contextlib import closing
from datetime import timedelta
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from skyledger.operators import timelines
from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.sources import tables
from skyledger.sources.topics import FolderTopic, replay_topic
from skyledger.streaming.alerts import HeatAlerts, HistoryAnomalies
from skyledger.streaming.dashboard import Dashboard
from skyledger.streaming.health import FeedHealth
from skyledger.streaming.live_state import (
    CurrentWeather,
    LastArrivals,
    LiveBoard,
    LiveSnapshot,
    LiveTail,
    RecentPerCity,
)
from skyledger.streaming.running import IMMEDIATE_TRIGGER, DRAIN_TRIGGER
from skyledger.streaming.screening import MessageQuarantine, UniqueReadings
from skyledger.streaming.statistics import (
    HourlyCityStats,
    ReportingSessions,
    SlidingThroughput,
)
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    START_TIME,
    make_arrow_table,
    make_df,
    messages,
    to_parquet_bytes,
    payload,
)
from tests.comparison import assert_same_rows

EXACT_VIEWS = [
    CurrentWeather,
    FeedHealth,
    HeatAlerts,
    HistoryAnomalies,
    HourlyCityStats,
    LastArrivals,
    LiveBoard,
    LiveSnapshot,
    MessageQuarantine,
    RecentPerCity,
    ReportingSessions,
    SlidingThroughput,
    UniqueReadings,
]


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def inject_failure_after(view, method_name: str):
    """Patch the view to raise an error right after the given method runs."""
    original = getattr(view, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("lost the machine")

    setattr(view, method_name, call_then_fail)
    return view


@pytest.mark.parametrize("view_type", EXACT_VIEWS)
def test_result_is_unaffected_by_batching_and_replay(
    spark, awkward_dir, topic, tmp_path, monkeypatch, view_type
):
    def open_view(name: str):
        view = view_type(spark, str(tmp_path / name))
        if hasattr(view, "seed"):
            view.seed(tables.stored_readings(spark, awkward_dir))
        return view

    single_batch_df = open_view("whole").drain(replay_topic(spark, awkward_dir))
    monkeypatch.setattr(timelines, "PROBED_ROWS_PER_TASK", 20)
    sorted_messages = sorted(
        generate_edge_case_tables()["topic_messages"], key=lambda message: message[:3]
    )

    topic.deliver(make_df(spark, sorted_messages[:333], MESSAGE_SCHEMA))
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        inject_failure_after(open_view("parts"), "apply_batch").drain(
            topic.stream(spark)
        )
    topic.deliver(make_df(spark, sorted_messages[333:], MESSAGE_SCHEMA))
    assert_same_rows(open_view("parts").drain(topic.stream(spark)), single_batch_df)


@pytest.mark.parametrize(
    "view_type",
    [
        HeatAlerts,
        LastArrivals,
        LiveBoard,
        LiveSnapshot,
        RecentPerCity,
        ReportingSessions,
    ],
)
def test_handles_out_of_order_batches(spark, awkward_dir, view_type):
    file_topic = FolderTopic(
        tables.table_path(awkward_dir, "topic_messages"), bytes_per_batch=1
    )
    view = view_type(spark)
    assert_same_rows(
        view.drain(file_topic.stream(spark)),
        view_type(spark).drain(replay_topic(spark, awkward_dir)),
    )
    assert view.store.snapshot().notes["batch_id"] == 1


@pytest.mark.parametrize("view_type", [MessageQuarantine, UniqueReadings])
def test_uncommitted_batch_is_invisible_and_reprocessed(
    spark, topic, tmp_path, view_type
):
    topic.deliver(messages(spark, [payload(), payload(), b"oops"]))
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        inject_failure_after(view_type(spark, str(tmp_path / "view")), "merge").drain(
            topic.stream(spark)
        )
    view = view_type(spark, str(tmp_path / "view"))
    assert view.read().count() == 0
    assert view.drain(topic.stream(spark)).count() == 1


def test_messages_are_passed_or_quarantined_with_raw_payload(spark, topic):
    # The last payload is deliberately not UTF-8.
    topic.deliver(messages(spark, [payload(), payload(humidity=101), b"\xc3("]))
    view = MessageQuarantine(spark)
    rejected_df = view.drain(topic.stream(spark)).select("payload", "reason")
    assert_same_rows(
        rejected_df,
        [(payload(humidity=101), "bad_humidity"), (b"\xc3(", "undecodable")],
    )
    assert_same_rows(view.passed().select("msg_offset", "temperature"), [(0, 20.5)])


def test_alert_stays_open_between_thresholds_and_across_restarts(
    spark, topic, tmp_path
):
    def run_batch(temperatures, first_offset):
        topic.deliver(
            messages(
                spark,
                [payload(temperature=value) for value in temperatures],
                first_offset,
            )
        )
        alerts_df = HeatAlerts(spark, str(tmp_path / "alerts")).drain(
            topic.stream(spark)
        )
        return alerts_df.selectExpr(
            "msg_offset", "cleared_at IS NOT NULL", "peak_temperature"
        )

    assert_same_rows(run_batch([34.9, 35, 31, 38], 0), [(1, False, 38.0)])
    assert_same_rows(
        run_batch([36, 30, 34, 99, 37], 4), [(1, True, 38.0), (8, False, 37.0)]
    )


def test_late_message_from_lagging_partition_splits_alert(spark, topic):
    view = HeatAlerts(spark)
    for partition, points in enumerate([[(0, 36), (2, 37)], [(1, 20)]]):
        rows = [
            (
                START_TIME + timedelta(seconds=offset),
                partition,
                offset,
                payload("Fès", value),
            )
            for offset, value in points
        ]
        topic.deliver(make_df(spark, rows, MESSAGE_SCHEMA))
        alerts_df = view.drain(topic.stream(spark)).selectExpr(
            "msg_offset", "second(cleared_at)", "peak_temperature"
        )
    assert_same_rows(alerts_df, [(0, 1, 36.0), (2, None, 37.0)])


def test_alerts_are_independent_of_batch_overlap(spark, topic):
    rng, view = random.Random(0), HeatAlerts(spark)
    sent = [
        (
            START_TIME + timedelta(seconds=offset // 40),
            rng.randrange(3),
            offset,
            payload(str(rng.randrange(20)), temperature),
        )
        for offset, temperature in enumerate(
            rng.choices([20, 33, 35, 36, 37, 38, 39], k=900)
        )
    ]
    delivered = sorted(
        sent, key=lambda message: message[2] + rng.choice([0] * 30 + [60, 400])
    )
    for batch_id in range(9):
        view.apply_batch(
            view.prepare(
                make_df(spark, delivered[100 * batch_id :][:100], MESSAGE_SCHEMA)
            ),
            batch_id,
        )
    topic.deliver(make_df(spark, sent, MESSAGE_SCHEMA))
    assert_same_rows(view.read(), HeatAlerts(spark).drain(topic.stream(spark)))


def test_rejects_existing_tables_without_checkpoint(spark, topic, tmp_path):
    topic.deliver(messages(spark, [payload()]))
    LiveSnapshot(spark, str(tmp_path / "view")).drain(topic.stream(spark))
    shutil.copytree(
        tmp_path / "view", tmp_path / "reset", ignore=shutil.ignore_patterns("progress")
    )
    view = LiveSnapshot(spark, str(tmp_path / "reset"))
    with pytest.raises(RuntimeError, match="was reset or replaced"):
        view.supervise(topic)
    with pytest.raises(RuntimeError, match="was reset or replaced"):
        view.apply_batch(view.prepare(messages(spark, [payload("Fès")])), 0)


def test_dashboard_stays_up_and_recovers_from_read_error(spark, topic):
    def wait_for_state(predicate) -> tuple:
        rows = (board_df.first() for board_df in islice(refreshes, 300))
        row = next(row for row in rows if predicate(row))
        return row.feed_state, row.temperature, row.messages_seen, row.has_error

    next_batch = make_arrow_table(
        [(START_TIME + timedelta(hours=1), 0, 9, payload(temperature=2.0))],
        MESSAGE_SCHEMA,
    )
    with closing(
        Dashboard(spark, topic, refresh_seconds=0.1, retry_seconds=0.2).refreshes()
    ) as refreshes:
        assert wait_for_state(lambda row: True) == ("warming_up", None, 0, False)
        topic.deliver(
            messages(spark, [payload(temperature=1.0), payload("Unwatched"), b"oops"])
        )
        assert wait_for_state(lambda row: row.messages_seen == 2) == (
            "live",
            1.0,
            2,
            False,
        )
        # Write a corrupt file to trigger a read error, then replace it with a valid one.
        Path(topic.path, "later.parquet").write_bytes(
            bytes(len(to_parquet_bytes(next_batch)))
        )
        assert wait_for_state(lambda row: row.has_error) == ("live", 1.0, 2, True)
        Path(topic.path, "later.parquet").write_bytes(to_parquet_bytes(next_batch))
        assert wait_for_state(lambda row: not row.has_error) == ("live", 2.0, 3, False)
    assert spark.streams.active == []


def test_tail_skips_backlog_reuses_active_query_and_resets_on_restart(spark, topic):
    tail = LiveTail(spark, topic)
    topic.deliver(messages(spark, [payload("Backlog"), payload("Fès")]))
    query = tail.start(IMMEDIATE_TRIGGER, joined_at=START_TIME + timedelta(seconds=1))
    try:
        assert tail.start() is query
        query.processAllAvailable()
        assert [row.city_name for row in tail.read().collect()] == ["Fès"]
    finally:
        query.stop()
    tail.start(DRAIN_TRIGGER).awaitTermination()
    assert tail.read().collect() == []


def test_health_reports_startup_error_until_read_succeeds(spark, topic):
    class UnreachableTopic:
        def stream(self, session):
            return session.readStream.table("no_such_topic")

    health = FeedHealth(spark)
    with pytest.raises(AnalysisException):
        health.supervise(UnreachableTopic(), DRAIN_TRIGGER)
    row = health.read().first()
    assert (row.feed_state, row.messages_sent) == (
        "warming_up",
        0,
    ) and "no_such_topic" in row.consumer_error

    topic.deliver(messages(spark, [payload("Tangier")]))
    health.supervise(topic, DRAIN_TRIGGER)
    assert health.read().select(
        "feed_state", "messages_seen", "consumer_error"
    ).first() == ("warming_up", 1, None)


def test_health_reports_read_error_until_read_succeeds(spark, topic):
    topic.deliver(messages(spark, [payload()]).coalesce(1))
    (part_file,) = Path(topic.path).glob("part-*")
    original_bytes = part_file.read_bytes()
    health = FeedHealth(spark)
    # Corrupt the file to trigger a read error, then restore it.
    part_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        health.supervise(topic, DRAIN_TRIGGER)
    assert health.read().first().consumer_error is not None

    part_file.write_bytes(original_bytes)
    health.supervise(topic, DRAIN_TRIGGER)
    assert health.read().select(
        "feed_state", "messages_seen", "consumer_error"
    ).first() == ("live", 1, None)
