import pytest

from skyledger.functions.names import NameRule
from skyledger.operators.boards import Watchlist, unpivot_metrics
from skyledger.operators.latest import get_latest_rows
from skyledger.plans.boards.serving import serve_board
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.live_state import LiveBoard, LiveSnapshot
from tests.builders import messages, payload, readings
from tests.comparison import assert_same_rows

# In arrival order. Humidity doubles as a row ID: 5 arrives late, and 6 is a newer reading whose city alias sorts first.
READINGS = [
    ("Rabat", 20.5, 1, "2024-01-15 10:00:00"),
    ("Casablanca", 19.0, 2, "2024-01-15 10:00:01"),
    ("Marrakesh", 26.0, 3, "2024-01-15 10:00:02"),
    ("Rabat", 21.0, 4, "2024-01-15 10:00:03"),
    ("Rabat", 18.0, 5, "2024-01-15 09:00:00"),
    ("Marrakech", 27.5, 6, "2024-01-15 10:00:05"),
    ("Tangier", None, 7, "2024-01-15 10:00:06"),
    ("", 1.0, 8, "2024-01-15 10:00:07"),
]


@pytest.fixture
def topic(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.deliver(messages(spark, [payload(*row) for row in READINGS]))
    return topic


def collect_humidity_values(board_df):
    return [row.humidity for row in board_df.collect()]


@pytest.mark.parametrize(
    ("alias_winner", "rows"), [("spelling", [4, 2, 3]), ("newest", [4, 2, 6])]
)
def test_stored_board_selects_latest_by_event_time(spark, alias_winner, rows):
    assert (
        collect_humidity_values(
            Watchlist(alias_winner=alias_winner).stored_board(readings(spark, READINGS))
        )
        == rows
    )


@pytest.mark.parametrize(
    ("alias_winner", "rows"), [("spelling", [5, 2, 3]), ("newest", [5, 2, 6])]
)
def test_live_board_selects_latest_by_arrival_order(spark, topic, alias_winner, rows):
    assert (
        collect_humidity_values(
            LiveBoard(spark, watchlist=Watchlist(alias_winner=alias_winner)).drain(
                topic.stream(spark)
            )
        )
        == rows
    )


def test_row_limit_applies_before_watchlist_filter(spark):
    board_df = Watchlist().stored_board(get_latest_rows(readings(spark, READINGS), 3))
    assert_same_rows(
        board_df, [(3, "Marrakesh", "2024-01-15", "2024-01-15 10:00:05", 6, 27.5)]
    )


def test_watchlist_supports_custom_cities_order_and_name_rules(spark):
    watchlist = Watchlist(
        ["Tanger", "Oslo", "Marrakech"], [NameRule(1, "contains", "tang", "Tanger")]
    )
    board_df = watchlist.stored_board(readings(spark, READINGS))
    assert [(row.slot, row.city_name) for row in board_df.collect()] == [
        (1, "Tanger"),
        (3, "Marrakech"),
    ]
    expected_metrics = [
        (1, "Temperature", None),
        (1, "Humidity", 7.0),
        (3, "Temperature", 27.5),
        (3, "Humidity", 6.0),
    ]
    assert_same_rows(unpivot_metrics(board_df, "slot"), expected_metrics)


def test_snapshot_includes_latest_recent_and_status_sections(spark, topic):
    rows = (
        LiveSnapshot(spark, recent_rows=3)
        .drain(topic.stream(spark))
        .orderBy("section", "place")
        .collect()
    )
    assert [row.humidity for row in rows if row.section == "latest"] == [2, 6, 3, 5, 7]
    assert [row.humidity for row in rows if row.section == "recent"] == [7, 6, 5]
    assert (rows[-1].messages_seen, rows[-1].received_at) == (7, "2024-04-15 11:00:06")


@pytest.mark.parametrize(
    ("source", "live_rows", "served"),
    [
        ("auto", READINGS[:1], [("live", 1)]),
        ("auto", [], [("stored", 2)]),
        ("stored", READINGS[:1], [("stored", 2)]),
        ("live", [], []),
    ],
)
def test_serves_board_from_single_source(spark, source, live_rows, served):
    def make_board_loader(rows):
        return lambda: Watchlist().stored_board(readings(spark, rows))

    assert_same_rows(
        serve_board(
            source, make_board_loader(live_rows), make_board_loader(READINGS[1:2])
        ).select("origin", "humidity"),
        served,
    )
