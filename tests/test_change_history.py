"""Test SCD Type 2 history against a brute-force reference and check shuffle sizes. All readings are synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from skyledger.plans.upkeep.repeats import build_scd2_history
from skyledger.session import session_settings
from tests.builders import readings
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    get_shuffle_row_counts,
)

MIDNIGHT = datetime(1970, 1, 1)
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


def timestamp_at(seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_CONF])
@pytest.mark.parametrize("copies", [0, 1000])
def test_counts_repeated_polls_per_version_across_hot_key_slices(
    spark, copies, settings
):
    rng = random.Random(1)
    names = ["Rabat"] * 30 + ["rabat ", ""]
    states = [(20.0, 40)] * 12 + [(20.0, None), (None, 40), (None, None)]
    polls = [
        (rng.choice(names), timestamp_at(rng.randrange(-300, 300)), *rng.choice(states))
        for _ in range(2000)
    ]
    polls += [("Rabat", MIDNIGHT, 20.0, 40)] * copies
    expected = []
    sorted_polls = sorted(
        polls, key=lambda poll: [(value is not None, value) for value in poll]
    )
    for name, history in groupby(sorted_polls, key=lambda poll: poll[0]):
        runs = [
            (state, [poll[1] for poll in run])
            for state, run in groupby(history, key=lambda poll: poll[2:])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        for version, ((state, times), end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((name, version, *state, len(times), times[0], end_time))
    readings_df = readings(
        spark, [(name, *state, str(time)) for name, time, *state in polls]
    )
    with session_settings(spark, settings):
        assert_same_rows(build_scd2_history(readings_df), expected)


def test_tracks_special_floats_and_drops_readings_without_name_or_valid_timestamp(
    spark,
):
    min_time = datetime(1, 1, 1)
    max_time = datetime(9999, 12, 31, 23, 59, 59)
    invalid_rows = [
        (),
        (None, 20.0, 40, str(min_time)),
        ("Fès", 20.0, 40, None),
        ("Fès", 20.0, 40, "2024-02-30 00:00:00"),
    ]
    edge_cases = [
        (-0.0, min_time),
        (0.0, timestamp_at(0)),
        (math.nan, timestamp_at(1)),
        (math.nan, timestamp_at(2)),
        (math.inf, max_time),
    ]
    actual = build_scd2_history(
        readings(
            spark,
            invalid_rows
            + [("Fès", value, None, str(time)) for value, time in edge_cases],
        )
    ).toArrow()
    expected = [
        (1, 0.0, None, 2, min_time, timestamp_at(1)),
        (2, math.nan, None, 2, timestamp_at(1), max_time),
    ]
    expected.append((3, math.inf, None, 1, max_time, None))
    assert_same_rows(actual, [("Fès", *version) for version in expected])
    assert str(collect_sorted_rows(actual)[0][2]) == "0.0"
    assert_same_rows(build_scd2_history(readings(spark, [])), [])


def test_polls_are_shuffled_once(spark):
    rows = [
        (f"Town {i % 30}", float(i % 7), 40, str(timestamp_at(i))) for i in range(600)
    ]
    assert get_shuffle_row_counts(build_scd2_history(readings(spark, rows))) == [
        len(rows)
    ]


def test_hot_key_slice_boundaries_do_not_reshuffle_polls(spark):
    rows = [
        (f"Town {i % 30}" if i % 4 else "Rabat", 20.0, 40, str(timestamp_at(i)))
        for i in range(600)
    ]
    # The version and slice boundary computations read the same shuffle output.
    assert [
        count
        for count in get_shuffle_row_counts(build_scd2_history(readings(spark, rows)))
        if count > 300
    ] == [len(rows)] * 2


def test_skewed_duplicates_are_aggregated_before_shuffle(spark):
    rows = [("Rabat", 25.0, 50, str(MIDNIGHT))] * 3000 + [
        ("Fès", 20.0, 40, str(timestamp_at(seconds))) for seconds in range(50)
    ]
    assert (
        max(
            get_shuffle_row_counts(
                build_scd2_history(readings(spark, rows).coalesce(2))
            )
        )
        <= 52
    )
