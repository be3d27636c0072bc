"""Test the rolling window against a brute-force reference and check its shuffle volume. All readings are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pytest

from skyledger.functions.clock import DAY, HOUR
from skyledger.plans.climate.series import compute_rolling_temperature
from skyledger.session import session_settings
from tests.builders import readings
from tests.comparison import assert_same_rows, get_shuffle_row_counts

MIDNIGHT = datetime(1970, 1, 1)


def timestamp_at(seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


@pytest.mark.parametrize("window", [1, HOUR, DAY])
def test_windows_cross_block_and_span_boundaries_including_before_epoch(spark, window):
    rng = random.Random(1)
    timestamps = [
        block * window + offset
        for block in range(-8, 9)
        for offset in (-1, 0, 1, window // 2)
    ]
    counts = {"Rabat": 200, "rabat ": 30, "": 6}
    points = [
        (name, rng.choice(timestamps), rng.uniform(-90, 60))
        for name in counts
        for _ in range(counts[name])
    ]
    points += points[::5]
    expected = []
    for city, end in {point[:2] for point in points}:
        values = [
            value
            for name, ts, value in points
            if name == city and end - window < ts <= end
        ]
        expected.append(
            (
                city,
                timestamp_at(end),
                len(values),
                min(values),
                max(values),
                sum(values) / len(values),
            )
        )
    archive_df = readings(
        spark,
        [(name, value, None, str(timestamp_at(ts))) for name, ts, value in points],
    )
    assert_same_rows(compute_rolling_temperature(archive_df, window), expected)


def test_drops_invalid_readings_and_keeps_min_and_max_timestamps(spark):
    ts = str(MIDNIGHT)
    bounds = [datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
    invalid_rows = [
        (),
        (None, 20.0, 40, ts),
        ("Fès", 20.0, 40, None),
        ("Fès", 20.0, 40, "2024-02-30 00:00:00"),
    ]
    invalid_rows += [
        ("Fès", temperature, 40, ts)
        for temperature in (None, math.nan, math.inf, -999.0)
    ]
    archive_df = readings(
        spark, invalid_rows + [("Fès", 5.0, None, str(bound)) for bound in bounds]
    )
    assert_same_rows(
        compute_rolling_temperature(archive_df),
        [("Fès", bound, 1, 5.0, 5.0, 5.0) for bound in bounds],
    )
    assert_same_rows(compute_rolling_temperature(readings(spark, [])), [])


def test_most_rows_are_not_replicated_in_window_shuffle(spark):
    rows = [
        ("Fès", 20.0, 40, str(timestamp_at(hour * HOUR))) for hour in range(12 * 24)
    ]
    window_row_count, agg_row_count = get_shuffle_row_counts(
        compute_rolling_temperature(readings(spark, rows))
    )
    assert agg_row_count == len(rows) and window_row_count < 1.5 * len(rows)


def test_span_is_not_split_when_it_exceeds_advisory_partition_size(spark):
    archive_df = readings(
        spark,
        [("Rabat", 20.0, 40, str(timestamp_at(minute * 60))) for minute in range(2000)],
    )
    expected = [
        ("Rabat", timestamp_at(minute * 60), min(minute + 1, 1440), 20.0, 20.0, 20.0)
        for minute in range(2000)
    ]
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        assert_same_rows(compute_rolling_temperature(archive_df), expected)


def test_readings_in_same_second_are_preaggregated_before_shuffle(spark):
    archive_df = readings(
        spark, [("Rabat", i / 100, 50, str(MIDNIGHT)) for i in range(3000)]
    ).coalesce(2)
    assert max(get_shuffle_row_counts(compute_rolling_temperature(archive_df))) <= 2
