from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from skyledger.functions import clock, csv_text
from skyledger.functions.names import UNICODE_SPACES, fold_name
from tests.builders import make_df


def evaluate(spark, column_fn, inputs, input_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {input_type}")
    return dict(
        zip(inputs, df.select(column_fn(col("value"))).toArrow().column(0).to_pylist())
    )


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_parse_clock_accepts_only_valid_timestamps_in_exact_format(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "2023-02-29 00:00:00": None,
        "0000-01-01 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01T10:00:00": None,
        "2024-01-01 10:00:00\n": None,
        "2024-1-01 10:00:00": None,
        "٢٠٢٤-01-01 10:00:00": None,
        None: None,
    }
    assert evaluate(spark, clock.parse_clock, list(cases)) == cases


def test_wall_clock_seconds_round_trip_even_in_session_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31),
    ]
    round_tripped = evaluate(
        spark,
        lambda ts: clock.wall_clock_from_seconds(clock.wall_clock_to_seconds(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert list(round_tripped.values()) == timestamps


def test_local_time_handles_utc_offset_transitions(spark):
    cases = {
        utc_datetime(2024, 1, 15, 23, 30): "2024-01-16 00:30:00",
        utc_datetime(2024, 3, 10, 1, 30): "2024-03-10 02:30:00",
        utc_datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00",
        utc_datetime(2024, 4, 14, 1, 59, 59, 999_999): "2024-04-14 01:59:59",
        utc_datetime(2024, 4, 14, 2, 0): "2024-04-14 03:00:00",
    }
    assert evaluate(spark, clock.local_time_text, list(cases), "timestamp") == cases


@pytest.mark.parametrize(
    ("pattern", "text"), [("HH:mm", "02:30"), ("d MMM, yyyy", "10 Mar, 2024")]
)
def test_local_time_supports_custom_timezone_and_pattern(spark, pattern, text):
    instant = utc_datetime(2024, 3, 9, 21)
    formatted = evaluate(
        spark,
        lambda ts: clock.local_time_text(ts, "Asia/Kolkata", pattern),
        [instant],
        "timestamp",
    )
    assert formatted == {instant: text}


def test_fold_name_trims_unicode_whitespace_and_preserves_accents(spark):
    cases = {
        f"{UNICODE_SPACES}FÈS  El{UNICODE_SPACES}": "fès  el",
        "​A": "​a",
        UNICODE_SPACES: "",
    }
    assert evaluate(spark, fold_name, list(cases)) == cases


def test_quoted_commas_do_not_separate_fields(spark):
    cases = {
        "a": 1,
        ",,,,": 5,
        '"a,b",c': 2,
        '"a\\",b",c': 2,
        '"a\\\\",b': 2,
        'a,"cut, short': 2,
    }
    cases['"' + "x," * 50_000] = 1
    assert evaluate(spark, csv_text.field_count, list(cases)) == cases
