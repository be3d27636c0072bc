"""Boundary-value tests for reports, using hand-written rows and manually calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.plans import archive, boards, climate, ingest, quality, upkeep
from tests.builders import START_TIME, payload, make_response, write_data_folder
from tests.comparison import assert_same_rows

MIDNIGHT = datetime(2024, 3, 5)
SECOND_IN_HOURS = 1 / 3600


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a data folder that holds only the given tables."""
    return lambda job, **tables: job(spark, write_data_folder(tmp_path, **tables))


def timestamp_at(hours: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=round(hours * 3600))


def make_reading(
    hours: float,
    temperature: float | None = 20.0,
    name: str = "Fès",
    humidity: int | None = 40,
) -> tuple:
    return name, temperature, humidity, str(timestamp_at(hours))


def timestamp_after_start(seconds: float) -> datetime:
    """Return ``START_TIME`` plus ``seconds`` as a naive datetime, the form used to compare results."""
    return START_TIME.replace(tzinfo=None) + timedelta(seconds=seconds)


def make_arrivals(*timed_payloads: tuple[float, bytes | None]) -> list[tuple]:
    return [
        (timestamp_after_start(seconds), 0, offset, body)
        for offset, (seconds, body) in enumerate(timed_payloads)
    ]


def make_fetch_record(
    fetch_id: int, city_id: int | None, seconds: float, body: str | None
) -> tuple:
    """Build a fetch log row with status 200, or 503 if it has no body."""
    return (
        fetch_id,
        city_id,
        "asked",
        200 if body else 503,
        body,
        None,
        timestamp_after_start(seconds),
    )


def test_rolling_day_window_excludes_lower_bound_and_counts_duplicates(run):
    rows = [
        make_reading(0, 10),
        make_reading(SECOND_IN_HOURS, 20),
        make_reading(24, 60),
        make_reading(24, 60),
        make_reading(24, 60.01),
    ]
    expected = [
        (timestamp_at(0), 1, 10.0, 10.0, 10.0),
        (timestamp_at(SECOND_IN_HOURS), 2, 10.0, 20.0, 15.0),
    ]
    expected.append((timestamp_at(24), 3, 20.0, 60.0, 140 / 3))
    assert_same_rows(
        run(climate.rolling_day_temperature, stored_readings=rows).drop("city_name"),
        expected,
    )


def test_smoothing_has_six_hour_half_life(run):
    rows = [
        make_reading(0, 8),
        make_reading(1 - SECOND_IN_HOURS, 12),
        make_reading(6, 30),
        make_reading(18, 0),
    ]
    expected = [
        (timestamp_at(0), 10.0, 10.0),
        (timestamp_at(6), 30.0, 20.0),
        (timestamp_at(18), 0.0, 5.0),
    ]
    assert_same_rows(
        run(climate.smoothed_hourly_temperature, stored_readings=rows).drop(
            "city_name"
        ),
        expected,
    )


def test_forward_fill_uses_only_readings_under_six_hours_old(run):
    rows = [
        make_reading(0, 10, humidity=None),
        make_reading(0, 10, humidity=1),
        make_reading(7 + SECOND_IN_HOURS, 30),
    ]
    expected = [(timestamp_at(hour), 10.0, 1, 3600 * hour) for hour in range(6)]
    expected += [
        (timestamp_at(hour), 30.0, 40, 3600 * (hour - 7) - 1) for hour in range(8, 14)
    ]
    assert_same_rows(
        run(climate.hourly_series_filled, stored_readings=rows).drop("city_name"),
        expected,
    )


def test_gap_must_exceed_one_hour_and_three_typical_intervals(run):
    rows = [
        make_reading(hours, None, "slow")
        for hours in (0, 1, 1, 2, 5, 8 + SECOND_IN_HOURS)
    ]
    rows += [
        make_reading(seconds * SECOND_IN_HOURS, None, "fast")
        for seconds in (0, 1, 2, 3602, 7203)
    ]
    expected = [
        ("slow", timestamp_at(5), timestamp_at(8 + SECOND_IN_HOURS), 10_801, 3600),
        (
            "fast",
            timestamp_at(3602 * SECOND_IN_HOURS),
            timestamp_at(7203 * SECOND_IN_HOURS),
            3601,
            1,
        ),
    ]
    assert_same_rows(run(quality.reading_gaps, stored_readings=rows), expected)


def test_spike_requires_rounded_ten_degree_delta_from_both_neighbours_within_six_hours(
    run,
):
    series_by_city = {
        "on the limits": [(0, 10), (6, 19.996), (6, 19.996), (12, 10)],
        "too flat": [(0, 10), (1, 19.994), (2, 10)],
        "too lonely": [(0, 10), (6 + SECOND_IN_HOURS, 40), (7, 10)],
        "a step": [(0, 0), (1, 20), (2, 40)],
        "zigzag": [(0, 30), (1, 20), (2, 30), (3, 5)],
    }
    rows = [
        make_reading(hours, value, name)
        for name, points in series_by_city.items()
        for hours, value in points
    ]
    expected = [
        ("on the limits", timestamp_at(6), 19.996, 10.0, 10.0),
        ("zigzag", timestamp_at(1), 20.0, 30.0, 30.0),
        ("zigzag", timestamp_at(2), 30.0, 20.0, 5.0),
    ]
    assert_same_rows(run(quality.temperature_spikes, stored_readings=rows), expected)


def test_heat_spell_ends_on_cooler_missing_or_out_of_range_day(run):
    highs = [35, 60, 35, 34.99, 40, 40, None, 40, 40, 61, 40]
    rows = [make_reading(24 * day + 12, high) for day, high in enumerate(highs) if high]
    expected = [("Fès", date(2024, 3, 5), date(2024, 3, 7), 3, 60.0)]
    assert_same_rows(run(climate.heat_spells, stored_readings=rows), expected)


def test_downsampling_keeps_daily_first_last_and_earliest_extremes(run):
    points = [
        (0, 11),
        (0, 12),
        (3, 5),
        (4, 5),
        (9, 30),
        (10, 30),
        (24 - SECOND_IN_HOURS, 7),
        (24 - SECOND_IN_HOURS, 8),
        (24, 9),
    ]
    expected = [
        (timestamp_at(0), 11.0),
        (timestamp_at(3), 5.0),
        (timestamp_at(9), 30.0),
        (timestamp_at(24 - SECOND_IN_HOURS), 8.0),
        (timestamp_at(24), 9.0),
    ]
    downsampled_df = run(
        climate.chart_downsample,
        stored_readings=[make_reading(*point) for point in points],
    )
    assert_same_rows(downsampled_df.drop("city_name"), expected)


def test_board_history_shows_state_as_of_each_hour(run):
    messages = make_arrivals(
        (-1, b"no reading"),
        (0, payload("Marrakesh", 1.0)),
        (0.5, payload("Marrakesh", 2.0)),
        (3600, payload("Marrakech", 3.0)),
        (3601, payload("Rabat", 4.0)),
        (7200, None),
    )
    expected = [
        (timestamp_after_start(0), 3, 1.0),
        (timestamp_after_start(3600), 3, 2.0),
        (timestamp_after_start(7200), 3, 2.0),
        (timestamp_after_start(7200), 1, 4.0),
    ]
    history_df = run(boards.board_history_hourly, topic_messages=messages)
    assert_same_rows(history_df.select("as_of", "slot", "temperature"), expected)


def test_offset_audit_detects_gaps_within_and_across_bitmap_words(run):
    offsets_by_partition = {0: [62, 63, 64, 66, 1000], 1: [5], 2: [0, 1, 2]}
    messages = [
        (START_TIME, partition, offset, None)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    expected = [
        (0, 5, 62, 1000, 2, 934, 933),
        (1, 1, 5, 5, 0, 0, 0),
        (2, 3, 0, 2, 0, 0, 0),
    ]
    assert_same_rows(run(quality.topic_offset_audit, topic_messages=messages), expected)


def test_city_is_stale_after_more_than_one_day_ignoring_future_readings(run):
    reading_times = [
        ("Marrakech", "2024-04-14 00:00:00"),
        (" Fès", "2024-04-13 23:59:59"),
        ("Fès", "2024-04-15 00:00:01"),
    ]
    stale_df = run(
        quality.stale_cities,
        stored_readings=[(name, None, None, time) for name, time in reading_times],
        poll_cities=[(1, "marrakesh"), (2, "Fès"), (3, "fès"), (4, None)],
    )
    assert_same_rows(
        stale_df,
        [(2, "Fès", datetime(2024, 4, 13, 23, 59, 59), 86_401), (3, "fès", None, None)],
    )


def test_message_is_late_only_after_strictly_newer_event_time(run):
    arrival_order = [
        ("A", 2),
        ("A", 2),
        ("B", 5),
        ("B", 1),
        ("B", 5 - SECOND_IN_HOURS),
        ("C", 2),
        ("C", 1),
        ("C", 2),
    ]
    messages = make_arrivals(
        *(
            (0, payload(name, time=str(timestamp_at(hours))))
            for name, hours in arrival_order
        )
    )
    expected = [
        ("A", 2, 0, 0, False),
        ("B", 3, 2, 14_400, True),
        ("C", 3, 1, 3600, False),
    ]
    assert_same_rows(
        run(quality.late_arrival_report, topic_messages=messages), expected
    )


def test_reconciliation_is_null_safe_and_matches_duplicates_one_to_one(run):
    end_of_day = str(timestamp_at(24 - SECOND_IN_HOURS))
    next_day = str(timestamp_at(24))
    payloads = [payload(" Fès\t", 1.0, 2, end_of_day)] * 3 + [
        payload("", None, None, end_of_day),
        payload("Fès", 1.0, 2, "soon"),
    ]
    stored_rows = [("Fès", 1.0, 2, end_of_day)] * 2 + [
        (None, None, None, end_of_day),
        (" Fès\t", 1.0, 2, end_of_day),
    ]
    stored_rows.append(("Fès", 1.0, 2, next_day))
    reconciliation_df = run(
        quality.topic_archive_reconciliation,
        topic_messages=make_arrivals(*((0, body) for body in payloads)),
        stored_readings=stored_rows,
    )
    assert_same_rows(
        reconciliation_df,
        [(date(2024, 3, 5), 4, 4, 3, 1, 1), (date(2024, 3, 6), 0, 1, 0, 0, 1)],
    )


def test_file_audit_flags_duplicates_only_among_usable_files(run):
    wide_csv = "é,,,,\r\n\nx"
    narrow_csv = '"a,\\",b",2,3,4'
    file_contents = {
        "a.csv": wide_csv,
        "part-B.csv": wide_csv,
        "part-a.csv": wide_csv,
        "part-c.csv": narrow_csv,
        "part-d.csv": " \n",
    }
    expected = [
        ("a.csv", "foreign", 10, 2, 1, 5, None),
        ("part-B.csv", "usable", 10, 2, 1, 5, None),
        ("part-a.csv", "usable", 10, 2, 1, 5, "part-B.csv"),
        ("part-c.csv", "narrow", 14, 1, 4, 4, None),
        ("part-d.csv", "empty", 2, 0, None, None, None),
    ]
    files = [(name, START_TIME, text) for name, text in file_contents.items()]
    assert_same_rows(run(archive.archive_file_audit, archive_files=files), expected)


def test_failure_streak_requires_three_consecutive_failures_and_breaks_ties_by_id(run):
    outcomes = [(1, 0, "xx.xxx."), (2, 10**6, "xxxx"), (None, 0, "xxx")]
    fetch_records = [
        make_fetch_record(
            10 * (city_id or 9) + i,
            city_id,
            i * interval_seconds,
            make_response() if outcome == "." else None,
        )
        for city_id, interval_seconds, history in outcomes
        for i, outcome in enumerate(history)
    ]
    expected = [
        (
            1,
            13,
            3,
            timestamp_after_start(0),
            timestamp_after_start(0),
            timestamp_after_start(0),
        ),
        (2, 20, 4, timestamp_after_start(0), timestamp_after_start(3 * 10**6), None),
    ]
    assert_same_rows(
        run(ingest.fetch_failure_streaks, api_responses=fetch_records), expected
    )


def test_delivery_delay_accounts_for_utc_offset(run):
    # Local time is UTC+1 on this date.
    body = payload(time="2024-04-15 11:00:00")
    messages = make_arrivals(
        (0, body), (100, body), (3599, payload(time="2024-04-14 02:30:00")), (-1, body)
    )
    delays_df = run(quality.delivery_delay_hourly, topic_messages=messages)
    expected = [
        (timestamp_after_start(0), 2, 50.0, 95.0, 99.0),
        (timestamp_after_start(-3600), 1, -1.0, -1.0, -1.0),
    ]
    assert_same_rows(delays_df, expected)


def test_poll_list_audit_counts_spelling_variants_as_one_city(run):
    responses = (
        [(1, "Marrakesh")]
        + [(2, "Marrakech")] * 3
        + [(2, "Marrakesh")] * 3
        + [(2, "Tahanaout")] * 4
    )
    audit_df = run(
        ingest.poll_list_audit,
        api_responses=[
            make_fetch_record(fetch_id, city_id, 0, make_response(name))
            for fetch_id, (city_id, name) in enumerate(responses)
        ],
        poll_cities=[(1, "Marrakesh"), (2, "Red City")],
    )
    expected = [(1, "Marrakesh", "ok", None), (2, "Marrakesh", "duplicate", 1)]
    assert_same_rows(
        audit_df.select("city_id", "answered_as", "verdict", "duplicate_of"), expected
    )


def test_cleaning_deduplicates_normalizes_case_and_flags_suspect_timestamps(run):
    rows = [
        make_reading(12, 10),
        make_reading(12, 10),
        make_reading(12, 10, " FÈS"),
        make_reading(12, 293.15, "fès"),
        make_reading(13, 25, " "),
    ]
    rows += [
        ("Fès", 1.0, 40, time)
        for time in (
            "2024-03-10 02:30:00",
            "2000-01-01 00:00:00",
            "2025-03-05 12:00:00",
        )
    ]
    rows += [make_reading(14, 25, "Rabat", 50), make_reading(15, -999, humidity=255)]
    expected = [
        ("Fès", timestamp_at(11), "ok", 15.0, 40.0, 2),
        ("Fès", datetime(2024, 3, 10, 1, 30), "ambiguous", 1.0, 40.0, 1),
        ("Fès", datetime(2000, 1, 1), "stray", 1.0, 40.0, 1),
        ("Fès", datetime(2025, 3, 5, 12), "stray", 1.0, 40.0, 1),
    ]
    assert_same_rows(run(upkeep.cleaned_readings, stored_readings=rows), expected)


def test_schema_drift_infers_field_types_from_json_literals(run):
    # The edge-case and malformed payloads are synthetic.
    edge_case_payload = rb"""{"a": "1", "a" : 1e2, "A": -123456789012345678901234567890, " a": 25.0, "": "\"s\\", "Humidity": 1.0,
        "b": {"nested": 1}, "c": [], "d": false, "e": "true", "CityName": null}"""
    messages = make_arrivals(
        (50_399, edge_case_payload),
        (0, b"{}"),
        (1, b'{"a": 1},"x":1'),
        (2, b"[{}]"),
        (50_400, rb'{"a": 0.5}'),
    )
    field_types = {
        "a": "decimal",
        "A": "integer",
        " a": "decimal",
        "": "text",
        "Humidity": "decimal",
        "b": "object",
    }
    field_types |= {"c": "list", "d": "boolean", "e": "text", "CityName": "null"}
    first_seen = timestamp_after_start(50_399)
    expected = [
        (date(2024, 4, 15), name, field_type, 1, 0.5, first_seen, name == "CityName")
        for name, field_type in field_types.items()
    ]
    expected.append((date(2024, 4, 16), "a", "decimal", 1, 1.0, first_seen, False))
    assert_same_rows(
        run(quality.message_schema_drift, topic_messages=messages), expected
    )


def test_failed_fetch_uses_nearest_donor_in_past_hour_without_distance_limit(run):
    def make_donor_record(
        fetch_id: int,
        city_id: int | None,
        hours: float,
        latitude,
        longitude,
        temperature=20.0,
    ) -> tuple:
        body = make_response(
            "Donor", temperature, coord={"lat": latitude, "lon": longitude}
        )
        return make_fetch_record(fetch_id, city_id, hours * 3600, body)

    failures = [
        (1, 1, -1),
        (2, 1, 0),
        (3, 1, 1),
        (4, 1, 1 + SECOND_IN_HOURS),
        (5, 1, 3),
        (6, 1, 5),
        (7, 1, 8),
        (8, None, 0),
    ]
    fetch_records = [
        make_fetch_record(fetch_id, city_id, hours * 3600, None)
        for fetch_id, city_id, hours in failures
    ] + [
        make_donor_record(10, 1, 0, 0, 179.5),
        # Two equidistant donors on opposite sides of the antimeridian.
        make_donor_record(12, 2, 0.5, 0, 178.5),
        make_donor_record(11, None, 0.6, 0, -179.5),
        make_donor_record(13, 1, 0.7, 0, 179.5, temperature=61),
        make_donor_record(14, 1, 0.8, 91, 179.5),
        make_donor_record(15, 3, 2.5, 0, -0.5),
        make_donor_record(16, 3, 5 + SECOND_IN_HOURS, 0, 179.5),
        make_donor_record(17, 1, 6, 90, 0),
        make_donor_record(18, 4, 7.5, 89, 123),
        make_donor_record(19, 5, 7.6, 0, 179.5),
    ]
    km_per_degree = 111.19492664455873
    expected = [
        (1, None, None),
        (2, 10, 0.0),
        (3, 10, 0.0),
        (4, 11, km_per_degree),
        (5, 15, 180 * km_per_degree),
        (6, None, None),
    ]
    expected += [(7, 18, km_per_degree), (8, None, None)]
    result_df = run(ingest.failed_fetch_nearest_reading, api_responses=fetch_records)
    assert_same_rows(
        result_df.select("fetch_id", "donor_fetch_id", "distance_km"), expected
    )
