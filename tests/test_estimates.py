"""Test that jobs with approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite

import pytest

from skyledger.operators.messages import decode_valid_messages
from skyledger.plans.archive import archive_preview
from skyledger.plans.climate import approx_temperature_quantiles
from skyledger.plans.climate.distributions import estimate_reporting_cities
from skyledger.plans.live import approx_frequent_cities
from skyledger.sources import tables
from skyledger.streaming.statistics import FrequentCities
from tests.builders import make_df, readings


def assert_frequent_cities(result_df, exact_counts: Counter, min_share: float):
    total = exact_counts.total()
    rows_by_city = {row.city_name: row for row in result_df.collect()}
    assert {
        name for name, count in exact_counts.items() if count >= min_share * total
    } <= set(rows_by_city)
    for name, row in rows_by_city.items():
        assert row.total_messages == total
        assert exact_counts[name] >= min_share * total / 2
        assert 0 <= exact_counts[name] - row.estimated_messages <= min_share * total / 4


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    temperatures_by_city = defaultdict(list)
    readings_df = (
        tables.stored_readings(spark, data_dir)
        .select("city_name", "temperature")
        .dropna()
    )
    for name, temperature in readings_df.collect():
        if isfinite(temperature):
            temperatures_by_city[name].append(temperature)
    rows = approx_temperature_quantiles(spark, data_dir).collect()
    assert {row.city_name: row.readings for row in rows} == {
        name: len(values) for name, values in temperatures_by_city.items()
    }
    for row in rows:
        sorted_values = sorted(temperatures_by_city[row.city_name])
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert estimate in sorted_values
            assert (
                bisect_left(sorted_values, estimate)
                <= (quantile + 0.01) * row.readings + 1
            )
            assert (
                bisect_right(sorted_values, estimate)
                >= (quantile - 0.01) * row.readings - 1
            )


def test_reporting_cities_are_counted_within_five_percent(spark):
    start_date = date(2024, 3, 1)
    cities_by_date = {
        start_date + timedelta(days): {f"city {900 * days + n}" for n in range(4000)}
        for days in (0, 1, 6, 7)
    }
    cities_by_date[date(2024, 3, 30)] = {"", " "}
    rows = [
        (name, None, None, f"{day} 10:00:00")
        for day, cities in cities_by_date.items()
        for name in cities
    ] * 2
    rows += [(None, 1.0, 1, "2024-03-02 10:00:00"), ("Rabat", 1.0, 1, "2024-03-02")]
    estimates = estimate_reporting_cities(readings(spark, rows)).collect()
    assert {row.local_date: row.readings for row in estimates} == {
        day: 2 * len(cities) for day, cities in cities_by_date.items()
    }
    for row in estimates:
        weekly_cities = set().union(
            *(
                cities
                for day, cities in cities_by_date.items()
                if 0 <= (row.local_date - day).days <= 6
            )
        )
        assert row.cities_day == pytest.approx(
            len(cities_by_date[row.local_date]), rel=0.05
        )
        assert row.cities_week == pytest.approx(len(weekly_cities), rel=0.05)


def test_frequent_cities_ignores_invalid_messages(spark, awkward_dir):
    exact_counts = Counter(
        row.city_name
        for row in decode_valid_messages(
            tables.topic_messages(spark, awkward_dir)
        ).collect()
    )
    assert_frequent_cities(
        approx_frequent_cities(spark, awkward_dir), exact_counts, 0.01
    )


def test_frequent_cities_handles_high_cardinality_with_bounded_state(spark):
    batches = [
        ["early"] * 100 + [f"rare {i}" for i in range(150)],
        [f"pair {i}" for i in range(60)] * 4 + ["steady"] * 50,
        [f"trio {i}" for i in range(70)] * 3 + ["steady"] * 50 + ["late"] * 200,
    ]
    view = FrequentCities(spark, min_share=0.1)
    for batch_id, names in enumerate(batches):
        view.apply_batch(make_df(spark, zip(names), "city_name string"), batch_id)
        assert view.store.snapshot().read("counters").count() <= view.counters
    assert_frequent_cities(
        view.read(), Counter(name for names in batches for name in names), 0.1
    )


def test_preview_shows_twenty_unchanged_rows(spark, awkward_dir):
    preview_counts = Counter(map(repr, archive_preview(spark, awkward_dir).collect()))
    assert preview_counts.total() == 20
    assert preview_counts <= Counter(
        map(repr, tables.stored_readings(spark, awkward_dir).collect())
    )
