"""Test the ML models for holdout accuracy, data leakage and robustness to invalid input."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.functions.measures import has_plausible_humidity
from skyledger.operators import clustering
from skyledger.operators.clustering import with_cluster
from skyledger.operators.readings import filter_plausible_readings
from skyledger.plans.models import (
    climate_clusters,
    forecast_hourly_temperature,
    impute_humidity,
    reading_fault_scores,
)
from skyledger.plans.models.climate_types import FEATURES, cluster_cities
from skyledger.plans.models.faults import score_faults
from skyledger.plans.models.forecast import forecast_next_hour
from skyledger.plans.models.imputation import estimate_humidity
from skyledger.schemas import READING_COLUMNS
from skyledger.sources import tables
from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_df, readings
from tests.comparison import assert_same_rows

EDGE_CASE_SPLIT_TIME = datetime(2024, 3, 10)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_climate_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    clusters_df = climate_clusters(spark, sample_dir)
    cities_pdf = clusters_df.toPandas()
    points, labels = (
        cities_pdf[list(FEATURES)].to_numpy(),
        cities_pdf.cluster_no.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert within_cluster_sum_of_squares(points, labels) <= 0.35 * (points**2).sum()
    assert_same_rows(climate_clusters(spark, sample_dir), clusters_df)


def test_city_features_use_only_plausible_readings(spark, awkward_dir):
    readings_by_city = defaultdict(list)
    for name, temperature, humidity, *_ in generate_edge_case_tables()[
        "stored_readings"
    ]:
        if (
            None not in (name, temperature, humidity)
            and -90 <= temperature <= 60
            and 0 <= humidity <= 100
        ):
            readings_by_city[name].append((temperature, humidity))
    measures = {
        name: np.array(pairs).T
        for name, pairs in readings_by_city.items()
        if len(pairs) >= 15
    }
    expected = [
        (name, temps.mean(), temps.std(), humidities.mean())
        for name, (temps, humidities) in measures.items()
    ]
    actual = cluster_cities(
        tables.stored_readings(spark, awkward_dir), min_readings=15
    ).toArrow()
    assert_same_rows(actual.drop_columns("cluster_no"), expected)
    assert set(actual["cluster_no"].to_pylist()) == {0, 1, 2, 3}


def test_clustering_finds_global_optimum_and_ignores_constant_feature(spark):
    points = np.random.default_rng(5).normal(size=(8, 2)) * [1, 100]
    df = make_df(
        spark, [(x, y, 0.1) for x, y in points], "x double, y double, same double"
    )
    actual_pdf = with_cluster(df, ["x", "y", "same"], 3).toPandas()
    scaled = actual_pdf[["x", "y"]].to_numpy() / points.std(axis=0)
    min_wcss = min(
        within_cluster_sum_of_squares(scaled, np.array(labels))
        for labels in product(range(3), repeat=len(points))
    )
    assert within_cluster_sum_of_squares(
        scaled, actual_pdf.cluster_no.to_numpy()
    ) == pytest.approx(min_wcss)


@pytest.mark.parametrize(
    ("values", "clusters"), [([0, 1e-4, 2e-4, 500], 4), ([1, 1, 2], 2), ([3, 3], 1)]
)
def test_no_empty_clusters_given_enough_distinct_points(spark, values, clusters):
    actual_df = with_cluster(make_df(spark, zip(values), "x double"), ["x"], 4)
    assert {row.cluster_no for row in actual_df.collect()} == set(range(clusters))


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    forecast_pdf = forecast_hourly_temperature(spark, sample_dir).toPandas()
    mae = (
        (forecast_pdf.predicted_temperature - forecast_pdf.actual_temperature)
        .abs()
        .mean()
    )
    assert (
        mae
        <= 0.6
        * (forecast_pdf.previous_temperature - forecast_pdf.actual_temperature)
        .abs()
        .mean()
    )


def test_forecast_covers_every_holdout_hour_with_observed_previous_hour(
    spark, awkward_dir
):
    archive_df = tables.stored_readings(spark, awkward_dir)
    valid_pdf = filter_plausible_readings(archive_df).toPandas()
    means = (
        valid_pdf.groupby(["city_name", valid_pdf.event_time.dt.floor("h")])
        .temperature.mean()
        .to_dict()
    )
    expected = [
        (name, hour.to_pydatetime(), mean, means[name, hour - timedelta(hours=1)])
        for (name, hour), mean in means.items()
        if hour >= EDGE_CASE_SPLIT_TIME and (name, hour - timedelta(hours=1)) in means
    ]
    forecasts = forecast_next_hour(archive_df, EDGE_CASE_SPLIT_TIME).toArrow()
    assert_same_rows(forecasts.drop_columns("predicted_temperature"), expected)
    assert all(map(math.isfinite, forecasts["predicted_temperature"].to_pylist()))


def test_forecast_has_no_leakage_from_target_hour_or_later(spark, awkward_dir):
    archive_df = tables.stored_readings(spark, awkward_dir)
    cutoff = "2024-03-12 00:00:00"
    is_perturbed = (col("creation_time") >= cutoff) & col("temperature").between(0, 50)
    perturbed_df = archive_df.withColumn(
        "temperature", when(is_perturbed, -20.0).otherwise(col("temperature"))
    )

    def get_predictions(df):
        forecast_df = forecast_next_hour(df, EDGE_CASE_SPLIT_TIME)
        return forecast_df.where(col("hour_start") <= cutoff).drop("actual_temperature")

    assert_same_rows(get_predictions(perturbed_df), get_predictions(archive_df))


def test_imputation_beats_city_mean_baseline(spark, sample_dir):
    valid_pdf = (
        filter_plausible_readings(tables.stored_readings(spark, sample_dir))
        .where(has_plausible_humidity())
        .toPandas()
    )
    train_pdf = valid_pdf[valid_pdf.creation_time < "2024-04-08"]
    test_pdf = (
        impute_humidity(spark, sample_dir).toPandas().dropna(subset="known_humidity")
    )
    baseline = test_pdf.city_name.map(
        train_pdf.groupby("city_name").humidity.mean()
    ).fillna(train_pdf.humidity.mean())
    assert len(test_pdf) == len(valid_pdf) - len(train_pdf)
    mae = (test_pdf.estimated_humidity - test_pdf.known_humidity).abs().mean()
    assert mae <= 0.5 * (baseline - test_pdf.known_humidity).abs().mean()


@pytest.mark.parametrize("trained_until", [EDGE_CASE_SPLIT_TIME, datetime(1900, 1, 1)])
def test_estimates_are_percentages_and_ignore_held_out_humidity(
    spark, awkward_dir, trained_until
):
    archive_df = tables.stored_readings(spark, awkward_dir)
    is_held_out = (
        col("creation_time") >= str(trained_until)
    ) & has_plausible_humidity()
    perturbed_df = archive_df.withColumn(
        "humidity", when(is_held_out, 3).otherwise(col("humidity"))
    )
    estimates = (
        estimate_humidity(archive_df, trained_until).drop("known_humidity").toArrow()
    )
    assert_same_rows(
        estimate_humidity(perturbed_df, trained_until).drop("known_humidity"), estimates
    )
    assert all(
        0 <= value <= 100 for value in estimates["estimated_humidity"].to_pylist()
    )
    to_impute_df = filter_plausible_readings(archive_df).where(
        is_held_out | ~has_plausible_humidity().eqNullSafe(True)
    )
    assert estimates.num_rows == to_impute_df.count()


def test_classifies_injected_faults_without_false_positives(spark):
    # Two weeks of synthetic readings with injected faults.
    rng, rows, expected = random.Random(6), [], []
    for hour in range(14 * 24):
        celsius = round(
            12 + hour / 100 + 6 * math.sin(math.tau * hour / 24) + rng.gauss(0, 0.3), 2
        )
        faults_by_hour = dict.fromkeys(range(144, 168), (13.0, 60, "stuck")) | {
            30: (celsius + 273.15, 60, "unit"),
            60: (celsius * 1.8 + 32, 60, "unit"),
            90: (25.0, 50, "invented"),
            100: (-999.0, 60, "invented"),
            110: (celsius, 255, "invented"),
            155: (31.0, 60, "spike"),
            200: (celsius + 15, 60, "spike"),
            260: (celsius - 12, 60, "spike"),
        }
        temperature, humidity, fault = faults_by_hour.get(hour, (celsius, 60, None))
        timestamp = str(datetime(2024, 3, 1) + timedelta(hours=hour))
        rows.append(
            (" rabat" if hour == 200 else "Rabat", temperature, humidity, timestamp)
        )
        expected.append((timestamp, fault))
    assert_same_rows(
        score_faults(readings(spark, rows)).select("creation_time", "likely_fault"),
        expected,
    )


def test_detects_fahrenheit_readings_across_temperature_range(spark):
    # Synthetic hourly readings, with one isolated hour and a run of consecutive hours in Fahrenheit.
    rng, rows, expected = random.Random(7), [], []
    for fahrenheit, hour in product(range(40, 111, 5), range(14 * 24)):
        celsius = (
            (fahrenheit - 32) / 1.8
            + 4 * math.sin(math.tau * hour / 24)
            + rng.gauss(0, 0.3)
        )
        is_fault = hour == 96 or (fahrenheit >= 70 and 200 <= hour < 212)
        timestamp = str(datetime(2024, 3, 1) + timedelta(hours=hour))
        rows.append(
            (
                f"Around {fahrenheit}",
                round(celsius * 1.8 + 32 if is_fault else celsius, 2),
                60,
                timestamp,
            )
        )
        expected += [(rows[-1][0], timestamp, "unit")] * is_fault
    faults_df = score_faults(readings(spark, rows)).select(
        "city_name", "creation_time", "likely_fault"
    )
    assert_same_rows(faults_df.dropna(), expected)


def test_clustering_converges_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_best_start", lambda points, weights, clusters: points[:clusters]
    )
    clustered_pdf = with_cluster(
        spark.range(1200, numPartitions=1), ["id"], 12
    ).toPandas()
    centroids = clustered_pdf.groupby("cluster_no").id.mean().to_numpy()
    distances = np.abs(clustered_pdf.id.to_numpy()[:, None] - centroids)
    assert distances[clustered_pdf.index, clustered_pdf.cluster_no] == pytest.approx(
        distances.min(axis=1)
    )


def test_every_reading_gets_a_fault_score(spark, awkward_dir):
    scored = reading_fault_scores(spark, awkward_dir).toArrow()
    archive_df = tables.stored_readings(spark, awkward_dir)
    assert_same_rows(
        scored.select(READING_COLUMNS), archive_df.select(*READING_COLUMNS)
    )
    assert all(0 <= score <= 1 for score in scored["fault_score"].to_pylist())
