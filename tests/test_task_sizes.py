"""A large archive is processed with more tasks rather than larger ones, and produces the same results."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyledger.plans import get_all_jobs
from skyledger.schemas import WATCHLIST_ENTRY_SCHEMA
from skyledger.session import session_settings
from skyledger.sources import tables, task_sizes
from skyledger.sources.filesystem import Folder
from tests.builders import messages, payload, readings
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    recorded_task_counts,
)

JOBS = get_all_jobs()
FILE_COUNT = 6
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Without task sizing, these settings would make every stage process the whole table in a single task.
LOW_PARALLELISM_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    # Synthetic readings: a third belong to Rabat, some are duplicated, and every city has a one-day gap.
    base_dir = str(tmp_path_factory.mktemp("sized"))
    rows = []
    for i in range(3000):
        timestamp = datetime(2024, 3, 9) + timedelta(minutes=i, days=i // 2000)
        rows.append(
            (f"Town {i % 100}" if i % 3 else "Rabat", i % 61 / 4, i % 7, str(timestamp))
        )
    messages_df = messages(spark, [payload(*row) for row in rows[::2]])
    for name, df in {
        "stored_readings": readings(spark, rows + rows[::9]),
        "topic_messages": messages_df,
    }.items():
        df.repartition(FILE_COUNT).write.parquet(tables.table_path(base_dir, name))
    return base_dir


@pytest.fixture
def divided_stages(spark, data_dir, monkeypatch):
    """Run a job with tasks sized to one file, verify its output, and count stages with at least one task per file."""

    def run_job(name: str) -> int:
        expected = JOBS[name](spark, data_dir).toArrow()
        table_bytes = Folder(
            spark, tables.table_path(data_dir, "stored_readings")
        ).total_bytes()
        monkeypatch.setattr(task_sizes, "TASK_BYTES", table_bytes // FILE_COUNT)
        with session_settings(spark, LOW_PARALLELISM_CONF), recorded_task_counts(
            spark
        ) as task_counts:
            assert_same_rows(JOBS[name](spark, data_dir), expected)
        assert expected.num_rows
        return sum(count >= FILE_COUNT for count in task_counts)

    return run_job


@pytest.fixture(scope="module")
def one_group_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write the same tables with all readings in one row group, a third of them duplicates of one synthetic reading."""
    base_dir = str(tmp_path_factory.mktemp("one_group"))
    duplicates = [("Rabat", 25.0, 50, "2024-03-09 12:00:00")] * 1666
    archive_df = tables.stored_readings(spark, data_dir).union(
        readings(spark, duplicates)
    )
    archive_df.coalesce(1).write.parquet(tables.table_path(base_dir, "stored_readings"))
    tables.topic_messages(spark, data_dir).write.parquet(
        tables.table_path(base_dir, "topic_messages")
    )
    spark.createDataFrame([(1, 1, "Rabat")], WATCHLIST_ENTRY_SCHEMA).write.parquet(
        tables.table_path(base_dir, "watchlists")
    )
    return base_dir


def reduce_task_sizes(spark, base_dir: str, monkeypatch) -> None:
    table_bytes = Folder(
        spark, tables.table_path(base_dir, "stored_readings")
    ).total_bytes()
    monkeypatch.setattr(task_sizes, "TASK_BYTES", table_bytes // FILE_COUNT)
    monkeypatch.setattr(task_sizes, "MAX_TASK_ROWS", 1000)
    monkeypatch.setattr(task_sizes, "BLOCK_ROWS", 100)


@pytest.fixture
def steps_after_scan(spark, one_group_dir, monkeypatch):
    """Run a job as if its row group were oversized and verify its output.

    Return the name of the first shuffle, sample, sort or aggregate operator after each readings scan.
    """

    def run_job(name: str) -> set[str]:
        expected = JOBS[name](spark, one_group_dir).toArrow()
        reduce_task_sizes(spark, one_group_dir, monkeypatch)
        with recorded_plans(spark) as plans:
            assert_same_rows(JOBS[name](spark, one_group_dir), expected)
        assert expected.num_rows
        operator_pattern = r"(?ms)^ReadSchema: struct<\w.*?^\(\d+\) (Exchange|Sample|Sort|\w+Aggregate)\b"
        scans = (
            scan
            for plan in plans
            for scan in plan.split("stored_readings.parquet]")[1:]
        )
        return {
            match[1] for scan in scans if (match := re.search(operator_pattern, scan))
        }

    return run_job


def test_sized_session_inherits_caller_config_without_modifying_it(
    spark, data_dir, monkeypatch
):
    assert tables.stored_readings(spark, data_dir).sparkSession is spark
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 4096)
    with session_settings(
        spark,
        {MAX_PARTITION_BYTES_KEY: "2k", "spark.sql.session.timeZone": "Asia/Kolkata"},
    ):
        original_conf = spark.conf.getAll
        sized_session = tables.stored_readings(spark, data_dir).sparkSession
        assert spark.conf.getAll == original_conf
    assert (
        sized_session.conf.get(MAX_PARTITION_BYTES_KEY),
        sized_session.conf.get("spark.sql.session.timeZone"),
    ) == ("2048", "Asia/Kolkata")


@pytest.mark.parametrize(
    "name",
    [
        "archive_deduplicate",
        "latest_table_upsert",
        "newest_readings",
        "stale_cities",
        "watchlist_boards",
    ],
)
def test_large_archive_works_with_other_tables_views_and_streams(
    spark, awkward_dir, monkeypatch, name
):
    expected = JOBS[name](spark, awkward_dir).toArrow()
    table_bytes = Folder(
        spark, tables.table_path(awkward_dir, "stored_readings")
    ).total_bytes()
    monkeypatch.setattr(task_sizes, "TASK_BYTES", table_bytes // 2)
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


def test_fault_scoring_uses_small_tasks(divided_stages):
    assert divided_stages("reading_fault_scores") >= 4


def test_gap_detection_uses_small_tasks(divided_stages):
    assert divided_stages("reading_gaps") >= 3


def test_topic_archive_reconciliation_uses_small_tasks(divided_stages):
    assert divided_stages("topic_archive_reconciliation") >= 2


def test_duplicate_counting_uses_small_tasks(divided_stages):
    assert divided_stages("archive_quality_daily") >= 2


def test_hourly_histograms_are_built_and_ranked_in_small_tasks(divided_stages):
    assert divided_stages("diurnal_profile") >= 5


def test_latest_per_city_uses_small_tasks(divided_stages):
    assert divided_stages("latest_per_city") >= 1


def test_change_history_uses_small_tasks(divided_stages):
    assert divided_stages("reading_change_history") >= 5


def test_large_row_group_is_split_even_within_duplicate_rows(
    spark, one_group_dir, monkeypatch
):
    expected = tables.stored_readings(spark, one_group_dir).toArrow()
    reduce_task_sizes(spark, one_group_dir, monkeypatch)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_df = tables.read_repartitioned_readings(spark, one_group_dir)
    assert_same_rows(repartitioned_df, expected)
    assert (
        repartitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= task_sizes.MAX_TASK_ROWS
    )


def test_repartitioning_preserves_predicate_pushdown_and_column_pruning(
    spark, one_group_dir, monkeypatch
):
    reduce_task_sizes(spark, one_group_dir, monkeypatch)
    filtered_df = (
        tables.read_repartitioned_readings(spark, one_group_dir)
        .filter("humidity > 3")
        .select("city_name")
    )
    plan = get_physical_plan(filtered_df, "formatted")
    assert (
        "Exchange" in plan
        and "GreaterThan(humidity,3)" in plan
        and "creation_time" not in plan
    )


def test_small_row_groups_are_not_shuffled(spark, data_dir, monkeypatch):
    reduce_task_sizes(spark, data_dir, monkeypatch)
    assert "Exchange" not in get_physical_plan(
        tables.read_repartitioned_readings(spark, data_dir)
    )


def test_large_row_group_is_repartitioned_before_packing_timestamps(steps_after_scan):
    assert steps_after_scan("reading_gaps") == {"Exchange"}


@pytest.mark.parametrize(
    "name",
    [
        "archive_quality_daily",
        "archive_deduplicate",
        "cleaned_readings",
        "topic_archive_reconciliation",
    ],
)
def test_large_row_group_is_repartitioned_before_counting_duplicates(
    steps_after_scan, name
):
    assert steps_after_scan(name) == {"Exchange"}


def test_large_row_group_is_sampled_without_shuffle_and_repartitioned_before_hourly_histograms(
    steps_after_scan,
):
    assert steps_after_scan("diurnal_profile") == {"Sample", "Exchange"}


def test_large_row_group_is_repartitioned_before_building_histograms_for_clipping(
    steps_after_scan,
):
    assert steps_after_scan("clipped_city_baselines") == {"Exchange"}


@pytest.mark.parametrize(
    "name",
    [
        "latest_per_city",
        "latest_metric_series",
        "latest_per_canonical_city",
        "latest_table_upsert",
        "watchlist_boards",
        "hourly_series_filled",
        "daily_hottest_cities",
        "chart_downsample",
    ],
)
def test_large_row_group_is_repartitioned_before_selecting_top_rows(
    steps_after_scan, name
):
    assert steps_after_scan(name) == {"Exchange"}


@pytest.mark.parametrize("name", ["reading_change_history", "temperature_spikes"])
def test_large_row_group_is_sampled_without_shuffle_and_repartitioned_before_grouping_polls(
    steps_after_scan, name
):
    assert steps_after_scan(name) == {"Sample", "Exchange"}


@pytest.mark.parametrize("name", ["rolling_day_temperature", "reading_fault_scores"])
def test_large_row_group_is_repartitioned_before_grouping_polls(steps_after_scan, name):
    assert steps_after_scan(name) == {"Exchange"}
