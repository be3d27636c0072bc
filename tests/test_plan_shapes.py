"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from skyledger.operators.latest import get_latest_rows
from skyledger.operators.messages import to_live_rows
from skyledger.plans import boards, climate, ingest, live, quality, upkeep
from skyledger.plans.boards.watchlists import filter_watched_readings
from skyledger.schemas import ARCHIVE_SCHEMA
from skyledger.session import session_settings
from skyledger.sources import tables
from skyledger.sources.catalog import (
    load_history,
    stored_readings_table,
    temporary_table,
)
from tests.comparison import assert_same_rows, get_physical_plan, recorded_plans


def executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(climate.heat_spells(spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(temperature,35.0)" in plan
    assert (
        "ReadSchema: struct<city_name:string,temperature:double,creation_time:string>"
        in plan
    )


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(spark, sample_dir):
    df = to_live_rows(tables.topic_messages(spark, sample_dir)).filter(
        "temperature > 3 AND humidity < 90"
    )
    plan = get_physical_plan(df, "formatted")
    assert plan.count("from_json") == 2
    # The second from_json call only validates syntax, and runs only when the first parse is inconclusive.
    assert (
        len(
            re.findall(
                r"flawed_text\).* OR isnotnull\(from_json\(StructField\(complete,", plan
            )
        )
        == 1
    )


def test_stored_board_avoids_full_sort_and_shuffle(spark, sample_dir):
    plan = get_physical_plan(boards.stored_board(spark, sample_dir))
    assert "TakeOrderedAndProject(limit=500" in plan and "Exchange" not in plan


@pytest.mark.parametrize(("row_cap", "is_filtered"), [(20, True), (1000, False)])
def test_multi_file_scan_pushes_down_time_cutoff_for_small_row_cap(
    spark, awkward_dir, tmp_path, row_cap, is_filtered
):
    archive_df = tables.stored_readings(spark, awkward_dir)
    archive_df.write.option("maxRecordsPerFile", 20).parquet(
        tables.table_path(tmp_path, "stored_readings")
    )
    with stored_readings_table(spark, str(tmp_path)) as table:
        latest_df = load_history(spark, table, row_cap=row_cap).rows
    assert (
        "GreaterThanOrEqual(creation_time" in get_physical_plan(latest_df, "formatted")
    ) == is_filtered
    assert_same_rows(latest_df, get_latest_rows(archive_df, row_cap))


def test_csv_scan_has_no_time_cutoff(spark, awkward_dir, tmp_path):
    tables.stored_readings(spark, awkward_dir).write.option(
        "maxRecordsPerFile", 20
    ).csv(str(tmp_path / "csv"))
    with temporary_table(
        spark.read.csv(str(tmp_path / "csv"), ARCHIVE_SCHEMA).select("*", "_metadata")
    ) as table:
        latest_df = load_history(spark, table, row_cap=20).rows
    assert "GreaterThanOrEqual(creation_time" not in get_physical_plan(
        latest_df, "formatted"
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        climate.daily_hottest_cities(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.fetch_failure_streaks,
        quality.late_arrival_report,
        quality.reading_gaps,
        quality.temperature_spikes,
        quality.topic_offset_audit,
        upkeep.reading_change_history,
    ],
)
def test_sliced_timeline_jobs_scan_input_once_after_count_and_sample(
    spark, awkward_dir, job
):
    with recorded_plans(spark) as eager_plans:
        result_df = job(spark, awkward_dir)
    assert len(eager_plans) <= 2 and all(
        "Sample" in plan or "ReadSchema: struct<>" in plan for plan in eager_plans
    )
    assert executed_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize(
    "job, scanned",
    [(live.stream_heat_alerts, "payload"), (ingest.fetch_to_board, "Scan csv")],
)
def test_staged_jobs_read_their_input_once(spark, awkward_dir, job, scanned):
    with recorded_plans(spark) as plans:
        job(spark, awkward_dir).collect()
    assert sum(scanned in plan for plan in plans) == 1


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    city_col = (
        when(col("id") % 3 == 0, "Rabat")
        .otherwise(col("id").cast("string"))
        .alias("city_name")
    )
    archive_df = spark.range(30_000, numPartitions=8).select(
        city_col, xxhash64("id").alias("filler")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            filter_watched_readings(archive_df, spark.range(1000).select(city_col))
        )
