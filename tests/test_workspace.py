"""Tests for staged results: workspace cleanup and reuse across reruns."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from skyledger.sources.workspace import (
    stage_resumable_result,
    stage_as_parquet,
    stage_result,
)
from tests.comparison import new_staged_tables


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_stage_result_deletes_intermediates_and_preserves_input(spark):
    input_df = stage_as_parquet(spark.range(10))

    def compute():
        even_df = stage_result(
            spark, lambda: stage_as_parquet(input_df.filter("id % 2 = 0"))
        )
        return stage_as_parquet(even_df.filter("id > 2")).filter("id < 8")

    with new_staged_tables(spark) as remaining_tables:
        result_df = stage_result(spark, compute)
    assert len(remaining_tables) == 1
    assert collect_sorted_ids(result_df) == [4, 6] and collect_sorted_ids(
        input_df
    ) == list(range(10))


def test_completed_result_is_reused(spark, tmp_path):
    checkpoint_dir = str(tmp_path / "progress [1]")
    assert collect_sorted_ids(
        stage_resumable_result(
            spark, lambda: stage_as_parquet(spark.range(3)), checkpoint_dir, "numbers"
        )
    ) == [0, 1, 2]
    assert collect_sorted_ids(
        stage_resumable_result(spark, pytest.fail, checkpoint_dir, "numbers")
    ) == [0, 1, 2]
    assert (
        collect_sorted_ids(
            stage_resumable_result(
                spark, lambda: spark.range(0), checkpoint_dir, "nothing"
            )
        )
        == []
    )


def test_incomplete_result_is_recomputed(spark, tmp_path):
    def build_failing_df():
        return spark.range(8, numPartitions=4).filter(
            assert_true(col("id") < 7).isNull()
        )

    with pytest.raises(PySparkException):
        stage_resumable_result(spark, build_failing_df, str(tmp_path), "numbers")
    assert collect_sorted_ids(
        stage_resumable_result(spark, lambda: spark.range(2), str(tmp_path), "numbers")
    ) == [0, 1]
