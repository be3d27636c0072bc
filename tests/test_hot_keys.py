"""Test that tasks stay balanced under data skew, such as one key holding a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from skyledger.operators.shaping import get_shuffle_partitions
from skyledger.operators.timelines import Timeline, sample_for_skew
from skyledger.session import session_settings

ROW_COUNT = 60_000

# Time distributions for the hot key's rows. Rows for other keys are uniformly distributed.
HOT_KEY_POSITION_EXPRS = {
    "steady": "id * 1000",
    "in one burst": "5000000 + id div 3",
    "with times that are years off": "IF(id % 600 = 0, -1000000000000, id * 1000)",
    "in two distant bursts": "IF(id % 2 = 0, 0, 1000000000000) + id div 3",
    "all at one time": "7",
}


def make_skewed_df(spark, hot_position_expr: str):
    key_expr = "IF(id % 3 = 0, -1, id % 3000) AS key"
    position_expr = f"IF(id % 3 = 0, {hot_position_expr}, id * 1000) AS at"
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id", key_expr, position_expr
    )


def count_rows_per_task(df, timeline: Timeline) -> list[int]:
    sliced_df, _ = timeline.cut(df)
    partition_id = pmod(F.hash(*timeline.slice_keys), get_shuffle_partitions(df))
    return [row["count"] for row in sliced_df.groupBy(partition_id).count().collect()]


@pytest.mark.parametrize("shape", HOT_KEY_POSITION_EXPRS)
def test_splits_only_hot_key_and_balances_tasks(spark, shape):
    df = make_skewed_df(spark, HOT_KEY_POSITION_EXPRS[shape])
    timeline = Timeline(["key"], ["at", "id"]).fitted(sample_for_skew(df))
    assert timeline.hot_keys == df.filter("key = -1").select(xxhash64("key")).first()
    rows_per_task = count_rows_per_task(df, timeline)
    assert sum(rows_per_task) == ROW_COUNT
    assert max(rows_per_task) < 1.3 * ROW_COUNT / get_shuffle_partitions(df)


def test_splits_hot_keys_with_different_time_ranges_evenly(spark):
    key_expr = "CASE WHEN id % 10 < 3 THEN -1 WHEN id % 10 < 5 THEN -2 ELSE id % 30000 END AS key"
    df = spark.range(400_000, numPartitions=4).selectExpr(
        "id", key_expr, "IF(key = -2, id div 1000, id * 9000) AS at"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        timeline = Timeline(["key"], ["at", "id"]).fitted(sample_for_skew(df))
        assert len(timeline.hot_keys) == 2
        assert max(count_rows_per_task(df, timeline)) < 1.5 * 400_000 / 32


def test_detects_no_hot_keys_in_uniform_data(spark):
    df = spark.range(ROW_COUNT).selectExpr("id % 3000 AS key", "id AS at")
    assert Timeline(["key"], ["at"]).fitted(sample_for_skew(df)).hot_keys == ()
