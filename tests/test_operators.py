"""Test the distributed operators against brute-force reference implementations."""

import random
import statistics
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger.operators.clipping import sigma_clip
from skyledger.operators.components import connected_components
from skyledger.operators.fuzzy import SHORT_TEXT_LENGTH, find_closest_matches
from skyledger.operators.names import apply_rule_table
from skyledger.operators.quantiles import exact_quantiles
from skyledger.operators.ranking import with_global_rank
from skyledger.operators.splitting import split_at_median_time
from skyledger.operators.timelines import (
    Timeline,
    collapse_runs,
    sample_for_skew,
    with_preceding_max,
    with_lag_and_lead,
    with_running_sums,
)
from skyledger.schemas import NAME_RULE_SCHEMA
from skyledger.session import session_settings
from tests.awkward_data import COMMON_NAMES, EDGE_CASE_NAMES, generate_edge_case_tables
from tests.builders import START_TIME, make_df
from tests.comparison import assert_same_rows

SLICE_CONFIGS = [
    {"slice_width": 1},
    {"slice_width": 7},
    {"slice_width": 1000},
    {"hot": ["sticky", "flat"]},
    {"hot": []},
]


def make_sequences() -> dict[str, list[tuple[int, int | None]]]:
    """Return (position, value) pairs per key, with short, long and full-length runs of equal values."""
    rng = random.Random(1)
    value_pools = {"mixed": [1, 2, None], "sticky": [1] * 12 + [2], "flat": [None]}
    sequences = {
        key: [
            (pos, rng.choice(pool)) for pos in sorted(rng.sample(range(-90, 200), 150))
        ]
        for key, pool in value_pools.items()
    }
    return sequences | {"single": [(5, 1)]}


def make_table_and_timeline(spark, slice_width=1, hot=None):
    rows = [
        (key, *point) for key, points in make_sequences().items() for point in points
    ]
    df = make_df(spark, rows, "key string, at int, value int")
    timeline = Timeline(["key"], ["at"], col("at"), slice_width)
    return df, (
        timeline if hot is None else timeline.fitted(df.filter(col("key").isin(hot)))
    )


@pytest.mark.parametrize("cuts", SLICE_CONFIGS)
def test_lag_and_lead_across_slices(spark, cuts):
    expected = []
    for key, points in make_sequences().items():
        positions = [None, *(pos for pos, _ in points), None]
        expected += [
            (key, *positions[index : index + 3]) for index in range(len(points))
        ]
    actual_df = with_lag_and_lead(*make_table_and_timeline(spark, **cuts))
    assert_same_rows(
        actual_df.selectExpr("key", "previous.at AS before", "at", "next.at AS after"),
        expected,
    )


@pytest.mark.parametrize("cuts", SLICE_CONFIGS)
def test_preceding_max_across_slices(spark, cuts):
    expected = [
        (
            key,
            pos,
            value,
            max(
                (prior for _, prior in points[:index] if prior is not None),
                default=None,
            ),
        )
        for key, points in make_sequences().items()
        for index, (pos, value) in enumerate(points)
    ]
    assert_same_rows(
        with_preceding_max(*make_table_and_timeline(spark, **cuts), "value", "peak"),
        expected,
    )


@pytest.mark.parametrize("cuts", SLICE_CONFIGS)
def test_runs_are_merged_and_numbered_across_slices(spark, cuts):
    expected = []
    for key, points in make_sequences().items():
        runs = [
            (value, [pos for pos, _ in run])
            for value, run in groupby(points, key=lambda point: point[1])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        for run_number, ((value, positions), next_start) in enumerate(
            zip(runs, next_starts), 1
        ):
            expected.append(
                (key, run_number, value, positions[0], len(positions), next_start)
            )
    df, timeline = make_table_and_timeline(spark, **cuts)
    actual_df = collapse_runs(
        df.withColumn("size", lit(1)),
        timeline,
        ["value"],
        {"at": F.min, "size": F.sum},
        "at",
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("cuts", SLICE_CONFIGS)
def test_running_sums_across_slices(spark, cuts):
    expected = []
    for key, points in make_sequences().items():
        sums = list(accumulate(value or 0 for _, value in points))
        expected += [
            (key, pos, value or 0, running_sum, sums[-1])
            for (pos, value), running_sum in zip(points, sums)
        ]
    df, timeline = make_table_and_timeline(spark, **cuts)
    assert_same_rows(with_running_sums(df.fillna(0), timeline, ["value"]), expected)


@pytest.mark.parametrize("count", [2, 4, 500])
def test_median_split_uses_tiebreaker_for_equal_timestamps(spark, count):
    tied_df = make_df(
        spark,
        [(START_TIME, f"name {i:03}") for i in range(count)],
        "at timestamp, name string",
    )
    earlier, later = (
        [row.name for row in part_df.collect()]
        for part_df in split_at_median_time(tied_df, "at", "name")
    )
    assert max(earlier) < min(later) and len(earlier) + len(later) == count
    assert count / 3 < len(earlier) < 2 * count / 3


def test_global_rank_is_consecutive_across_partitions(spark):
    names = sorted(
        {name for name in EDGE_CASE_NAMES if name is not None}
        | {f"city {i}" for i in range(300)}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_rank(
            make_df(spark, [(name,) for name in reversed(names)], "name string"),
            ["name"],
        )
        assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(ranked_df, list(enumerate(names, 1)))


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, spoke) for spoke in range(1400, 1600)),
        (2000, 2000),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(make_df(spark, edges, "one int, other int"))
    assert_same_rows(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowding", [1.0, 1.5 / SHORT_TEXT_LENGTH**2])
def test_fuzzy_match_selects_by_distance_then_rank_at_any_length(spark, crowding):
    rng, alphabet = random.Random(3), "abcé🌧"

    def mutate(text: str) -> str:
        for _ in range(rng.choice([0, 1, 2, 2, 2, 3])):
            pos = rng.choice(
                [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
            )
            inserted, num_deleted = rng.choice(
                [(rng.choice(alphabet), 0), (rng.choice(alphabet), 1), ("", 1)]
            )
            text = text[:pos] + inserted + text[pos + num_deleted :]
        return text

    lengths = [
        0,
        1,
        2,
        3,
        8,
        *range(SHORT_TEXT_LENGTH - 2, SHORT_TEXT_LENGTH + 4),
        SHORT_TEXT_LENGTH + 37,
    ]
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    ranks = {
        text: rng.random()
        for original in originals
        for text in (original, mutate(original), mutate(original))
    }
    queries = sorted({mutate(text) for text in originals for _ in range(40)})
    expected = []
    for text in queries:
        candidates = [
            candidate for candidate in ranks if abs(len(text) - len(candidate)) < 3
        ]
        scored = [
            (edit_distance(text, candidate), ranks[candidate], candidate)
            for candidate in candidates
        ]
        if scored and min(scored)[0] <= 2:
            expected.append((text, *min(scored)))
    lookup_df = make_df(spark, ranks.items(), "text string, rank double")
    assert_same_rows(
        find_closest_matches(
            make_df(spark, zip(queries), "text string"), lookup_df, crowding
        ),
        expected,
    )


@pytest.mark.parametrize("max_values_per_task", [1000, 20])
def test_sigma_clip_matches_reference_in_single_task_and_distributed_modes(
    spark, max_values_per_task
):
    rng = random.Random(4)
    samples = {
        "layered": [round(rng.uniform(15, 25), 1) for _ in range(200)]
        + [45.0, 300.0, -9999.0],
        "constant": [0.1] * 30,
        "on the limit": [0.0] * 9 + [10.0],
        "single": [7.0],
    }
    expected = []
    for key, values in samples.items():
        inliers, prev_inliers = values, None
        while inliers != prev_inliers:
            prev_inliers, mean, stddev = (
                inliers,
                statistics.fmean(inliers),
                statistics.pstdev(inliers),
            )
            inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-9
            ]
        expected.append((key, len(inliers), len(values) - len(inliers), mean, stddev))
    rows = [(key, value) for key, values in samples.items() for value in values]
    df = make_df(spark, rows, "key string, value double")
    assert_same_rows(sigma_clip(df, max_values_per_task=max_values_per_task), expected)


@pytest.mark.parametrize("hot_size", [3, 5000])
def test_quantiles_interpolate_like_numpy(spark, hot_size):
    probabilities = [0.0, 0.1, 0.5, 0.75, 1.0]
    groups = {
        size: random.Random(size).choices([1.0, 2.5, 2.5, 9.0, -4.0], k=size)
        for size in (1, 2, 11, 40)
    }
    groups[hot_size] = np.random.default_rng(7).normal(size=hot_size).tolist()
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, rows, "key int, x double")
    actual = exact_quantiles(
        df, sample_for_skew(df), ["key"], {"x": probabilities}
    ).collect()
    assert {row.key for row in actual} == set(groups)
    for row in actual:
        assert (row.x, row.x_count) == (
            pytest.approx(np.quantile(groups[row.key], probabilities)),
            row.key,
        )


def test_rule_matching_is_the_same_above_and_below_inline_limit(spark):
    names_df = make_df(
        spark, zip({*COMMON_NAMES, *EDGE_CASE_NAMES}), "city_name string"
    )
    rules_df = make_df(
        spark,
        [*generate_edge_case_tables()["name_rules"], (9, "contains", "", "Anything")],
        NAME_RULE_SCHEMA,
    )
    assert_same_rows(
        apply_rule_table(names_df, rules_df, max_inline_rules=2),
        apply_rule_table(names_df, rules_df),
    )
