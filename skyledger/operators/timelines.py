"""Skew-aware window operations that avoid processing all rows of a hot key in one task.

A window partitioned by key alone creates a straggler task for each hot key. These operators split hot keys into
ordered ranges (slices) and run the window per slice. A second window resolves the slice boundaries using only one
or two rows per slice. Other keys are not split and need just one regular window. The choice of split points
affects performance, never the result.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from skyledger.operators.shaping import (
    filter_without_pushdown,
    evaluate_once,
    get_shuffle_partitions,
)

Aggregations = Mapping[str, Callable[[str], Column]]

PROBED_ROWS_PER_TASK = 200

_MAX_SPLIT_POINTS = 1 << 16
_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_FULL_PARTITION_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample a small number of rows per shuffle partition for hot key detection in ``Timeline.fitted``."""
    sample_size = PROBED_ROWS_PER_TASK * get_shuffle_partitions(rows)
    return rows.sample(sample_size / max(rows.count(), sample_size), seed=0)


@dataclass(frozen=True)
class Timeline:
    """A window layout partitioned by non-null ``keys`` and sorted by ``order``, which must be unique within a key.

    A ``fitted`` timeline splits only the keys whose hash is in ``hot_keys``, each at its own quantiles. An unfitted
    one splits every key at each multiple of ``slice_width`` in ``position``, a numeric expression that must be
    non-decreasing in sort order. ``partitions`` overrides the session's shuffle partition count; small partitions
    are still coalesced.
    """

    keys: Sequence[str]
    order: Sequence[str]
    position: Column | None = None
    slice_width: float = 1.0
    hot_keys: tuple[int, ...] | None = None
    has_hot_copies: bool = False
    partitions: int | None = None

    def fitted(self, probed: DataFrame) -> "Timeline":
        """Return a copy with split points fitted to ``probed``, the rows derived from a ``sample_for_skew`` sample.

        A key is hot if it would fill half a task, so the task count bounds the number of hot keys. Split points come
        from the key's own sampled rows, so its slices are similar in size even when the data is clustered in time.
        Duplicate rows always share a slice; ``has_hot_copies`` indicates that a hot key has a group of duplicates
        that would fill a tenth of a task.
        """
        sort_key = struct(xxhash64(*self.keys).alias("_key"), *self.order)
        stride = max(
            2,
            math.ceil(
                PROBED_ROWS_PER_TASK
                * get_shuffle_partitions(probed)
                / _MAX_SPLIT_POINTS
            ),
        )
        key_samples_df = probed.groupBy(sort_key["_key"].alias("key")).agg(
            sort_array(collect_list(sort_key)).alias("points")
        )
        splits_json = to_json(F.filter("points", lambda _, index: index % stride == 0))
        hot_key_splits = dict(
            key_samples_df.filter(size("points") > PROBED_ROWS_PER_TASK / 2)
            .select("key", splits_json)
            .collect()
        )
        split_arrays = from_json(
            lit(f"[{','.join(hot_key_splits.values())}]"),
            ArrayType(key_samples_df.schema["points"].dataType),
        )
        position = _bisect_right(
            sort_array(flatten(split_arrays)),
            sort_key,
            PROBED_ROWS_PER_TASK * get_shuffle_partitions(probed),
        )
        duplicate_counts = (
            len(list(group))
            for splits in hot_key_splits.values()
            for _, group in groupby(json.loads(splits))
        )
        has_hot_duplicates = any(
            (count - 1) * stride >= PROBED_ROWS_PER_TASK / 10
            for count in duplicate_counts
        )
        return replace(
            self,
            position=position,
            slice_width=1.0,
            hot_keys=tuple(hot_key_splits),
            has_hot_copies=has_hot_duplicates,
        )

    def cut(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Repartition by slice and return two DataFrames: all rows, and only the rows of hot keys."""
        if self.hot_keys == ():
            unsplit_df = self._shuffled(rows, self.keys).withColumn(
                _SLICE_COLUMN, lit(0)
            )
            return unsplit_df, unsplit_df.limit(0)
        is_hot = (
            lit(True)
            if self.hot_keys is None
            else xxhash64(*self.keys).isin(*self.hot_keys)
        )
        bucketed_df = evaluate_once(
            rows,
            _SLICE_COLUMN,
            when(is_hot, floor(self.position / self.slice_width)).otherwise(0),
        )
        # Apply the not-null filters that a later join would infer, so both branches reuse the same shuffle.
        keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in self.slice_keys)
        sliced_df = self._shuffled(bucketed_df.filter(keys_not_null), self.slice_keys)
        return sliced_df, filter_without_pushdown(sliced_df, is_hot)

    def _shuffled(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            rows.repartition(*keys)
            if self.partitions is None
            else rows.hint("rebalance", self.partitions, *keys)
        )

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN]

    def within_slice(self, *order: str) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*(order or self.order))

    def across_slices(self, *order: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN, *order)


def _bisect_right(ascending: Column, value: Column, max_size: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(get(ascending, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(max_size.bit_length()))]),
        lit(0),
        advance,
    )


def with_lag_and_lead(
    rows: DataFrame, timeline: Timeline, value_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' order columns and ``value_columns``.

    ``previous`` is null for a key's first row, and ``next`` is null for its last.
    """
    row_struct = struct(*timeline.order, *value_columns)
    slice_window = timeline.within_slice()
    cross_slice_window = timeline.across_slices()
    sliced_df, hot_df = timeline.cut(rows)
    boundaries_df = hot_df.groupBy(*timeline.slice_keys).agg(
        lag(F.max(row_struct)).over(cross_slice_window).alias("_before"),
        lead(F.min(row_struct)).over(cross_slice_window).alias("_after"),
    )
    lag_lead_df = sliced_df.withColumns(
        {
            "previous": lag(row_struct).over(slice_window),
            "next": lead(row_struct).over(slice_window),
        }
    )
    return lag_lead_df.join(boundaries_df, timeline.slice_keys, "left").select(
        *rows.columns,
        coalesce("previous", "_before").alias("previous"),
        coalesce("next", "_after").alias("next"),
    )


def with_preceding_max(
    rows: DataFrame, timeline: Timeline, column: str, name: str
) -> DataFrame:
    """Add a column ``name`` with the maximum of ``column`` over a key's preceding rows; null for its first row."""
    sliced_df, hot_df = timeline.cut(rows)
    preceding_slices_max = F.max(F.max(column)).over(
        timeline.across_slices().rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    boundaries_df = hot_df.groupBy(*timeline.slice_keys).agg(
        preceding_slices_max.alias("_carried")
    )
    local_max_df = sliced_df.withColumn(
        name,
        F.max(column).over(timeline.within_slice().rowsBetween(*_PRECEDING_ROWS_FRAME)),
    )
    joined_df = local_max_df.join(boundaries_df, timeline.slice_keys, "left")
    return joined_df.select(*rows.columns, greatest(name, "_carried").alias(name))


def with_running_sums(
    rows: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """For each column, add ``<name>_so_far`` (running sum including the current row) and ``<name>_total`` per key."""

    def build_sum_columns(
        window: WindowSpec, running_frame: tuple[int, int], prefix: str
    ) -> dict[str, Column]:
        frames = {
            "so_far": window.rowsBetween(*running_frame),
            "total": window.rowsBetween(*_FULL_PARTITION_FRAME),
        }
        return {
            f"{prefix}{name}_{suffix}": F.sum(name).over(frames[suffix])
            for name in columns
            for suffix in frames
        }

    sliced_df, hot_df = timeline.cut(rows)
    slice_totals_df = hot_df.groupBy(*timeline.slice_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    boundaries_df = slice_totals_df.withColumns(
        build_sum_columns(timeline.across_slices(), _PRECEDING_ROWS_FRAME, "_")
    ).drop(*columns)
    joined_df = sliced_df.withColumns(
        build_sum_columns(timeline.within_slice(), _CUMULATIVE_FRAME, "")
    ).join(boundaries_df, timeline.slice_keys, "left")
    return joined_df.select(
        *rows.columns,
        *(
            (zeroifnull(f"_{name}_so_far") + col(f"{name}_so_far")).alias(
                f"{name}_so_far"
            )
            for name in columns
        ),
        *(
            coalesce(f"_{name}_total", f"{name}_total").alias(f"{name}_total")
            for name in columns
        ),
    )


def collapse_runs(
    rows: DataFrame,
    timeline: Timeline,
    state: Sequence[str],
    totals: Aggregations,
    peek: str,
) -> DataFrame:
    """Collapse each run of consecutive rows with null-safe equal ``state`` columns into one row (gaps and islands).

    ``totals`` maps columns to aggregates that can be reapplied to partial results, such as ``F.sum`` or ``F.min``.
    Each output row has the keys, a 1-based ``run_no``, the state, the aggregates, and ``next_<peek>``: the next run's
    aggregated ``peek`` column, null for the last run. Ties in the sort order are allowed if the rows have equal state.
    """
    partial_runs_df, hot_partial_runs_df = (
        _pieces(df, timeline, state, totals, peek) for df in timeline.cut(rows)
    )
    joined_df = partial_runs_df.join(
        _resolve_run_boundaries(hot_partial_runs_df, timeline, state, totals, peek),
        timeline.slice_keys,
        "left",
    )
    merged_run = coalesce(
        when(col("_next").isNull(), col("_last_run")), struct(*totals, "_next")
    )
    return joined_df.filter(
        (col("_piece") > 1) | ~col("_continues").eqNullSafe(True)
    ).select(
        *timeline.keys,
        (coalesce("_first_run_no", lit(1)) + col("_piece") - 1).alias("run_no"),
        *state,
        *(merged_run[name].alias(name) for name in totals),
        merged_run["_next"][peek].alias(f"next_{peek}"),
    )


def _pieces(
    sliced_df: DataFrame,
    timeline: Timeline,
    state: Sequence[str],
    totals: Aggregations,
    peek: str,
) -> DataFrame:
    """Aggregate the partial runs within each slice, numbered by ``_piece``. ``_next`` is null for a slice's last run."""
    slice_window = timeline.within_slice()
    current_state = struct(*state)
    return (
        sliced_df.withColumn(
            "_opens", ~current_state.eqNullSafe(lag(current_state).over(slice_window))
        )
        .withColumn(
            "_piece",
            count_if("_opens").over(slice_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*timeline.slice_keys, "_piece", *state)
        .agg(*(agg_func(name).alias(name) for name, agg_func in totals.items()))
        .withColumn("_next", lead(struct(peek)).over(timeline.within_slice("_piece")))
    )


def _resolve_run_boundaries(
    partial_runs_df: DataFrame,
    timeline: Timeline,
    state: Sequence[str],
    totals: Aggregations,
    peek: str,
) -> DataFrame:
    """Resolve runs that cross slice boundaries, using the first and last partial run of each slice.

    Returns one row per slice with ``_continues`` (whether its first run started in an earlier slice),
    ``_first_run_no``, and ``_last_run`` (the full aggregates of its last run, which may extend into later slices).
    """
    cross_slice_window = timeline.across_slices("_piece")
    current_state = struct(*state)
    is_first = col("_piece") == 1
    is_continuation = current_state.eqNullSafe(
        lag(current_state).over(cross_slice_window)
    )
    new_run_count = when(is_first, (~is_continuation).cast("int")).otherwise(
        col("_piece") - 1
    )
    run_window = Window.partitionBy(*timeline.keys, "_run_no")
    merged_run = struct(
        *(
            agg_func(name).over(run_window).alias(name)
            for name, agg_func in totals.items()
        ),
        max_by("_next", _SLICE_COLUMN).over(run_window).alias("_next"),
    )
    return (
        partial_runs_df.filter(is_first | col("_next").isNull())
        .withColumns(
            {
                "_new_runs": new_run_count,
                "_next": coalesce("_next", lead(struct(peek)).over(cross_slice_window)),
            }
        )
        .withColumn(
            "_run_no",
            F.sum("_new_runs").over(cross_slice_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .withColumn("_run", merged_run)
        .groupBy(*timeline.slice_keys)
        .agg(
            bool_or(col("_new_runs") == 0).alias("_continues"),
            F.min("_run_no").alias("_first_run_no"),
            max_by("_run", "_piece").alias("_last_run"),
        )
    )
