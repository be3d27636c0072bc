"""Compare Spark results with each other and with DuckDB, regardless of row order."""

import contextlib
import io
import itertools
import math
import re
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import Folder
from skyledger.sources.workspace import get_shared_root


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_strip_timezone(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if len(pair[0]) != len(pair[1]) or not all(map(_values_match, *pair))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(expected)
    assert_same_rows(table, expected)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After execution, this is the final adaptive plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute the query and return each shuffle's row count to three significant digits, in descending order."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
        get_physical_plan(df, "formatted"),
    )
    return sorted(map(float, counts), reverse=True)


@contextlib.contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plans run in the block, including writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_desc() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_desc()), -1
    )
    yield plans
    new_executions = itertools.takewhile(
        lambda execution: execution.executionId() > baseline_id, iter_executions_desc()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


@contextlib.contextmanager
def recorded_task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the completed task count of each stage run in the block."""
    tracker = spark.sparkContext.statusTracker()
    counts = []

    def get_job_ids() -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobIdsForGroup()

    baseline_id = max(get_job_ids(), default=-1)
    yield counts
    stage_ids = {
        stage_id
        for job_id in get_job_ids()
        if job_id > baseline_id
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    counts += [stage.numCompletedTasks for stage in stages if stage.numCompletedTasks]


@contextlib.contextmanager
def new_staged_tables(spark: SparkSession) -> Iterator[set[str]]:
    """Yield a set populated on exit with the names of the staged tables the block left in the workspace."""
    workspace = Folder(spark, f"{get_shared_root(spark)}/skyledger")
    new_tables = set()
    existing_tables = set(workspace.names())
    yield new_tables
    new_tables |= set(workspace.names()) - existing_tables


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, rounded_floats, repr(row)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
