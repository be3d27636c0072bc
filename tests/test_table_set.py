from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.sources import table_set
from skyledger.sources.table_set import TableSpec, TableSet
from skyledger.sources.workspace import new_folder, get_shared_root
from tests.builders import make_df
from tests.comparison import assert_same_rows

SCHEMA = "key string, total bigint"
TABLES = {
    "plain": TableSpec(SCHEMA),
    "sums": TableSpec(
        SCHEMA, lambda df: df.groupBy("key").agg(F.sum("total").alias("total"))
    ),
}


def replace_plain_table(store, total):
    with store.commit() as commit:
        commit.replace("plain", make_df(store.spark, [("a", total)], SCHEMA))


def test_commits_are_atomic_and_snapshots_are_isolated(spark, tmp_path):
    writer, reader = (TableSet(spark, str(tmp_path), TABLES) for _ in range(2))
    replace_plain_table(writer, 1)
    initial_snapshot = reader.snapshot()
    with pytest.raises(InterruptedError), writer.commit() as commit:
        commit.replace("plain", make_df(spark, [("a", 2)], SCHEMA))
        assert_same_rows(commit.read("plain"), [("a", 2)])
        raise InterruptedError
    assert_same_rows(reader.snapshot().read("plain"), [("a", 1)])
    replace_plain_table(writer, 3)
    assert_same_rows(reader.snapshot().read("plain"), [("a", 3)])
    assert_same_rows(initial_snapshot.read("plain"), [("a", 1)])


def test_appends_are_aggregated_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "FOLDERS_PER_MERGE", 2)
    store = TableSet(spark, str(tmp_path), TABLES)
    for _ in range(5):
        with store.commit() as commit:
            commit.append(
                "sums", make_df(spark, [("a", 1), ("a", 1), ("b", 1)], SCHEMA)
            )
    assert len(store.snapshot().parts["sums"]) == 2
    assert_same_rows(store.snapshot().read("sums"), [("a", 10), ("b", 5)])


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, tmp_path):
    replace_plain_table(TableSet(spark, str(tmp_path), TABLES), 0)
    previous_run_folders = set((tmp_path / "data").iterdir())
    store = TableSet(spark, str(tmp_path), TABLES, retained=2)
    for total in range(1, 5):
        replace_plain_table(store, total)
    remaining_folders = set((tmp_path / "data").iterdir())
    assert previous_run_folders < remaining_folders and len(remaining_folders) == 3
    (current_part,) = store.snapshot().parts["plain"]
    unused_names = {path.rpartition("/")[2] for path in store.unused_folders()}
    assert unused_names == {path.name for path in remaining_folders} - {
        current_part["folder"]
    }
    assert_same_rows(store.snapshot().read("plain"), [("a", 4)])


def test_later_concurrent_commit_fails_with_conflict(spark, tmp_path):
    slow_writer, fast_writer = (
        TableSet(spark, str(tmp_path), TABLES) for _ in range(2)
    )
    with pytest.raises(FileExistsError), slow_writer.commit() as commit:
        commit.notes["writer"] = "slow"
        replace_plain_table(fast_writer, 1)
    assert slow_writer.snapshot().notes == {}


def test_working_folders_are_under_shared_root(spark):
    assert new_folder(spark, "trial").startswith(get_shared_root(spark) + "/")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
