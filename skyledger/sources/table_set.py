"""Parquet tables with atomic, versioned multi-table commits.

Plain Parquet directories cannot be updated in place, and jobs such as the live snapshot update several tables at
once. New rows therefore always go to a new directory under ``data/``, and a small JSON manifest under ``commits/``,
written last, lists the directories that make up each table. Readers use the latest manifest, so they never see a
partial commit or the output of a failed attempt. Assumes a single writer at a time.
"""

import copy
import json
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import column_names
from skyledger.sources.filesystem import Folder, escape_glob
from skyledger.sources.tables import create_empty_table
from skyledger.sources.workspace import unique_name

# Compact this many appended directories of the same generation into one, to keep a table's directory count low.
FOLDERS_PER_MERGE = 8
# Retain superseded directories for this many more commits, so that in-flight reads can finish.
RETAINED_COMMITS = 100


@dataclass(frozen=True)
class TableSpec:
    """The schema, merge function and partitioning of a table.

    ``combine`` merges rows from multiple commits into the table's content, such as the latest row or the sum per
    key. It must preserve the schema and give the same result however the rows are batched across calls. This
    enables merge-on-read: an upsert only has to append its own rows.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()


class Snapshot:
    """All tables in a set as of one commit. ``notes`` holds the scalar metadata committed with them."""

    def __init__(
        self,
        table_set: "TableSet",
        number: int,
        parts: dict[str, list[dict]],
        notes: dict,
    ):
        self._owner = table_set
        self.number = number
        self.parts = parts
        self.notes = notes

    def read(self, name: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self._read_parts(name, self.parts.get(name, []))

    def is_seeded(self, name: str) -> bool:
        return f"{name}_seeded" in self.notes

    def _read_parts(self, name: str, parts: list[dict]) -> DataFrame:
        spark = self._owner.spark
        spec = self._owner.tables[name]
        if not parts:
            return create_empty_table(spark, spec.schema)
        paths = [
            escape_glob(part.get("link") or f"{self._owner.data.path}/{part['folder']}")
            for part in parts
        ]
        path_groups = [[path] for path in paths] if spec.partition_by else [paths]
        df = reduce(
            DataFrame.unionByName,
            (spark.read.schema(spec.schema).parquet(*group) for group in path_groups),
        )
        if spec.combine and len(parts) > 1:
            df = spec.combine(df)
        return df.select(*column_names(spec.schema))


class Commit(Snapshot):
    """A pending snapshot. Its uncommitted changes are visible to its own ``read``, but not to other readers."""

    def __init__(self, table_set: "TableSet", base_snapshot: Snapshot):
        super().__init__(
            table_set,
            base_snapshot.number + 1,
            copy.deepcopy(base_snapshot.parts),
            dict(base_snapshot.notes),
        )
        self.written: set[str] = set()

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Compaction of later appends does not rewrite these rows."""
        self.parts[name] = [self._write(name, rows, generation=None)]

    def append(
        self, name: str, rows: DataFrame, *, combined: bool = False
    ) -> DataFrame:
        """Append rows and return them as stored. The table's ``combine`` runs first unless ``combined`` is true."""
        combine = self._owner.tables[name].combine
        new_part = self._write(
            name, combine(rows) if combine and not combined else rows, generation=0
        )
        parts = self.parts.setdefault(name, [])
        parts.append(new_part)
        while _is_full_generation(latest_parts := parts[-FOLDERS_PER_MERGE:]):
            compacted_part = self._write(
                name,
                self._read_parts(name, latest_parts),
                latest_parts[0]["generation"] + 1,
            )
            parts[-FOLDERS_PER_MERGE:] = [compacted_part]
        return self._read_parts(name, [new_part])

    def start_from(self, name: str, path: str) -> None:
        """Initialize the table as a writable shallow clone of existing Parquet data, which is never modified."""
        self.parts[name] = [
            {"link": Folder(self._owner.spark, path).path, "generation": None}
        ]

    def _write(self, name: str, rows: DataFrame, generation: int | None) -> dict:
        spec = self._owner.tables[name]
        folder = unique_name(name)
        rows = rows.select(*column_names(spec.schema))
        if spec.partition_by:
            rows = rows.hint("rebalance", *spec.partition_by)
        rows.write.parquet(
            f"{self._owner.data.path}/{folder}", partitionBy=list(spec.partition_by)
        )
        self.written.add(folder)
        return {"folder": folder, "generation": generation}


def _is_full_generation(parts: list[dict]) -> bool:
    return (
        len(parts) == FOLDERS_PER_MERGE
        and len({part["generation"] for part in parts}) == 1
    )


class TableSet:
    """A set of tables that share a root directory and a commit log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, TableSpec],
        retained: int = RETAINED_COMMITS,
    ):
        self.spark = spark
        self.tables = tables
        self.data = Folder(spark, f"{folder}/data")
        self._commits = Folder(spark, f"{folder}/commits")
        self._retained = retained
        self._own_commits: deque[Commit] = deque()
        self._own_folders: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, or an empty one numbered 0 if there are no commits yet."""
        latest_manifest_name = self._commits.last_name("[0-9]*.json")
        if latest_manifest_name is None:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, **json.loads(self._commits.read_text(latest_manifest_name))
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and commit them atomically on exit, unless the block raises or changes nothing."""
        base_snapshot = self.snapshot()
        pending_commit = Commit(self, base_snapshot)
        yield pending_commit
        if (pending_commit.parts, pending_commit.notes) == (
            base_snapshot.parts,
            base_snapshot.notes,
        ):
            return
        manifest = {
            "number": pending_commit.number,
            "parts": pending_commit.parts,
            "notes": pending_commit.notes,
        }
        self._commits.create_text(
            _commit_file_name(pending_commit.number), json.dumps(manifest)
        )
        self._own_commits.append(pending_commit)
        self._own_folders |= pending_commit.written
        self._remove_superseded()

    def seed(self, name: str, rows: DataFrame) -> None:
        """Load a table's initial rows. Later calls for that table are no-ops, so it is safe to call on every run."""
        with self.commit() as commit:
            if not commit.is_seeded(name):
                commit.append(name, rows)
                commit.notes[f"{name}_seeded"] = True

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit. Delete them only when no reader or writer is active."""
        referenced_folders = {
            part.get("folder")
            for parts in self.snapshot().parts.values()
            for part in parts
        }
        return [
            f"{self.data.path}/{name}"
            for name in self.data.names()
            if name not in referenced_folders
        ]

    def _remove_superseded(self) -> None:
        """Delete this instance's expired manifests and unreferenced data. Files from other runs are never deleted."""
        if len(self._own_commits) <= self._retained:
            return
        self._commits.remove(_commit_file_name(self._own_commits.popleft().number))
        referenced_folders = {
            part.get("folder")
            for commit in self._own_commits
            for parts in commit.parts.values()
            for part in parts
        }
        for folder in self._own_folders - referenced_folders:
            self.data.remove(folder)
        self._own_folders &= referenced_folders


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
