"""Select and read the archive's ``part-*.csv`` files, whether they are stored in a directory or a table.

A file is valid if it is UTF-8 text with at least one line of five or more fields. Invalid files are skipped entirely.
"""

from abc import ABC, abstractmethod
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, timestamp_micros, unix_micros

from skyledger.operators.latest import get_top_rows
from skyledger.operators.shaping import coalesce_to_cluster_size
from skyledger.sources.workspace import stage_as_parquet

DEFAULT_FILE_CAP = 300

FileOrder = Literal["name", "modified"]


class NewFiles(NamedTuple):
    """Files that a job has not loaded yet: the ``file_name`` of each, and the rows of the valid ones."""

    names: DataFrame
    rows: DataFrame


class FileListing(NamedTuple):
    """A DataFrame with one row per part file, plus column expressions for file name and modification time."""

    files: DataFrame
    name: Column
    modified_at: Column


class PartFiles(ABC):
    """Base class for part file readers.

    Files are selected by predicates on name and modification time, which Spark applies before reading any content.
    """

    def read(self) -> DataFrame:
        """Read the rows of all valid files, each with its source ``file_name``."""
        return self._read_where(lit(True))

    def read_last(
        self, count: int = DEFAULT_FILE_CAP, by: FileOrder = "name"
    ) -> DataFrame:
        """Read the last ``count`` files. Empty and invalid files count toward the limit.

        Part file names contain a random ID, so only ``by="modified"`` selects the most recent files.
        """
        return self._read_where(self._is_among_last(count, by))

    def read_new(self, loaded_files_df: DataFrame) -> NewFiles | None:
        """Read the files whose names are not in ``loaded_files_df``, or return None if there are none.

        Files older than the oldest new file are skipped, so the cost scales with the data added since the last run.
        """
        files_df, file_name, modified_at = self._listing
        current_files_df = coalesce_to_cluster_size(
            files_df.select(
                file_name.alias("file_name"), unix_micros(modified_at).alias("micros")
            )
        )
        new_files_df = stage_as_parquet(
            current_files_df.join(loaded_files_df, "file_name", "left_anti").hint(
                "rebalance"
            )
        )
        min_mtime_micros = new_files_df.agg(F.min("micros")).first()[0]
        if min_mtime_micros is None:
            return None
        names_df = new_files_df.select("file_name")
        recent_rows_df = self._read_where(
            modified_at >= timestamp_micros(lit(min_mtime_micros))
        )
        return NewFiles(
            names_df, recent_rows_df.join(names_df, "file_name", "left_semi")
        )

    def _is_among_last(self, count: int, by: FileOrder) -> Column:
        if by not in ("name", "modified"):
            raise ValueError(f"files are ordered by 'name' or 'modified', not {by!r}")
        sort_keys_df = (
            self._names().withColumn("micros", lit(0))
            if by == "name"
            else self._names_and_times()
        )
        sort_cols = ["micros", "file_name"]
        cutoff = (
            get_top_rows(sort_keys_df, sort_cols, count)
            .agg(F.min(struct(*sort_cols)))
            .first()[0]
        )
        if cutoff is None:
            return lit(False)
        (_, file_name, modified_at), (cutoff_micros, cutoff_name) = (
            self._listing,
            cutoff,
        )
        if by == "name":
            return file_name >= cutoff_name
        cutoff_time = timestamp_micros(lit(cutoff_micros))
        return (modified_at >= cutoff_time) & (
            (modified_at > cutoff_time) | (file_name >= cutoff_name)
        )

    @property
    @abstractmethod
    def _listing(self) -> FileListing:
        """The listing of candidate part files."""

    @abstractmethod
    def _names(self) -> DataFrame:
        """Return the ``file_name`` of every part file, including empty files."""

    @abstractmethod
    def _names_and_times(self) -> DataFrame:
        """Return the ``file_name`` and modification time (``micros``) of every part file, including empty files."""

    @abstractmethod
    def _read_where(self, predicate: Column) -> DataFrame:
        """Read the rows of the valid files that match a predicate on the listing's columns."""
