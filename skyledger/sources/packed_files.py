"""The archive directory packed into a table with one row per file, which avoids file listing at any scale."""

import os
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from skyledger.functions.csv_text import is_part_file
from skyledger.operators.files import parse_archive_files
from skyledger.sources import tables
from skyledger.sources.filesystem import Folder
from skyledger.sources.part_files import FileListing, PartFiles
from skyledger.sources.workspace import new_folder


class PackedFiles(PartFiles):
    """Part files backed by a DataFrame with ``file_name``, ``modified_at`` and ``file_text`` columns."""

    def __init__(self, files: DataFrame):
        self._parts = files.filter(is_part_file(col("file_name")))

    @property
    def _listing(self) -> FileListing:
        return FileListing(self._parts, col("file_name"), col("modified_at"))

    def _names(self) -> DataFrame:
        return self._parts.select("file_name")

    def _names_and_times(self) -> DataFrame:
        return self._parts.select(
            "file_name", unix_micros("modified_at").alias("micros")
        )

    def _read_where(self, predicate: Column) -> DataFrame:
        return parse_archive_files(self._parts.filter(predicate))


def unpack_files(files: DataFrame, output_dir: str) -> int:
    """Write each row's ``file_text`` to ``output_dir/file_name`` and return the number of files.

    Spark's writers generate their own file names, so each task writes its rows through Arrow instead. Files are
    published atomically, which makes task retries idempotent. Mounted file systems also have ``modified_at``
    restored; HDFS and object stores keep the write time.
    """
    uri = Folder(files.sparkSession, output_dir).uri()
    contents_df = files.select(
        "file_name", unix_micros("modified_at"), col("file_text").cast("binary")
    )
    file_counts_df = contents_df.mapInArrow(partial(_write_files, uri), "files bigint")
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def restore_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``archive_files`` table in ``data_dir`` into a new working directory and return its path."""
    files_df = tables.archive_files(spark, data_dir)
    output_dir = new_folder(spark, "archive_files")
    unpack_files(
        tables.repartition_if_small(
            files_df, tables.table_path(data_dir, "archive_files"), "file_name"
        ),
        output_dir,
    )
    return output_dir


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root)
    # Object store writes are already atomic, and a rename there would copy the object.
    needs_temp_file = filesystem.type_name in ("local", "hdfs")
    temp_path = f"{root}/.unpacking-{uuid.uuid4().hex}"
    for batch in batches:
        for name, mtime_micros, content in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not a plain file name")
            target_path = f"{root}/{name}"
            if _is_restored(filesystem, target_path, content):
                continue
            with filesystem.open_output_stream(
                temp_path if needs_temp_file else target_path, compression=None
            ) as stream:
                stream.write(content)
            if isinstance(filesystem, arrow_fs.LocalFileSystem):
                os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
            if needs_temp_file:
                filesystem.move(temp_path, target_path)
        yield pa.record_batch({"files": [batch.num_rows]})


def _is_restored(filesystem: arrow_fs.FileSystem, path: str, content: bytes) -> bool:
    """Return whether a previous attempt wrote this file. Raise ``FileExistsError`` if its content differs."""
    if filesystem.get_file_info(path).type == arrow_fs.FileType.NotFound:
        return False
    with filesystem.open_input_stream(path, compression=None) as stream:
        if stream.read() != content:
            raise FileExistsError(f"{path} exists with other content")
    return True
