"""Read the archive from a directory of CSV files."""

from collections.abc import Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    unix_micros,
    url_decode,
)

from skyledger.functions.csv_text import PART_FILE_PREFIX, PART_FILE_SUFFIX
from skyledger.functions.json_text import decode_utf8
from skyledger.operators.files import parse_archive_files, parse_archive_lines
from skyledger.operators.shaping import coalesce_to_cluster_size
from skyledger.sources.filesystem import Folder, escape_glob, list_input_files
from skyledger.sources.part_files import FileListing, PartFiles
from skyledger.sources.tables import create_empty_table

# Files up to this size are validated and parsed whole, without a shuffle. Larger files are split across tasks.
WHOLE_FILE_BYTES = 8 << 20

_PART_FILE_GLOB = f"{PART_FILE_PREFIX}*{PART_FILE_SUFFIX}"
_FILE_MTIME_SCHEMA = "file_name string, micros bigint"
_FILE_SCHEMA = "content binary, _metadata struct<file_name: string, file_size: bigint, file_modification_time: timestamp>"


class ArchiveFolder(PartFiles):
    """Part files in a directory, listed once on first read. A missing directory is treated as empty.

    If the directory is the sink of a running archive stream, only committed files are visible.
    """

    def __init__(
        self, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._whole_file_bytes = whole_file_bytes

    @cached_property
    def _listing(self) -> FileListing:
        files_df = (
            self._open("binaryFile")
            if self._folder.exists()
            else create_empty_table(self._spark, _FILE_SCHEMA)
        )
        return FileListing(
            files_df, _file_name(), col("_metadata.file_modification_time")
        )

    def _names(self) -> DataFrame:
        return list_input_files(self._listing.files).select(
            _percent_decode(substring_index("uri", "/", -1)).alias("file_name")
        )

    def _names_and_times(self) -> DataFrame:
        # Scans skip empty files, so look up their modification times on the executors.
        files_df, file_name, modified_at = self._listing
        non_empty_files_df = coalesce_to_cluster_size(
            files_df.select(
                file_name.alias("file_name"), unix_micros(modified_at).alias("micros")
            )
        )
        empty_files_df = self._names().join(
            non_empty_files_df, "file_name", "left_anti"
        )
        return non_empty_files_df.union(
            empty_files_df.mapInArrow(
                partial(_get_modification_times, self._folder.uri()), _FILE_MTIME_SCHEMA
            )
        )

    def _read_where(self, predicate: Column) -> DataFrame:
        files_df = self._listing.files
        file_name = _file_name().alias("file_name")
        is_small = col("_metadata.file_size") <= self._whole_file_bytes
        file_text = decode_utf8(col("content")).alias("file_text")
        # Coalesce because Spark launches a task for every 32 files, however small they are.
        small_files_df = coalesce_to_cluster_size(
            files_df.filter(predicate & is_small).select(file_name, file_text)
        )
        if files_df.filter(predicate & ~is_small).isEmpty():
            return parse_archive_files(small_files_df)
        line = decode_utf8(col("value")).alias("line")
        large_file_lines_df = (
            self._open("text", lineSep="\n")
            .filter(predicate & ~is_small)
            .select(file_name, line)
        )
        return parse_archive_files(small_files_df).unionByName(
            parse_archive_lines(large_file_lines_df)
        )

    def _open(self, file_format: str, **options: str) -> DataFrame:
        return self._spark.read.load(
            escape_glob(self._folder.path),
            file_format,
            pathGlobFilter=_PART_FILE_GLOB,
            **options,
        )


def pack_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of small text files as one row per file. Spark skips hidden and zero-byte files."""
    return spark.read.load(escape_glob(path), "binaryFile").select(
        _file_name().alias("file_name"),
        col("modificationTime").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def _file_name() -> Column:
    """Return the decoded name of the input file."""
    return _percent_decode(col("_metadata.file_name"))


def _percent_decode(encoded_name: Column) -> Column:
    """Decode a percent-encoded file name, preserving plus signs, which Spark leaves unencoded."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def _get_modification_times(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each file's modification time, truncated to millisecond precision to match Spark's listing.

    A file deleted since the listing gets a time of 0, so it sorts as oldest.
    """
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    for batch in batches:
        file_infos = filesystem.get_file_info(
            [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
        )
        mtime_micros = [(info.mtime_ns or 0) // 1_000_000 * 1000 for info in file_infos]
        yield batch.append_column("micros", pa.array(mtime_micros, pa.int64()))
