"""Register the archive in the catalog, and load history from the table with a fallback to the raw files."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Literal, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.csv_text import (
    ARCHIVE_FIELDS,
    NON_BLANK_LINE_REGEX,
    typed_field_sql,
)
from skyledger.operators.latest import DEFAULT_ROW_CAP, get_latest_rows, get_top_rows
from skyledger.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from skyledger.sources.filesystem import Folder, sample_file_names
from skyledger.sources.part_files import DEFAULT_FILE_CAP, PartFiles
from skyledger.sources.tables import create_empty_table, scan_stored_readings
from skyledger.sources.workspace import get_shared_root, unique_name

DEFAULT_DATABASE = "weather"
DEFAULT_TABLE = "archived_readings"
WORKING_DATABASE = "skyledger_work"
MIN_SAMPLED_FILES = 8

_RAW_TABLE_SUFFIXES = ("__fields", "__misnamed")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_VISIBLE_FILES_OPTION = "pathGlobFilter '[!._]*'"
# File extensions that trigger decompression in Spark's text readers.
_COMPRESSED_NAME_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_IS_MISNAMED = f"_metadata.file_name RLIKE r'{_COMPRESSED_NAME_PATTERN}'"
# Spark initializes a CSV reader per file. Up to this size, that overhead exceeds the parsing time.
_SMALL_FILE_BYTES = 64 << 10
_IS_READ_WHOLE = f"(_metadata.file_size <= {_SMALL_FILE_BYTES} OR {_IS_MISNAMED})"
_COLUMNAR_EXTENSIONS = (".parquet", ".orc")

# The CSV parser allocates a buffer per file. At the default size, that costs more than parsing a small file.
_CSV_BUFFER_CHARS = 16_384

_log = logging.getLogger(__name__)


class History(NamedTuple):
    """Recent archive rows and the source they were loaded from."""

    origin: Literal["table", "files"]
    rows: DataFrame


def qualified_name(database: str, table: str) -> str:
    """Return the qualified table name with both identifiers quoted and escaped for SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def register_archive_table(
    spark: SparkSession,
    archive_dir: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    *,
    quoted_line_breaks: bool = False,
) -> str:
    """Register a typed five-column view over a CSV directory, without copying data, and return its quoted name.

    The view reads every file that does not start with ``.`` or ``_`` as UTF-8 text, regardless of extension. Only
    in-progress copies (``*._COPYING_``) are hidden by Spark itself. Spark's CSV tables parse ``72F`` as a number and
    assume ``.gz`` files are compressed, so the view casts the fields of raw external tables instead.

    An existing external table or view with the same name is dropped, leaving its files intact. A managed table is
    rejected, because dropping it would delete its files. ``quoted_line_breaks`` enables multiline quoted fields. It is
    meant for directories written only by the archive stream, and skips the scan for files with other extensions.
    """
    view_name, csv_table, binary_table = (
        qualified_name(database, table + suffix)
        for suffix in ("", *_RAW_TABLE_SUFFIXES)
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    _drop_keeping_files(spark, [view_name, csv_table, binary_table])
    # Spark lists a table's directory for every statement that references it, so set the real location last.
    placeholder_location = _quote_location(
        spark,
        f"{spark.catalog.getDatabase(_quote_identifier(database)).locationUri}/{unique_name('empty')}",
    )
    spark.sql(
        f"CREATE TABLE {csv_table} ({ARCHIVE_FIELDS}) USING csv LOCATION {placeholder_location} "
        f"OPTIONS ({_VISIBLE_FILES_OPTION}, multiLine {quoted_line_breaks}, inputBufferSize {_CSV_BUFFER_CHARS})"
    )
    raw_query = f"SELECT * FROM {csv_table}"
    if not quoted_line_breaks:
        spark.sql(
            f"CREATE TABLE {binary_table} ({_BINARY_FILE_SCHEMA}) USING binaryFile LOCATION {placeholder_location} OPTIONS ({_VISIBLE_FILES_OPTION})"
        )
        raw_query += f" WHERE NOT {_IS_READ_WHOLE} UNION ALL {_build_whole_file_sql(binary_table)}"
    spark.sql(
        f"CREATE VIEW {view_name} AS SELECT {', '.join(map(typed_field_sql, ARCHIVE_COLUMNS))} FROM ({raw_query})"
    )
    for raw_table in [csv_table] if quoted_line_breaks else [csv_table, binary_table]:
        spark.sql(
            f"ALTER TABLE {raw_table} SET LOCATION {_quote_location(spark, archive_dir)}"
        )
    return view_name


def refresh_archive_table(spark: SparkSession, table: str) -> None:
    """Refresh a table, or a registered view and its underlying raw tables, to pick up newly added files."""
    table_info = spark.catalog.getTable(table)
    suffixes = _RAW_TABLE_SUFFIXES if table_info.tableType == "VIEW" else ()
    candidate_names = [
        qualified_name(table_info.database, table_info.name + suffix)
        for suffix in suffixes
    ]
    raw_tables = [name for name in candidate_names if spark.catalog.tableExists(name)]
    # Invalidating the file listing does not update cached data; that requires a full refresh.
    if raw_tables and spark._jsparkSession.sharedState().cacheManager().isEmpty():
        for name in raw_tables:
            _invalidate_file_listing(spark, name)
    else:
        for name in (table, *raw_tables):
            spark.catalog.refreshTable(name)
        # A cached view keeps its stale file listing even after a full refresh.
        if raw_tables and spark.catalog.isCached(table):
            storage_level = spark.table(table).storageLevel
            spark.catalog.uncacheTable(table)
            spark.catalog.cacheTable(table, storage_level)


def get_working_database(spark: SparkSession) -> str:
    """Return the database for per-run tables, creating it in the shared working directory if needed."""
    location = f"{get_shared_root(spark)}/skyledger/{WORKING_DATABASE}.db"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {WORKING_DATABASE} LOCATION {_quote_location(spark, location)}"
    )
    return WORKING_DATABASE


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[str]:
    """Register a temp view, yield its name and drop it on exit. DataFrames derived from it remain valid."""
    view_name = unique_name("readings")
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def stored_readings_table(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[str]:
    """Expose the archive in ``data_dir`` as a temp view. Views only include ``_metadata`` if it is selected."""
    return temporary_table(
        scan_stored_readings(spark, data_dir).select("*", "_metadata")
    )


def read_archive_table(
    spark: SparkSession, table: str, row_cap: int | None = None
) -> DataFrame:
    """Refresh a table and read its five archive columns, optionally limited to the latest ``row_cap`` rows."""
    refresh_archive_table(spark, table)
    df = spark.table(table)
    if row_cap is None:
        return df.select(*ARCHIVE_COLUMNS)
    return get_latest_rows(
        _prune_old_rows(df, row_cap).select(*ARCHIVE_COLUMNS), row_cap
    )


def load_history(
    spark: SparkSession,
    table: str,
    part_files: PartFiles | None = None,
    *,
    prefer_table: bool = True,
    row_cap: int | None = DEFAULT_ROW_CAP,
    file_cap: int | None = DEFAULT_FILE_CAP,
) -> History:
    """Load the table's latest ``row_cap`` rows, falling back to all rows of the last ``file_cap`` files by name.

    The fallback applies if ``prefer_table`` is false or the table is missing or lacks a column, but not if it is just
    empty. Without ``part_files``, the fallback returns an empty history. Set a cap to ``None`` to disable it.
    """
    df = _try_read_table(spark, table, row_cap) if prefer_table else None
    if df is not None:
        return History("table", df)
    if part_files is None:
        return History("files", create_empty_table(spark, ARCHIVE_SCHEMA))
    df = part_files.read() if file_cap is None else part_files.read_last(file_cap)
    return History("files", df.select(*ARCHIVE_COLUMNS))


def _try_read_table(
    spark: SparkSession, table: str, row_cap: int | None
) -> DataFrame | None:
    try:
        return (
            read_archive_table(spark, table, row_cap)
            if spark.catalog.tableExists(table)
            else None
        )
    except AnalysisException as error:
        _log.warning("table %s cannot be read: %s", table, error.getCondition())
        return None


def _prune_old_rows(df: DataFrame, count: int) -> DataFrame:
    """Filter out rows that are too old to be among the latest ``count``.

    If a sample of files already has that many rows at or after some timestamp, no older row can qualify. The archive is
    written in time order, so predicate pushdown on that cutoff lets a columnar scan skip most of the data. Text files
    do not support data skipping and are not sampled.
    """
    sampled_files = [
        name for name in sample_file_names(df) if name.endswith(_COLUMNAR_EXTENSIONS)
    ]
    if len(sampled_files) < MIN_SAMPLED_FILES:
        return df
    try:
        sample_df = (
            df.filter(col("_metadata.file_name").isin(sampled_files))
            .select("creation_time")
            .dropna()
        )
    except AnalysisException:
        return df
    row_count, cutoff_time = (
        get_top_rows(sample_df, ["creation_time"], count)
        .agg(F.count("*"), F.min("creation_time"))
        .first()
    )
    return df.filter(col("creation_time") >= cutoff_time) if row_count == count else df


def _build_whole_file_sql(binary_table: str) -> str:
    """Build the SQL that parses small files and text files with a misleading compression extension.

    Small files are split into the same lines as in Spark's CSV reader. ``from_csv`` treats U+FFFF as end of line, so
    it is temporarily replaced with a CR, which cannot occur in those lines.
    """
    field_exprs = (
        rf"replace(parsed.{name}, stand_in, '\uffff') AS {name}"
        for name in ARCHIVE_COLUMNS
    )
    return rf"""
        SELECT {", ".join(field_exprs)}
        FROM (
            SELECT IF({_IS_MISNAMED}, '\uffff', '\r') AS stand_in,
                   IF({_IS_MISNAMED}, split(validate_utf8(content), r'\r?\n'),
                      split(string(content), r'\A\ufeff|[\r\n]')) AS file_lines
            FROM {binary_table} WHERE {_IS_READ_WHOLE}
        )
        LATERAL VIEW explode(file_lines) AS line
        LATERAL VIEW explode(array(from_csv(replace(line, '\uffff', stand_in), '{ARCHIVE_FIELDS}'))) AS parsed
        WHERE line RLIKE r'{NON_BLANK_LINE_REGEX}'
    """


def _invalidate_file_listing(spark: SparkSession, table: str) -> None:
    """Invalidate a table's cached file listing. ``refreshTable`` would also list the files and discard the result."""
    session_state = spark._jsparkSession.sessionState()
    session_state.catalog().invalidateCachedTable(
        session_state.sqlParser().parseTableIdentifier(table)
    )


def _drop_keeping_files(spark: SparkSession, table_names: list[str]) -> None:
    table_types = {
        name: spark.catalog.getTable(name).tableType
        for name in table_names
        if spark.catalog.tableExists(name)
    }
    for name, table_type in table_types.items():
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{name} is not an external table and will not be replaced"
            )
    for name, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_location(spark: SparkSession, path: str) -> str:
    return (
        "'" + Folder(spark, path).path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
