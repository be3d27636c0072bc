"""Read the archive through its SQL table or directly from its files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from skyledger.schemas import ARCHIVE_SCHEMA
from skyledger.session import session_settings
from skyledger.sources import tables
from skyledger.sources.archive_folder import ArchiveFolder
from skyledger.sources.catalog import (
    History,
    load_history,
    refresh_archive_table,
    register_archive_table,
    stored_readings_table,
    temporary_table,
    get_working_database,
)
from skyledger.sources.packed_files import PackedFiles, restore_archive_folder
from skyledger.sources.workspace import materialize, new_folder, unique_name

PREVIEW_ROWS = 20

# The default open cost adds 4 MB per file, which creates one task per 32 files no matter how small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def count_table(spark: SparkSession, table: str) -> DataFrame:
    """Count an archive table's rows and the non-null values in each column, including newly added files."""
    refresh_archive_table(spark, table)
    counts_df = spark.sql(
        """
        SELECT count(*) AS row_count, count(city_name) AS name_rows, count(temperature) AS temperature_rows,
               count(humidity) AS humidity_rows, count(creation_time) AS time_rows, count(creation_date) AS date_rows
        FROM IDENTIFIER(:table)
        """,
        args={"table": table},
    )
    with session_settings(spark, _SMALL_FILE_SETTINGS):
        return materialize(counts_df)


def archive_table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over the archive folder and return its row and non-null counts."""
    folder = restore_archive_folder(spark, data_dir)
    return count_table(
        spark,
        register_archive_table(
            spark, folder, get_working_database(spark), unique_name("archive")
        ),
    )


def archive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 arbitrary rows from the archive table."""
    return tables.stored_readings(spark, data_dir).limit(PREVIEW_ROWS)


def archive_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from every usable file in the archive folder."""
    return ArchiveFolder(spark, restore_archive_folder(spark, data_dir)).read()


def archive_newest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 300 most recently modified archive files."""
    return PackedFiles(tables.archive_files(spark, data_dir)).read_last(by="modified")


def history_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate table and folder failover scenarios and summarize the history loader's source and output for each."""
    files = PackedFiles(tables.archive_files(spark, data_dir))
    missing_table = unique_name("missing")
    missing_folder = ArchiveFolder(spark, new_folder(spark, "missing"))
    with (
        stored_readings_table(spark, data_dir) as table,
        temporary_table(
            tables.create_empty_table(spark, ARCHIVE_SCHEMA)
        ) as empty_table,
    ):
        summary_dfs = [
            _summarize_history("table", load_history(spark, table, files)),
            _summarize_history("empty_table", load_history(spark, empty_table, files)),
            _summarize_history(
                "missing_table", load_history(spark, missing_table, files)
            ),
            _summarize_history(
                "table_not_preferred",
                load_history(spark, table, files, prefer_table=False),
            ),
            _summarize_history(
                "nothing", load_history(spark, missing_table, missing_folder)
            ),
        ]
    return reduce(DataFrame.unionByName, summary_dfs)


def _summarize_history(scenario: str, history: History) -> DataFrame:
    return history.rows.agg(
        lit(scenario).alias("scenario"),
        lit(history.origin).alias("origin"),
        count("*").alias("row_count"),
        lit(len(history.rows.columns)).alias("column_count"),
        F.max("creation_time").alias("newest_time"),
    )
