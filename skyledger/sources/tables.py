"""Readers for the Parquet tables at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.sources.filesystem import Folder
from skyledger.sources.task_sizes import split_large_partitions, derive_sized_session

# Spark's minimum split size for file scans. For JSON parsing, a tenth of this already justifies a separate task.
_SCAN_TASK_BYTES = 4 << 20
_PARSE_TASK_BYTES = _SCAN_TASK_BYTES // 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def repartition_if_small(
    df: DataFrame, path: str, partition_key: str, split_bytes: int = _SCAN_TASK_BYTES
) -> DataFrame:
    """Repartition a table whose scan would leave most cores idle. Larger tables are returned unchanged.

    ``split_bytes`` is the expected input split size per scan task.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = list(islice(Folder(spark, path).file_sizes(), num_cores))
    scan_tasks = len(file_sizes) + sum(file_sizes) // split_bytes
    parse_tasks = min(num_cores, sum(file_sizes) // _PARSE_TASK_BYTES)
    return (
        df.repartition(parse_tasks, partition_key)
        if parse_tasks >= 4 * max(scan_tasks, 1)
        else df
    )


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table: one row per archived message, unfiltered and with no primary key.

    The DataFrame is bound to a session from ``derive_sized_session``, so downstream stages run in small tasks.
    """
    return scan_stored_readings(
        derive_sized_session(spark, table_path(data_dir, "stored_readings")), data_dir
    )


def read_repartitioned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table and split large row groups, for jobs that first sort or hash nearly every row."""
    return split_large_partitions(
        stored_readings(spark, data_dir), table_path(data_dir, "stored_readings")
    )


def scan_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table directly in the given session, using its task size settings."""
    return spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, "stored_readings")
    )


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained messages of the readings topic."""
    path = table_path(data_dir, "topic_messages")
    return repartition_if_small(
        spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(path), path, "msg_offset"
    )


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather API fetch log."""
    path = table_path(data_dir, "api_responses")
    return repartition_if_small(
        spark.read.schema(schemas.FETCH_SCHEMA).parquet(path), path, "fetch_id"
    )


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packed archive, which has one row per small CSV file."""
    return spark.read.schema(schemas.PACKED_FILE_SCHEMA).parquet(
        table_path(data_dir, "archive_files")
    )


def poll_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities to poll."""
    return spark.read.schema(schemas.POLL_CITY_SCHEMA).parquet(
        table_path(data_dir, "poll_cities")
    )


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities shown on each user's board."""
    return spark.read.schema(schemas.WATCHLIST_ENTRY_SCHEMA).parquet(
        table_path(data_dir, "watchlists")
    )


def name_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the editable rules that map spelling variants to canonical names."""
    return spark.read.schema(schemas.NAME_RULE_SCHEMA).parquet(
        table_path(data_dir, "name_rules")
    )
