"""Keep task sizes bounded as the readings table grows.

Spark sizes tasks by compressed bytes: up to 128 MB per file split and 64 MB per shuffle partition. A reading takes
about 8 bytes in Parquet but 20 times that in a hash table or sort, so such tasks hold millions of rows and use
gigabytes of memory.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from skyledger.session import derive_session
from skyledger.sources.filesystem import Folder

# About a million readings per file split, or a third of that per shuffle partition.
TASK_BYTES = 8 << 20
# Up to 400 MB in a hash table or sort. Below this threshold, repartitioning is not worth the shuffle.
MAX_TASK_ROWS = 2_000_000
# Adjacent rows are repartitioned together, so most duplicates stay co-located before the next shuffle.
BLOCK_ROWS = 4096

# Spark's default bypass-merge threshold: up to this many partitions, shuffle files are written without sorting.
_STREAMED_PARTITIONS = 200
# More scan tasks than this would produce tiny shuffle blocks, so the task size grows instead.
_MAX_SCAN_TASKS = 10_000
_SHUFFLE_TASKS_PER_SCAN_TASK = 2
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def derive_sized_session(spark: SparkSession, *paths: str) -> SparkSession:
    """Return a session whose scan and shuffle task counts scale with the size of the data at ``paths``.

    The input session is not modified, and settings that already give smaller tasks are preserved. If the data fits
    in one task, the input session is returned. A Parquet row group is always read by a single task; use
    ``split_large_partitions`` to split it.
    """
    size = sum(Folder(spark, path).total_bytes() for path in paths)
    if size <= TASK_BYTES:
        return spark
    task_bytes = max(TASK_BYTES, size // _MAX_SCAN_TASKS)
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        _SHUFFLE_TASKS_PER_SCAN_TASK * math.ceil(size / task_bytes),
    )
    settings = {
        key: str(min(_parse_byte_size(spark.conf.get(key)), task_bytes))
        for key in _PARTITION_SIZE_KEYS
    }
    return derive_session(
        spark, settings | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    )


def split_large_partitions(scan_df: DataFrame, path: str) -> DataFrame:
    """Rebalance a Parquet scan of ``path`` if any partition exceeds ``MAX_TASK_ROWS``.

    No Spark setting splits a row group, and a default-sized one holds about 15 million readings. With the rebalance,
    the task that reads it only writes the rows to the shuffle. Partitioning by file position avoids key skew, and AQE
    splits or coalesces the partitions to the session's target size. The initial row count reads no columns.
    """
    if Folder(scan_df.sparkSession, path).total_bytes() <= TASK_BYTES:
        return scan_df
    if (
        scan_df.groupBy(spark_partition_id())
        .count()
        .filter(col("count") > MAX_TASK_ROWS)
        .isEmpty()
    ):
        return scan_df
    block_key = F.hash(
        "_metadata.file_path", floor(col("_metadata.row_index") / BLOCK_ROWS)
    )
    return (
        scan_df.withColumn("_block", block_key)
        .hint("rebalance", _STREAMED_PARTITIONS, "_block")
        .drop("_block")
    )


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64MB``, ``16m`` or ``4096``, to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
