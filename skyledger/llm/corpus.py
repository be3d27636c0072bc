"""Readers for the text tables in a data directory, and helpers shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from skyledger.sources.tables import repartition_if_small, table_path

WORD_REGEX = r"[^\x20\x09-\x0D]+"
_NUM_FOLDS = 5
# The default Parquet row group size. A scan cannot split a row group across tasks.
_ROW_GROUP_BYTES = 128 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus for expensive per-document work, repartitioning if it has far fewer row groups than cores."""
    path = table_path(data_dir, "documents")
    return repartition_if_small(
        read_documents(spark, data_dir), path, "doc_id", _ROW_GROUP_BYTES
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality``, 1 for good and 0 for bad."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    Spark's default suits short rows. A batch of documents would be held in off-heap memory several times over.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8m")


def is_held_out() -> Column:
    """Return true for the deterministic 20% of ``doc_id`` values held out for testing. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS).eqNullSafe(
        0
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))
