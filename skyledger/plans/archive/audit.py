"""Detect archive files that readers silently skip and duplicate files that double-count readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    nullif,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from skyledger.functions.csv_text import (
    field_count,
    split_non_blank_lines,
    is_part_file,
)
from skyledger.operators.shaping import as_lookup, evaluate_once
from skyledger.schemas import ARCHIVE_COLUMNS
from skyledger.sources import tables
from skyledger.sources.workspace import materialize


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's size, line and field counts, and ``verdict``: ``foreign``, ``empty``, ``narrow`` or ``usable``.

    For duplicates, ``copy_of`` names the first usable file with the same content. File contents are read once and
    compared by SHA-256 digest, so they are never shuffled.
    """
    field_counts_df = evaluate_once(
        files_df,
        "widths",
        transform(split_non_blank_lines(col("file_text")), field_count),
    )
    verdict = (
        when(~is_part_file(col("file_name")), "foreign")
        .when(size("widths") == 0, "empty")
        .when(array_max("widths") < len(ARCHIVE_COLUMNS), "narrow")
        .otherwise("usable")
    )
    profiles_df = materialize(
        field_counts_df.select(
            "file_name",
            verdict.alias("verdict"),
            octet_length("file_text").cast("bigint").alias("size_bytes"),
            size("widths").cast("bigint").alias("line_count"),
            array_min("widths").alias("min_fields"),
            array_max("widths").alias("max_fields"),
            when(verdict == "usable", unhex(sha2("file_text", 256))).alias("digest"),
        )
    )
    originals_df = (
        profiles_df.groupBy("digest")
        .agg(F.min("file_name").alias("original"), count("*").alias("files"))
        .filter(col("files") > 1)
        .drop("files")
    )
    joined_df = profiles_df.join(as_lookup(originals_df), "digest", "left")
    return joined_df.withColumn("copy_of", nullif("original", "file_name")).drop(
        "digest", "original"
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every file in the archive folder."""
    return audit_files(tables.archive_files(spark, data_dir))
