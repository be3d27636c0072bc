"""Parse archive files into typed rows, skipping files that have no full-width line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, exists, explode

from skyledger.functions.csv_text import (
    split_non_blank_lines,
    is_filled,
    is_full_width,
    split_archive_line,
    typed_field_sql,
    without_carriage_return,
)
from skyledger.operators.shaping import as_lookup, evaluate_once
from skyledger.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA

FILE_ROW_SCHEMA = f"file_name string, {ARCHIVE_SCHEMA}"


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Parse whole files, given as ``file_name`` and ``file_text``, without a shuffle."""
    with_lines = evaluate_once(files, "lines", split_non_blank_lines(col("file_text")))
    valid_files = with_lines.filter(exists("lines", is_full_width))
    return _parse_typed_fields(
        valid_files.select("file_name", explode("lines").alias("line"))
    )


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse files of any size, given as ``file_name`` and ``line``. A null line indicates unreadable text."""
    line = col("line")
    file_validity = lines.groupBy("file_name").agg(
        (bool_or(is_full_width(line)) & bool_and(line.isNotNull())).alias("usable")
    )
    valid_files = as_lookup(file_validity.filter("usable").select("file_name"))
    non_blank_lines = lines.filter(is_filled(line)).withColumn(
        "line", without_carriage_return(line)
    )
    return _parse_typed_fields(
        non_blank_lines.join(valid_files, "file_name", "left_semi")
    )


def _parse_typed_fields(lines: DataFrame) -> DataFrame:
    fields = evaluate_once(lines, "row", split_archive_line(col("line"))).select(
        "file_name", "row.*"
    )
    return fields.selectExpr("file_name", *map(typed_field_sql, ARCHIVE_COLUMNS))
