"""Helpers for the archive's CSV dialect: no header, comma delimiter, double quotes, backslash-escaped inner quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    from_csv,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from skyledger.schemas import ARCHIVE_COLUMNS

PART_FILE_PREFIX = "part-"
PART_FILE_SUFFIX = ".csv"

NON_BLANK_LINE_REGEX = r"[^\x00-\x20]"
ARCHIVE_FIELDS = ", ".join(f"{name} string" for name in ARCHIVE_COLUMNS)
# Data type and validation regex for each numeric field. Without validation, Spark parses 72F as 72 and 0x1p3 as 8.
NUMBER_FIELDS = {
    "temperature": (
        "double",
        r"\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Inf|Infinity)\s*\z",
    ),
    "humidity": ("int", r"\A[+-]?\d+\z"),
}

_PADDING = "".join(map(chr, range(ord(" ") + 1)))
# Matches a quoted field; an unterminated one extends to the end of the line.
_QUOTED_FIELD = r'(?s)(?<![^,])"[^"\\]*+(?:\\.?[^"\\]*+)*+"?'


def is_part_file(file_name: Column) -> Column:
    """Check whether a file name matches the archive writer's ``part-*.csv`` pattern."""
    return file_name.startswith(PART_FILE_PREFIX) & file_name.endswith(PART_FILE_SUFFIX)


def normalize_csv_text(text: Column) -> Column:
    """Normalize text as a CSV round trip would: trim characters up to U+0020 and convert empty strings to null."""
    return nullif(btrim(text, lit(_PADDING)), lit(""))


def is_filled(line: Column) -> Column:
    """Check whether a line is non-blank, i.e. contains a character above U+0020."""
    return line.rlike(NON_BLANK_LINE_REGEX)


def without_carriage_return(line: Column) -> Column:
    """Strip the trailing CR of a CRLF line ending, even if the file was truncated before the LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_non_blank_lines(file_text: Column) -> Column:
    """Split file contents into non-blank lines, dropping a leading byte order mark as Spark's line reader does."""
    text = when(file_text.startswith("\ufeff"), substr(file_text, lit(2))).otherwise(
        file_text
    )
    return transform(F.filter(split(text, "\n"), is_filled), without_carriage_return)


def field_count(line: Column) -> Column:
    """Count the fields in a line. Commas inside quotes are not treated as delimiters."""
    unquoted_text = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        octet_length(unquoted_text) - octet_length(replace(unquoted_text, lit(","))) + 1
    )


def is_full_width(line: Column) -> Column:
    """Check whether a line has a field for every archive column."""
    return field_count(line) >= len(ARCHIVE_COLUMNS)


def split_archive_line(line: Column) -> Column:
    """Parse a line into five string fields. Missing and empty fields are null; extra fields are ignored."""
    return from_csv(line, ARCHIVE_FIELDS)


def typed_field_sql(name: str) -> str:
    """Build the SQL expression that casts an archive field to its data type. Malformed numbers become null."""
    if name not in NUMBER_FIELDS:
        return name
    data_type, pattern = NUMBER_FIELDS[name]
    return f"CASE WHEN {name} RLIKE r'{pattern}' THEN try_cast({name} AS {data_type}) END AS {name}"
