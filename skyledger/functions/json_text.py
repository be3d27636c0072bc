"""Strict JSON parsing and encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    instr,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_REGEX = r'"((?:[^"\\]++|\\.)*+")'


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(raw_bytes.cast("string"))


def parse_document(text: Column, fields_ddl: str) -> Column:
    """Parse JSON text into a struct whose ``value`` is only meaningful if ``is_well_formed`` is true.

    ``value`` holds the object fields in ``fields_ddl``, each null on type mismatch, and is null for an array or scalar.

    ``from_json`` alone returns the same result for malformed JSON, an array and an empty object, and ignores content
    after the first value. Wrapping the text in an outer object distinguishes these cases, because the parser
    only reaches the trailing sentinel field after reading one complete value.
    """
    wrapped_json = concat(lit('{"value":'), text, lit(',"complete":true}'))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed_text"}
    return from_json(
        wrapped_json,
        f"value struct<{fields_ddl}>, complete boolean, flawed_text string",
        options,
    )


def is_well_formed(text: Column, document: Column) -> Column:
    """Check whether ``text``, parsed as ``document``, is exactly one valid JSON value. Never returns null.

    The parser recovers from some syntax errors, and trailing members in the text can be mistaken for the wrapper's. The
    text is therefore reparsed inside an array as a syntax check, since no trailing content is valid in both an object
    and an array. A cleanly parsed object whose only closing brace ends the text has no trailing content and skips this.
    """
    is_flat_object = text.startswith("{") & (instr(text, "}") == length(text))
    wrapped_in_array = concat(lit('{"skipped":['), text, lit('],"complete":true}'))
    is_valid_in_array = from_json(
        wrapped_in_array, "complete boolean", _STRICT_JSON_OPTIONS
    )["complete"].isNotNull()
    return document["complete"].isNotNull() & (
        (document["flawed_text"].isNull() & is_flat_object) | is_valid_in_array
    )


def extract_member_types(text: Column) -> Column:
    """Return the ``name`` and ``kind`` of each member of a valid JSON object, preserving order and duplicate keys.

    ``kind`` is inferred from syntax: ``text``, ``integer``, ``decimal``, ``boolean``, ``null``, ``object`` or ``list``.
    "1" and 1 are indistinguishable once parsed into a map, so every string is first prefixed with a marker.
    """

    def classify_member(member: Column) -> Column:
        first_char = member["value"].substr(1, 1)
        kind = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "text")
            .when(first_char == "{", "object")
            .when(first_char == "[", "list")
            .when(first_char.isin("t", "f"), "boolean")
            .when(member["value"].rlike(r"\A-?\d+\z"), "integer")
            .otherwise("decimal")
        )
        return struct(substr(member["key"], lit(2)).alias("name"), kind.alias("kind"))

    marked_json = regexp_replace(text, _JSON_STRING_REGEX, '"s$1')
    return transform(
        map_entries(
            from_json(marked_json, "map<string, string>", _STRICT_JSON_OPTIONS)
        ),
        classify_member,
    )


def encode_object(**fields: Column) -> Column:
    """Serialize the fields as a UTF-8 JSON object, preserving their order and including nulls."""
    members = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(members, {"ignoreNullFields": "false"}).cast("binary")
