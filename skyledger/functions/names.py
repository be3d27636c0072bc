"""City name normalization, and the ordered rules that map spelling variants to a canonical name."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    struct,
    substring,
    when,
)

# Every character with the Unicode White_Space property.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MATCH_KINDS = ("equals", "contains")


class NameRule(NamedTuple):
    """Maps a name to ``canonical_name`` if its normalized form ``equals`` or ``contains`` the literal ``match_text``."""

    rule_no: int
    match_kind: str
    match_text: str
    canonical_name: str


# Spelling rules for the three default cities, and the display name used for blank names.
DEFAULT_RULES = (
    NameRule(1, "equals", "rabat", "Rabat"),
    NameRule(2, "contains", "casablanca", "Casablanca"),
    NameRule(3, "contains", "marrake", "Marrakesh"),
)
UNKNOWN_NAME = "Unknown"


def strip_spaces(name: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes U+0020."""
    # Trimming by a character set is slow, so skip it for names that start and end with visible ASCII.
    is_trimmed = name.between("!", "~") & substring(name, -1, 1).between("!", "~")
    return when(is_trimmed, name).otherwise(btrim(name, lit(UNICODE_SPACES)))


def fold_name(name: Column) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it. Accents are preserved."""
    return lower(strip_spaces(name))


def fallback_name(name: Column) -> Column:
    """Return the name to use when no rule matches: the trimmed name, or ``Unknown`` if it is null or blank."""
    return coalesce(nullif(strip_spaces(name), lit("")), lit(UNKNOWN_NAME))


def first_matching_rule(normalized_name: Column, rules: Sequence[NameRule]) -> Column:
    """Return ``(rule_no, canonical_name)`` for the lowest-numbered matching rule, or null if none matches."""
    case_expr = when(
        lit(False), lit(None).cast("struct<rule_no: bigint, canonical_name: string>")
    )
    for rule in sorted(rules):
        if rule.match_kind not in MATCH_KINDS:
            raise ValueError(
                f"rule {rule.rule_no}: match_kind must be one of {MATCH_KINDS}"
            )
        is_match = (
            normalized_name == rule.match_text
            if rule.match_kind == "equals"
            else normalized_name.contains(rule.match_text)
        )
        rule_struct = struct(
            lit(rule.rule_no).cast("bigint").alias("rule_no"),
            lit(rule.canonical_name).alias("canonical_name"),
        )
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr
