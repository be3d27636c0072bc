"""Map city names to their canonical form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    struct,
    substr,
)

from skyledger.functions.names import (
    DEFAULT_RULES,
    MATCH_KINDS,
    NameRule,
    first_matching_rule,
    fold_name,
    fallback_name,
)
from skyledger.operators.shaping import as_lookup, evaluate_once

# Up to this many rules are inlined as a single expression. Larger rule sets are matched with a join.
MAX_INLINE_RULES = 200


def with_canonical_name(
    df: DataFrame,
    source_col: str = "city_name",
    rules: Sequence[NameRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add the ``canonical_name`` for ``source_col`` and the ``rule_no`` of the matching rule, if any.

    The lowest-numbered matching rule takes precedence, and rules are not chained. Null names are treated as empty.
    """
    folded = _with_folded_name(df, source_col)
    return _apply_matched_rule(
        folded.withColumn("rule", first_matching_rule(col("folded"), rules)), source_col
    )


def try_collect_rules(
    rule_table: DataFrame, max_rules: int = MAX_INLINE_RULES
) -> list[NameRule] | None:
    """Collect the active rules to the driver, or return None if there are more than ``max_rules``."""
    rules = [
        NameRule(*row)
        for row in _filter_active_rules(rule_table).limit(max_rules + 1).collect()
    ]
    return rules if len(rules) <= max_rules else None


def apply_rule_table(
    names: DataFrame,
    rule_table: DataFrame,
    source_col: str = "city_name",
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add canonical names as in ``with_canonical_name``, using a rule table of any size.

    Rules with a null field or a match kind other than ``equals`` or ``contains`` are ignored.
    """
    rules = try_collect_rules(rule_table, max_inline_rules)
    if rules is not None:
        return with_canonical_name(names, source_col, rules)
    folded = _with_folded_name(names, source_col)
    matches = _match_by_join(
        folded.select("folded").distinct(), _filter_active_rules(rule_table)
    )
    return _apply_matched_rule(
        folded.join(as_lookup(matches), "folded", "left"), source_col
    )


def _filter_active_rules(rule_table: DataFrame) -> DataFrame:
    return (
        rule_table.select(*NameRule._fields)
        .dropna()
        .filter(col("match_kind").isin(*MATCH_KINDS))
    )


def _with_folded_name(df: DataFrame, source_col: str) -> DataFrame:
    return evaluate_once(df, "folded", fold_name(coalesce(source_col, lit(""))))


def _apply_matched_rule(df: DataFrame, source_col: str) -> DataFrame:
    canonical = coalesce("rule.canonical_name", fallback_name(col(source_col)))
    return df.withColumns(
        {"canonical_name": canonical, "rule_no": col("rule.rule_no")}
    ).drop("folded", "rule")


def _match_by_join(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the first matching rule per folded name by joining the name and its substrings on ``match_text``."""
    pattern_lengths = (
        rules.filter(col("match_kind") == "contains")
        .agg(collect_set(length("match_text")))
        .scalar()
    )
    start_positions = sequence(lit(1), length("folded") - col("width") + 1)
    substring = substr("folded", "start", "width").alias("match_text")
    substrings = (
        names.withColumn("widths", pattern_lengths)
        .select("folded", explode("widths").alias("width"))
        .filter(col("width") <= length("folded"))
        .withColumn("start", explode(start_positions))
        .select("folded", lit("contains").alias("match_kind"), substring)
    )
    full_names = names.select(
        "folded", lit("equals").alias("match_kind"), col("folded").alias("match_text")
    )
    deduped_rules = rules.groupBy("match_kind", "match_text").agg(
        F.min(struct("rule_no", "canonical_name")).alias("rule")
    )
    matches = substrings.unionByName(full_names).join(
        as_lookup(deduped_rules).hint("merge"), ["match_kind", "match_text"]
    )
    return matches.groupBy("folded").agg(F.min("rule").alias("rule"))
