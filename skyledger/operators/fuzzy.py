"""Fuzzy matching: find the closest reference string within two edits, with no cross join and no missed matches.

Both sides are mapped to signatures (blocking keys) such that strings within two edits always share one. The exact
edit distance is computed only for pairs that share a signature.

* Short strings use deletion signatures: every way to delete up to two characters. Reference strings that differ only
  at the deleted positions are equidistant from any query that matches them there, so only the preferred one keeps
  that signature. Any number of near-duplicates, such as numbered stations, thus yields a bounded candidate set.
* The number of deletions is quadratic in the length, so strings longer than a typical name are split into eight
  segments instead. Two edits affect at most two segments, so the signatures are every way to delete two of them.
  The query side generates these for every length and offset that two edits allow.
* If so many long strings share a signature that comparing against each would cost more than deletion signatures,
  those strings fall back to deletion signatures. A string's candidate count is thus bounded by its length alone.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    md5,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.shaping import evaluate_once, get_shuffle_partitions
from skyledger.sources.workspace import stage_as_parquet

MAX_EDITS = 2
# Reference strings up to this length use deletion signatures.
SHORT_TEXT_LENGTH = 48

_NUM_SEGMENTS = 8


def find_closest_matches(
    queries: DataFrame, references: DataFrame, skew_factor: float = 1.0
) -> DataFrame:
    """Match each query string to its closest reference string.

    ``queries`` has one column of distinct strings. ``references`` has two: distinct strings and a preference of any
    type. Returns each matched query as ``wanted``, with its minimum ``edit_distance`` and the reference string as
    ``known``. Ties are broken by the lowest ``preference``, which is also returned.

    A signature is treated as a hot key when the number of long strings sharing it exceeds ``skew_factor`` times
    their squared length. This setting does not affect the result.
    """
    probes, index = _build_signatures(
        queries.toDF("text"), references.toDF("text", "preference"), skew_factor
    )
    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out, so it could wrongly broadcast.
    candidates = probes.join(index.hint("merge"), "signature")
    return (
        evaluate_once(
            candidates, "edit_distance", levenshtein("text", "entry.known", MAX_EDITS)
        )
        .filter(col("edit_distance") >= 0)
        .groupBy(col("text").alias("wanted"))
        .agg(
            F.min(struct("edit_distance", "entry.preference", "entry.known")).alias(
                "best"
            )
        )
        .select("wanted", "best.*")
    )


def _build_signatures(
    queries: DataFrame, references: DataFrame, skew_factor: float
) -> tuple[DataFrame, DataFrame]:
    """Return both join sides, with one row per ``signature`` of each query ``text`` and each reference ``entry``."""
    length = F.length("text")
    entry = struct("preference", col("text").alias("known"))
    short_queries = queries.filter(length <= SHORT_TEXT_LENGTH + MAX_EDITS)
    short_refs = references.filter(length <= SHORT_TEXT_LENGTH)
    probes = _segment_deletion_signatures(
        queries.filter(length > SHORT_TEXT_LENGTH - MAX_EDITS), MAX_EDITS
    )
    index = _segment_deletion_signatures(
        references.filter(length > SHORT_TEXT_LENGTH), 0
    )

    skew_flags = index.groupBy("signature").agg(
        (count("*") > skew_factor * F.pow(F.min(length), 2)).alias("is_crowded")
    )
    hot_signatures = stage_as_parquet(
        skew_flags.filter("is_crowded").select("signature")
    )
    if not hot_signatures.isEmpty():
        short_queries = short_queries.unionByName(
            _filter_by_signatures(probes, hot_signatures)
        )
        short_refs = short_refs.unionByName(
            _filter_by_signatures(index, hot_signatures)
        )
        index = index.join(hot_signatures, "signature", "left_anti")

    preferred = (
        _deletion_signatures(short_refs)
        .groupBy("signature", "first", "second", length)
        .agg(F.min(entry).alias("entry"))
    )
    return (
        probes.unionByName(
            _deletion_signatures(short_queries).select("text", "signature")
        ),
        index.select("signature", entry.alias("entry")).unionByName(
            preferred.select("signature", "entry")
        ),
    )


def _filter_by_signatures(df: DataFrame, signatures: DataFrame) -> DataFrame:
    return df.join(signatures, "signature", "left_semi").drop("signature").distinct()


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition explicitly so that AQE does not coalesce partitions just before a roughly 100x explode."""
    return df.repartition(get_shuffle_partitions(df), "text")


def _signature(*ranges: tuple[Column, Column]) -> Column:
    """Concatenate the substrings of ``text`` in the given zero-based, end-exclusive ranges."""
    return concat(
        *(col("text").substr(start + 1, end - start) for start, end in ranges)
    )


def _deletion_signatures(df: DataFrame) -> DataFrame:
    # Positions past the end delete nothing, which yields the original string and its single-character deletions.
    length = F.length("text")
    first = col("first")
    second = col("second")
    variant = _signature((lit(0), first), (first + 1, second), (second + 1, length))
    return (
        _repartition_for_explode(df)
        .withColumn("first", explode(sequence(lit(0), length)))
        .withColumn("second", explode(sequence(first + 1, greatest(first + 1, length))))
        .withColumn(
            "signature",
            when(F.length(variant) > SHORT_TEXT_LENGTH, md5(variant)).otherwise(
                variant
            ),
        )
    )


def _segment_deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures that omit two segments, allowing up to ``max_edits`` insertions or deletions within them."""
    deltas = range(-max_edits, max_edits + 1)
    delta_pairs = [
        (a, b) for a in deltas for b in deltas if abs(a) + abs(b) <= max_edits
    ]
    with_deltas = _repartition_for_explode(df).select(
        "*", _explode_pairs(delta_pairs, "grown_first", "grown_second")
    )
    variants = with_deltas.select(
        "*",
        _explode_pairs(list(combinations(range(_NUM_SEGMENTS), 2)), "first", "second"),
    )
    first = col("first")
    second = col("second")
    first_delta = col("grown_first")
    total_delta = first_delta + col("grown_second")

    def segment_start(segment: Column) -> Column:
        return floor(
            (F.length("text") - total_delta).cast("bigint") * segment / _NUM_SEGMENTS
        ).cast("int")

    prefix = (lit(0), segment_start(first))
    middle = (
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
    )
    suffix = (segment_start(second + 1) + total_delta, F.length("text"))
    signature = F.hex(xxhash64(_signature(prefix, middle, suffix))).alias("signature")
    return variants.select(*df.columns, signature)


def _explode_pairs(pairs: list[tuple[int, int]], *col_names: str) -> Column:
    structs_sql = ", ".join(f"struct({a}, {b})" for a, b in pairs)
    return inline(expr(f"array({structs_sql})")).alias(*col_names)
