"""Exact deduplication that handles the most frequent texts before the shuffle to avoid skew.

Grouping by digest sends all duplicates of a text to one task, which fails when one text is a third of the corpus.
Instead, Misra-Gries summaries find candidate heavy hitters, a second pass computes their exact counts and the ids to
keep, and that small result is broadcast. The rows left to shuffle contain no large groups.

Texts are duplicates only if they are identical, regardless of length; null is treated as empty. Each group keeps its
largest ``doc_id``, and a null id only if there is no other. Empty input produces an empty result.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from skyledger.llm.corpus import text_or_empty
from skyledger.operators.shaping import get_shuffle_partitions
from skyledger.sources.workspace import stage_as_parquet, unique_name

_MIN_COUNTERS = 1024
# With this many counters per shuffle task, no shuffled group exceeds half the average partition size.
_COUNTERS_PER_TASK = 4


def find_exact_copies(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Only ``doc_id`` and ``text`` are read. Repeated rows are each counted and returned. ``counters`` is the summary
    size; it shifts work between the broadcast and the shuffle without changing the result.
    """
    digests_df = _compute_digests(docs)
    joined_df = digests_df.join(
        broadcast(find_frequent_digests(digests_df, counters)), "digest", "left"
    )
    is_frequent = col("group_size").isNotNull()
    digest_window = Window.partitionBy("digest")
    window_columns = {
        "keep_id": F.max("doc_id").over(digest_window),
        "group_size": F.count("*").over(digest_window),
    }
    resolved_df = joined_df.filter(is_frequent).unionByName(
        joined_df.filter(~is_frequent).withColumns(window_columns)
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep one row per distinct text, preserving all columns. Ties on ``doc_id`` are broken by the other columns."""
    digest_col = unique_name("digest")
    keep_id_col = unique_name("winner")
    rank_col = unique_name("place")
    frequent_df = (
        find_frequent_digests(_compute_digests(docs), counters)
        .select("digest", "keep_id")
        .toDF(digest_col, keep_id_col)
    )
    joined_df = docs.withColumn(digest_col, _text_digest()).join(
        broadcast(frequent_df), digest_col, "left"
    )
    candidates_df = joined_df.filter(
        col(keep_id_col).isNull() | (col(keep_id_col) == col("doc_id"))
    )
    tie_breaker = to_json(struct("*").dropFields("text", digest_col))
    dedup_window = Window.partitionBy(digest_col).orderBy(desc("doc_id"), tie_breaker)
    ranked_df = candidates_df.withColumn(rank_col, row_number().over(dedup_window))
    return ranked_df.filter(col(rank_col) == 1).drop(digest_col, keep_id_col, rank_col)


def find_frequent_digests(
    digests_df: DataFrame, counters: int | None = None
) -> DataFrame:
    """Find heavy hitters: fewer than ``counters`` rows of ``digest`` with its exact ``keep_id`` and ``group_size``.

    Over ``n`` rows, the summaries never overcount and undercount each digest by less than ``n / counters``. So fewer
    than ``counters`` digests have an estimate above ``n / counters``, including all with at least twice that many rows.
    """
    counters = counters or max(
        _MIN_COUNTERS, _COUNTERS_PER_TASK * get_shuffle_partitions(digests_df)
    )
    summaries_df = digests_df.select("digest").mapInArrow(
        partial(_summarize, counters=counters), "digest binary, count long"
    )
    estimates_df = summaries_df.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates_df = estimates_df.filter(
        col("count") > max(digests_df.count() // counters, 1)
    )
    duplicates_df = digests_df.join(broadcast(candidates_df), "digest", "left_semi")
    return stage_as_parquet(
        duplicates_df.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Build a Misra-Gries summary with at most ``counters`` entries.

    Each batch is merged as in Agarwal et al., "Mergeable Summaries" (2012).
    """
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    value: count - decrement
                    for value, count in summary.items()
                    if count > decrement
                }
            )
    return summary


def _summarize(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    if summary := misra_gries(
        (batch["digest"].to_pylist() for batch in batches), counters
    ):
        yield pa.record_batch(
            {"digest": list(summary), "count": list(summary.values())}
        )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return stage_as_parquet(docs.select("doc_id", _text_digest().alias("digest")))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))
