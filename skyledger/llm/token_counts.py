"""Corpus token counts, in total and after truncation to any context limit.

Each text is tokenized once, and documents are counted by length. That histogram is exact and small, since ``n``
tokens allow at most ``sqrt(2 n)`` distinct lengths. All other statistics are derived from its suffix sums.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, floor, lit, sqrt, when

from skyledger.llm.corpus import limit_arrow_batches
from skyledger.llm.running_totals import with_exclusive_prefix_sums
from skyledger.llm.vocabulary import ENGLISH, build_tokenizer, read_ranks
from skyledger.llm.words import text_bytes
from skyledger.sources.workspace import stage_as_parquet


def with_token_count(
    docs: DataFrame, vocabulary: str = ENGLISH, output_col: str = "n_tokens"
) -> DataFrame:
    """Add or replace the token count of each full ``text``. Null counts as empty, and special tokens as plain text."""
    limit_arrow_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_tokenizer(ranks.value).encode_ordinary
        for texts in batches:
            yield pa.array(
                [
                    len(encode(text.decode(errors="replace")))
                    for text in text_bytes(texts)
                ],
                pa.int64(),
            )

    return docs.withColumn(output_col, count_tokens("text"))


def length_histogram(docs: DataFrame, vocabulary: str = ENGLISH) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its ``n_docs`` and these aggregates:

    * ``longer_docs`` and ``longer_tokens``: the number of longer documents and their total token count;
    * ``truncated_tokens``: the corpus token count if every document is truncated to this length;
    * ``cumulative_share``: the fraction of documents of at most this length;
    * ``total_docs`` and ``total_tokens``.

    Null and empty texts have length 0. Duplicate rows are counted, and columns other than ``text`` are ignored.
    An empty table gives no rows.
    """
    lengths = with_token_count(docs.select("text"), vocabulary)
    counts = stage_as_parquet(
        lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
    )
    length = col("n_tokens")
    sums = {"longer_docs": col("n_docs"), "longer_tokens": col("n_docs") * length}
    total_docs, total_tokens = (
        lit(total).cast("long")
        for total in counts.agg(*map(F.sum, sums.values())).first()
    )
    return with_exclusive_prefix_sums(
        counts, sums, [], -floor(sqrt(length)), [length.desc()]
    ).withColumns(
        {
            "truncated_tokens": total_tokens
            - col("longer_tokens")
            + col("longer_docs") * length,
            "cumulative_share": (total_docs - col("longer_docs")) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents over each ``context_limit`` (``cut_docs``) and all tokens retained (``truncated_tokens``)."""
    limit = col("context_limit")

    def sum_over_limit(suffix_sum_col: str, total_col: str):
        return F.min(
            when(col("n_tokens") <= limit, col(suffix_sum_col)).otherwise(
                col(total_col)
            )
        )

    longer_docs = sum_over_limit("longer_docs", "total_docs")
    longer_tokens = sum_over_limit("longer_tokens", "total_tokens")
    retained_tokens = F.max("total_tokens") - longer_tokens + longer_docs * limit
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    return exploded_df.groupBy(limit).agg(
        longer_docs.alias("cut_docs"), retained_tokens.alias("truncated_tokens")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` whose cumulative document fraction reaches it."""
    exploded_df = histogram.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    candidates = exploded_df.filter(col("cumulative_share") >= col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
