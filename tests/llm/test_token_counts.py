import math
import os
from collections import Counter

from tokenizers import Tokenizer

from skyledger.llm import corpus, reports
from skyledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
)
from skyledger.llm.vocabulary import TOKENIZER_DIR_ENV_VAR
from tests.llm.samples import make_edge_case_documents, table, with_conflicting_columns


def reference_token_lengths(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return sorted(
        map(
            len,
            tokenizer.encode_batch(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def brute_force_truncation_stats(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            count,
            sum(length > limit for length in lengths),
            sum(length for length in lengths if length > limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit, count in Counter(lengths).items()
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    lengths = reference_token_lengths(
        [row.text for row in corpus.read_documents(spark, sample_dir).collect()]
    )
    histogram = reports.token_lengths(spark, sample_dir)
    assert sorted(histogram.collect()) == brute_force_truncation_stats(lengths)

    limits = [0, 1, 512, lengths[700], 4096, 10**10]
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert set(truncation_stats(histogram, limits).collect()) == {
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    }
    assert dict(length_quantiles(histogram, quantiles).collect()) == {
        quantile: lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)]
        for quantile in quantiles
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    newline_rows = [
        (20, "\n" * count + suffix)
        for count in (255, 256, 257, 513)
        for suffix in ("", "x")
    ]
    rows = (
        make_edge_case_documents()
        + newline_rows
        + [(21, "<|endoftext|>"), (22, "\n" * 1_100_000 + "x"), (23, "ab" * 100_000)]
    )
    histogram = length_histogram(with_conflicting_columns(table(spark, rows)))
    assert sorted(histogram.collect()) == brute_force_truncation_stats(
        reference_token_lengths([text for _, text in rows])
    )


def test_empty_input_returns_no_rows(spark):
    assert length_histogram(table(spark, [])).collect() == []
