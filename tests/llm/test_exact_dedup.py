import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from skyledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_copies,
    find_frequent_digests,
    misra_gries,
)
from tests.llm.samples import make_edge_case_documents, table, with_conflicting_columns

SKEWED_ROWS = [
    (100 + n, "hot" if n % 3 == 0 else "warm" if n % 4 == 0 else f"text {n // 2}")
    for n in range(900)
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max((n for n in doc_ids if n is not None), default=None)
        for text, doc_ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            keep_ids[text],
            len(doc_ids),
            doc_id == keep_ids[text],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("counters", [1, 8, None])
def test_skew_handling_does_not_change_result(spark, counters):
    rows = make_edge_case_documents() + SKEWED_ROWS
    docs = with_conflicting_columns(table(spark, rows))
    assert Counter(map(tuple, find_exact_copies(docs, counters).collect())) == Counter(
        brute_force(rows)
    )

    deduplicated = drop_exact_duplicates(docs, counters)
    keep_ids = {digest: keep_id for _, keep_id, _, _, digest in brute_force(rows)}
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        keep_ids.values()
    )


def test_finds_only_frequent_digests_with_exact_stats(spark):
    digests = table(spark, SKEWED_ROWS).select(
        "doc_id", col("text").cast("binary").alias("digest")
    )
    assert sorted(map(tuple, find_frequent_digests(digests, 16).collect())) == [
        (b"hot", 997, 300),
        (b"warm", 996, 150),
    ]


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(0)
    values = [int(rng.paretovariate(0.4)) for _ in range(20_000)]
    summary = misra_gries(
        (values[start : start + 70] for start in range(0, len(values), 70)), 20
    )
    assert len(summary) <= 20
    assert all(
        0 <= count - summary[value] <= len(values) / 21
        for value, count in Counter(values).items()
    )


def test_remaining_columns_break_ties_on_id_and_text(spark):
    docs = table(
        spark,
        [(1, "x", "b"), (1, "x", "a"), (1, "x", "c")],
        "doc_id long, text string, source string",
    )
    assert [row.source for row in drop_exact_duplicates(docs).collect()] == ["a"]


def test_handles_empty_input(spark):
    assert find_exact_copies(table(spark, [])).collect() == []
