import math
from collections import Counter, defaultdict

import pytest

from skyledger.llm import mixing, reports
from tests.llm.samples import (
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SMALL_SOURCES = ["Z", "a", "é", None, "\U0001f600"]
SKEWED_ROWS = [
    (n, "w " * (1 + n * 7 % 40), "big" if n % 3 else SMALL_SOURCES[n % 5])
    for n in range(600)
]


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(report: list) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    assert all(
        0 <= row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        for row in report
    )
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.501)


def build_mixing_plan(docs, **schedule_options):
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    )
    return sizes, targets, mixing.schedule_blocks(sizes, targets, **schedule_options)


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    assert_meets_targets(reports.source_mix(spark, sample_dir).collect())


def test_blocks_are_full_and_schedule_prefixes_are_balanced(spark):
    segments = sorted(
        build_mixing_plan(table(spark, SKEWED_ROWS, DOCUMENT_SCHEMA), block_words=16)[
            2
        ].collect()
    )
    assert segments == sorted(
        build_mixing_plan(
            table(spark, SKEWED_ROWS[::-1], DOCUMENT_SCHEMA).coalesce(1), block_words=16
        )[2].collect()
    )

    block_sizes, source_by_slot = Counter(), {}
    for segment in segments:
        assert (
            segment.block_offset == block_sizes[segment.slot]
            and source_by_slot.setdefault(segment.slot, segment.source)
            == segment.source
        )
        block_sizes[segment.slot] += segment.n_words
    last_slots = {source: slot for slot, source in source_by_slot.items()}
    assert all(
        n_words == 16
        for slot, n_words in block_sizes.items()
        if slot not in last_slots.values()
    )
    sampled_positions = [
        (s.key, s.epoch, pos)
        for s in segments
        for pos in range(s.first_word, s.first_word + s.n_words)
    ]
    assert len(set(sampled_positions)) == len(sampled_positions)

    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for length, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source]
                - length * total_counts[source] / len(source_by_slot)
            )
            <= math.log2(len(source_by_slot)) / 2
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, None if doc_id == 12 else "web" if text else "void")
        for doc_id, text in make_edge_case_documents()
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    sizes, targets, schedule = build_mixing_plan(docs)
    report = mixing.count_sampled_words(sizes, targets, schedule).collect()
    assert Counter(row[:2] for row in report) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in set(rows)
    )
    assert_meets_targets(report)

    sampled_counts = defaultdict(int)
    for sampled_doc in mixing.mix_documents(docs, schedule).collect():
        sampled_counts[sampled_doc.doc_id, sampled_doc.text] += sampled_doc.taken
    assert Counter(
        (doc_id, n_words) for (doc_id, _), n_words in sampled_counts.items()
    ) == Counter((row.doc_id, row.taken) for row in report if row.taken)


def test_source_with_zero_or_missing_weight_has_zero_target(spark):
    sizes = mixing.compute_document_sizes(
        table(
            spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z")], DOCUMENT_SCHEMA
        )
    )
    weights = table(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    assert sorted(mixing.compute_source_targets(sizes, weights).collect()) == [
        ("x", 2, 4.0),
        ("y", 2, 0.0),
        ("z", 2, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    report = mixing.count_sampled_words(
        *build_mixing_plan(table(spark, rows, DOCUMENT_SCHEMA))
    )
    assert report.collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)
