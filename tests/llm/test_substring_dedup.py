import random
from collections import Counter

import pyarrow as pa
import pytest

from skyledger.llm.substring_dedup import find_runs, remove_repeated_passages
from tests.llm.samples import (
    make_edge_case_documents,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    def get_windows(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window |= dict.fromkeys(get_windows(text), doc_id)
    results = Counter()
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, window in enumerate(get_windows(text))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        retained_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        results[
            doc_id,
            retained_words,
            len(retained_words) + len(removed_positions),
            len(removed_positions),
        ] += 1
    return results


def collect_dedup_results(deduped_df) -> Counter:
    return Counter(
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in deduped_df.collect()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_documents() + [
        (7, " ".join(generate_words("same id, other text", 90)))
    ]
    assert collect_dedup_results(
        remove_repeated_passages(with_conflicting_columns(table(spark, rows)))
    ) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("cell_runs", [1, 256])
def test_splitting_skewed_buckets_does_not_change_results(spark, cell_runs):
    rng = random.Random(0)
    passage = generate_words("passage", 70)
    texts = [
        generate_words(("before", rng.randrange(30)), 60)[rng.randrange(60) :]
        + passage[: rng.choice([20, 49, 50, 51, 70])]
        + generate_words(("after", rng.randrange(200)), 30)
        for _ in range(400)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    assert collect_dedup_results(
        remove_repeated_passages(table(spark, rows), cell_runs=cell_runs)
    ) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("width", [1, 12])
def test_two_word_vocabulary_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    assert collect_dedup_results(
        remove_repeated_passages(table(spark, rows), width, cell_runs=8)
    ) == brute_force_dedup(rows, width)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = table(spark, [(1, "a b c"), (2, " x\t\ty a  b\nc z\n\nA b c")])
    deduped_row = remove_repeated_passages(docs, 3).filter("doc_id = 2").first()
    assert (deduped_row.text, deduped_row.removed) == (" x\t\ty z\n\nA b c", [(2, 5)])


def test_runs_cover_each_window_once_with_bounded_overhead():
    (runs,) = find_runs(
        pa.array([" ".join(generate_words("runs", 20_000))]), 50
    ).to_pylist()
    assert [
        run["start"] + offset for run in runs for offset in range(run["windows"])
    ] == list(range(20_000 - 49))
    assert sum(run["windows"] + 49 for run in runs) < 3.6 * 20_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
