import math
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import corpus, reports
from skyledger.llm.language_id import train_language_model
from skyledger.llm.lattice import PieceTrie, build_trie_edges
from tests.llm.samples import table, with_conflicting_columns

EXAMPLE_SCHEMA = "text string, lang string"
PIECES = [
    *(bytes([value]) for value in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aa",
    b"abab",
    b" abba",
    b"a a",
]
RANKS = {piece: rank for rank, piece in enumerate(PIECES)}
WORDS = [b"a", b"abab", b"abbacab", b"aaaaaaa", b"xyz", b"ababab"]


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = (text[:end] for end in range(1, len(text) + 1) if text[:end] in RANKS)
    return [
        [RANKS[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).uniform(0.01, 0.5, (len(PIECES), 3))
    expected = [
        sum(
            probs[pieces].prod(axis=0)
            for pieces in enumerate_segmentations(b" " + word)
        )
        for word in WORDS
    ]
    assert PieceTrie(build_trie_edges(RANKS)).lattice(WORDS).word_scores(
        np.log(probs)
    ) == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    probs = np.random.default_rng(1).uniform(0.01, 0.5, len(PIECES))
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        segmentations = enumerate_segmentations(b" " + word)
        for pieces in segmentations:
            np.add.at(
                expected,
                pieces,
                count
                * probs[pieces].prod()
                / sum(probs[seg].prod() for seg in segmentations),
            )
    assert PieceTrie(build_trie_edges(RANKS)).lattice(WORDS).expected_uses(
        np.log(probs), counts
    ) == pytest.approx(expected)


def test_long_word_score_does_not_underflow():
    (score,) = (
        PieceTrie(build_trie_edges(RANKS))
        .lattice([b"a" * 5000])
        .word_scores(np.full(len(PIECES), -9.0))
    )
    assert -9 * 5001 < score < -9 * 2500 + 5001 * math.log(2)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = reports.predicted_languages(spark, sample_dir).join(
        corpus.read_documents(spark, sample_dir), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 100
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    english = "the weather is warm and the night is short"
    german = "das Wetter ist schön und die Nächte sind kurz"
    examples = [
        (english, "en"),
        (english, "en"),
        (german, "de"),
        (german, "tied"),
        ("le temps", None),
    ]
    examples += [(None, "null"), ("", "empty"), ("12 34", "digits")]
    model = train_language_model(
        with_conflicting_columns(table(spark, examples, EXAMPLE_SCHEMA)).coalesce(1)
    )
    assert model.languages == ("de", "en", "tied")

    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (None, "THE NIGHT!!"),
        (5, "NÄCHTE"),
        (5, "NÄCHTE"),
    ]
    rows.append((6, f"{german} " * 2000 + f"{english} " * 20_000 + "h" * 10**6))
    predictions = (
        model.predict(with_conflicting_columns(table(spark, rows)))
        .select("doc_id", "language.*")
        .collect()
    )
    assert Counter(
        (doc_id, lang, round(score, 2)) for doc_id, lang, score in predictions
    ) == Counter(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "en", 1),
            (5, "de", 0.5),
            (5, "de", 0.5),
            (6, "en", 1),
        ]
    )
    assert model.predict(table(spark, [])).collect() == []


def test_predicts_undetermined_without_training_examples(spark):
    model = train_language_model(table(spark, [], EXAMPLE_SCHEMA))
    assert model.predict(table(spark, [(1, "some words")])).first().language == (
        "und",
        0.0,
    )
