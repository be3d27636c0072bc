from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.llm import corpus, quality, reports
from tests.llm.samples import (
    make_edge_case_documents,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELS = "doc_id long, quality int"


def make_noisy_text(seed: object, noise_fraction: float, count: int = 100) -> str:
    """Generate synthetic text with the last `noise_fraction` of its words corrupted."""
    words = generate_words(seed, count)
    num_clean = round(count * (1 - noise_fraction))
    return " ".join(
        words[:num_clean] + [f"{word.upper()}!!" for word in words[num_clean:]]
    )


def test_recovers_true_weights_from_simulated_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(50_000, 3))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    weights = quality.fit_weights(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert weights == pytest.approx(true_weights, abs=0.05)


def test_predicts_held_out_labels(spark, sample_dir):
    scored_df = reports.quality_scores(spark, sample_dir).join(
        corpus.read_labels(spark, sample_dir), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.97 * len(held_out)
        > 50
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in held_out
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = when(corpus.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    corpus.read_labels(spark, sample_dir).withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    corpus.read_documents(spark, sample_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_scores, retrained_scores = (
        sorted(reports.quality_scores(spark, data_dir).collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert original_scores == retrained_scores


def test_rejects_configured_fraction_of_corpus(spark):
    docs = table(spark, [(i, make_noisy_text("same", i / 100)) for i in range(100)])
    pairs = [(i, i + 30) for i in range(70)] + [(None, 1), (1, 555)]
    preferences_df = table(spark, pairs, "winner_id long, loser_id long")
    model = quality.train_from_preferences(
        quality.extract_features(docs),
        preferences_df,
        rejected_share=0.25,
        max_pairs=50,
    )
    assert model.rejected_share == 0.25
    assert sorted(row.doc_id for row in model.keep_good(docs).collect()) == list(
        range(75)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    training_rows = [
        (100 + i, make_noisy_text(i, i % 2, 20 + 7 * i)) for i in range(40)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in training_rows] + [
        (100, 1),
        (6, None),
        (None, 0),
        (999, 0),
    ]
    rows = (
        make_edge_case_documents()
        + training_rows
        + [(50, make_noisy_text("spoiled after a clean start", 0.9, 50_000))]
    )
    docs = with_conflicting_columns(table(spark, rows))
    features_df = quality.extract_features(docs)
    model = quality.train_from_labels(
        features_df, with_conflicting_columns(table(spark, labels, LABELS))
    )

    scores = dict(features_df.select("doc_id", model.score(col("features"))).collect())
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    counts = Counter(row.doc_id for row in filtered_df.collect())
    assert (counts[6], counts[None], counts[12], counts[50]) == (2, 2, 1, 0)
    assert [counts[doc_id] for doc_id, _ in training_rows] == [1, 0] * 20


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 0)])]
)
def test_keeps_all_documents_when_no_preference_pairs_exist(spark, rows, labels):
    docs = table(spark, rows)
    model = quality.train_from_labels(
        quality.extract_features(docs), table(spark, labels, LABELS)
    )
    assert model.keep_good(docs).count() == len(rows)
