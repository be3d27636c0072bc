"""A document quality filter trained on pairwise preferences with the Bradley-Terry model.

A document's raw score is a weighted sum of its text features, and the probability that one document is preferred to
another is the logistic function of their score difference. Preferences determine a ranking but no intercept, so the
cutoff between good and bad is a quantile of the raw scores across the corpus.

Null text is treated as empty, and texts are never truncated. Each row, including duplicates, is scored independently
on its text alone. The cutoff never splits tied scores. Labels and preferences with a null or unknown id or value are
ignored. With no preferences, as with empty tables, all texts get the same score and pass.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import limit_arrow_batches
from skyledger.llm.text_features import FEATURES, text_features
from skyledger.sources.workspace import stage_as_parquet

QUALITY_THRESHOLD = 0.3
_L2_PENALTY = 1e-5
# Raw scores are clipped to +/- _MAX_RAW_SCORE and binned at this width, which bounds the histogram size.
_BIN_WIDTH = 1 / 128
_MAX_RAW_SCORE = 256.0


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the raw score cutoff ``cut``, below which ``rejected_share`` of the corpus fell."""

    weights: tuple[float, ...]
    cut: float
    rejected_share: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1 that rises with the raw score and equals ``QUALITY_THRESHOLD`` at the cutoff."""
        return 1 / (
            1
            + (1 / QUALITY_THRESHOLD - 1)
            * exp(self.cut - _raw_score(features, self.weights))
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Keep rows whose ``text`` passes, with all columns. Recomputing features is cheaper than shuffling texts."""
        limit_arrow_batches(docs.sparkSession)
        return docs.filter(self.score(text_features("text")) >= QUALITY_THRESHOLD)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, staged as Parquet."""
    limit_arrow_batches(docs.sparkSession)
    return stage_as_parquet(
        docs.select("doc_id", text_features("text").alias("features"))
    )


def train_from_labels(
    features_df: DataFrame, labels: DataFrame, max_pairs: int = 100_000
) -> QualityModel:
    """Train on ``doc_id`` and ``quality`` labels, preferring any document labelled 1 to any labelled 0.

    The weights are fitted on at most ``max_pairs`` such pairs, built from at most a quarter as many documents per
    class. The cutoff quantile is computed over all documents and chosen to best match the full set of labels.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("quality").alias("good"), (1 - F.min("quality")).alias("bad")
    )
    labelled_df = stage_as_parquet(features_df.join(doc_labels, "doc_id", "left"))
    good, bad = (
        _sample_features(labelled_df.filter(col(label) == 1), max_pairs // 4)
        for label in ("good", "bad")
    )
    n_pairs = min(max_pairs, len(good) * len(bad))
    # Cycle through both randomly ordered samples, shifting one by a position whenever pairs would repeat.
    indices = np.arange(n_pairs)
    shifts = indices // max(np.lcm(len(good), len(bad)), 1)
    weights = fit_weights(
        good[indices % max(len(good), 1)] - bad[(indices + shifts) % max(len(bad), 1)]
    )
    histogram = _Histogram.of(labelled_df, weights)
    return histogram.model_rejecting(
        weights, histogram.best_share() if n_pairs else 0.0
    )


def train_from_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    rejected_share: float,
    max_pairs: int = 100_000,
) -> QualityModel:
    """Train on up to ``max_pairs`` ``winner_id``/``loser_id`` pairs, rejecting ``rejected_share`` of the corpus."""
    distinct_features = features_df.distinct()
    pairs = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs = pairs.join(distinct_features.toDF(f"{side}_id", side), f"{side}_id")
    differences = zip_with("winner", "loser", lambda winner, loser: winner - loser)
    weights = fit_weights(
        _sample_features(
            pairs.select("winner_id", "loser_id", differences.alias("features")),
            max_pairs,
        )
    )
    histogram = _Histogram.of(
        features_df.withColumns({"good": lit(0), "bad": lit(0)}), weights
    )
    return histogram.model_rejecting(weights, rejected_share)


def fit_weights(differences: np.ndarray) -> tuple[float, ...]:
    """Minimise the logistic loss on winner-minus-loser features using Newton's method with backtracking."""
    n_pairs = max(len(differences), 1)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / n_pairs
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while True:
        p_error = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - p_error @ differences / n_pairs
        hessian = (
            differences.T * (p_error * (1 - p_error))
        ) @ differences / n_pairs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return tuple(weights.tolist())
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    """Return the ``features`` of at most ``limit`` rows, sampled by hash for reproducibility."""
    hashed_df = df.select(xxhash64(*df.columns).alias("draw"), "features")
    # Prefiltering to twice the expected hash range keeps enough rows and avoids merging a full top-k per partition.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    candidates = hashed_df.filter(col("draw") <= (2 * fraction - 1) * 2.0**63)
    features = candidates.orderBy("draw").limit(limit).toArrow()["features"]
    return (
        features.combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )


def _raw_score(features: Column, weights: tuple[float, ...]) -> Column:
    weighted_sum = sum(features[index] * weight for index, weight in enumerate(weights))
    return greatest(lit(-_MAX_RAW_SCORE), least(lit(_MAX_RAW_SCORE), weighted_sum))


class _Histogram(NamedTuple):
    """The gaps around non-empty raw score bins, each with the document fraction and label counts below it."""

    lows: np.ndarray
    highs: np.ndarray
    shares_below: np.ndarray
    good_below: np.ndarray
    bad_below: np.ndarray

    @classmethod
    def of(cls, labelled_df: DataFrame, weights: tuple[float, ...]) -> "_Histogram":
        binned = labelled_df.groupBy(
            floor(_raw_score(col("features"), weights) / _BIN_WIDTH)
        )
        rows = binned.agg(
            count("*"), count_if(col("good") == 1), count_if(col("bad") == 1)
        ).collect()
        bins, *counts = np.array(sorted(rows) or [(0, 0, 0, 0)]).T
        docs_below, good_below, bad_below = (
            np.append(0, np.cumsum(column)) for column in counts
        )
        starts = bins * _BIN_WIDTH
        ends = (bins + 1) * _BIN_WIDTH
        lows = np.append(starts[0] - _BIN_WIDTH, ends)
        highs = np.append(starts, ends[-1] + _BIN_WIDTH)
        return cls(
            lows, highs, docs_below / max(docs_below[-1], 1), good_below, bad_below
        )

    def best_share(self) -> float:
        """Return the quantile with the lowest misclassification cost on the labels, breaking ties by widest gap.

        Costs are weighted so that keeping a document breaks even when P(good) equals ``QUALITY_THRESHOLD``.
        """
        costs = (1 - QUALITY_THRESHOLD) * self.good_below + QUALITY_THRESHOLD * (
            self.bad_below[-1] - self.bad_below
        )
        return self.shares_below[np.lexsort((self.lows - self.highs, costs))[0]]

    def model_rejecting(
        self, weights: tuple[float, ...], fraction: float
    ) -> QualityModel:
        """Build a model whose cutoff is the midpoint of the last gap with at most ``fraction`` of documents below."""
        gap = (
            max(np.searchsorted(self.shares_below, fraction, side="right") - 1, 0)
            if fraction
            else 0
        )
        return QualityModel(
            weights,
            float(self.lows[gap] + self.highs[gap]) / 2,
            float(self.shares_below[gap]),
        )
