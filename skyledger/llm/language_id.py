"""Language identification with unigram models, marginalized over all segmentations.

Each language is a probability distribution over the subword pieces of one fixed, published vocabulary. A text's
likelihood is summed over all possible segmentations, so no language depends on the one a tokenizer would choose. The
probabilities are fitted on the word counts of all training texts by expectation maximization (EM), as in Kudo, "Subword
Regularization" (2018). Only letters are scored: texts are lowercased, and all other characters separate words.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct

from skyledger.llm.corpus import limit_arrow_batches
from skyledger.llm.lattice import PieceTrie, build_trie_edges
from skyledger.llm.vocabulary import MULTILINGUAL, read_ranks
from skyledger.llm.words import EncodedWords, iter_batch_slices, split_words, text_bytes
from skyledger.sources.workspace import stage_as_parquet

UNDETERMINED = "und"
# Limits the model, which stores one value per language and piece, to 100 MB for a vocabulary of 50,000.
MAX_LANGUAGES = 500
# Fraction of each language's probability mass spread uniformly over all pieces to avoid zero probabilities.
_SMOOTHING = 0.001
# Longer runs of letters are split into several words to bound the number of steps in the forward algorithm.
_MAX_WORD_LETTERS = 200
_TEXT_SLICE_BYTES = 12 << 20
_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a uniform prior. ``log_probs`` has a row per piece and a column per language."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    trie: np.ndarray

    def predict(self, docs: DataFrame, output_col: str = "language") -> DataFrame:
        """Add or replace a struct column with the most likely ``lang`` of each full ``text`` and its posterior ``score``.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties resolve to
        the first language in order. Each row, including duplicates, is classified independently using only its text.
        """
        limit_arrow_batches(docs.sparkSession)
        languages = self.languages
        model_bc = docs.sparkSession.sparkContext.broadcast((self.trie, self.log_probs))

        @arrow_udf("lang string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trie = PieceTrie(model_bc.value[0])
            log_probs = model_bc.value[1]
            slice_bytes = _TEXT_SLICE_BYTES // (1 + len(languages) // 16)
            for texts in batches:
                row_slices = iter_batch_slices(texts, slice_bytes)
                yield pa.concat_arrays(
                    [
                        _predict_languages(texts[row_slice], trie, log_probs, languages)
                        for row_slice in row_slices
                    ]
                )

        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return docs.withColumn(
            output_col,
            identify_language(make_valid_utf8("text")) if languages else undetermined,
        )


def train_language_model(
    train_df: DataFrame, vocabulary: str = MULTILINGUAL, n_iterations: int = 3
) -> LanguageModel:
    """Fit a model to all rows of ``text`` and ``lang`` using ``n_iterations`` EM iterations.

    Rows with a null ``lang`` or no letters are skipped, duplicate rows are counted each time, and other columns are
    ignored. Empty input produces a model with no languages.
    """
    limit_arrow_batches(train_df.sparkSession)
    ranks = read_ranks(vocabulary)
    labeled_df = train_df.filter(col("lang").isNotNull()).select(
        "lang", make_valid_utf8("text").alias("text")
    )
    partial_counts_df = labeled_df.mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    word_counts_df = stage_as_parquet(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    languages = tuple(
        sorted(
            row.lang
            for row in word_counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")

    trie = build_trie_edges(ranks)
    trie_bc = train_df.sparkSession.sparkContext.broadcast(trie)
    vocab_size = max(ranks.values()) + 1
    log_probs = np.full((vocab_size, len(languages)), -np.log(vocab_size), np.float32)
    for _ in range(n_iterations):
        expected_counts = _compute_expected_counts(
            word_counts_df, trie_bc, log_probs, languages
        )
        log_probs = np.log(
            (1 - _SMOOTHING) * expected_counts / expected_counts.sum(axis=0)
            + _SMOOTHING / vocab_size
        ).astype(np.float32)
    return LanguageModel(languages, log_probs, trie)


def _split_letter_words(texts: pa.Array) -> tuple[EncodedWords, EncodedWords]:
    """Split texts into chunks on whitespace, then split each distinct chunk into lowercased runs of letters."""
    chunks = split_words(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(chunks.distinct), r"[^\pL\pM]+", " "
    )
    return chunks, split_words(
        pc.replace_substring_regex(letters, f"[^ ]{{{_MAX_WORD_LETTERS}}}", r"\0 ")
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    return (
        (lang.as_py(), batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            for row_slice in iter_batch_slices(rows["text"], _TEXT_SLICE_BYTES):
                chunks, words = _split_letter_words(rows["text"][row_slice])
                counts = np.bincount(
                    words.codes, np.bincount(chunks.codes)[words.owners()]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": words.distinct,
                        "count": counts,
                    }
                )


def _compute_expected_counts(
    word_counts_df: DataFrame,
    trie_bc: Broadcast,
    log_probs: np.ndarray,
    languages: tuple[str, ...],
) -> np.ndarray:
    """Run the E-step: compute the expected count of each piece per language, summed over that language's words."""
    log_probs_bc = word_counts_df.sparkSession.sparkContext.broadcast(log_probs)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(trie_bc.value)
        counts_by_lang = defaultdict(float)
        for batch in batches:
            for lang, rows in _group_by_language(batch):
                lang_index = languages.index(lang)
                for row_slice in iter_batch_slices(rows["word"], _LATTICE_BYTES):
                    lattice = trie.lattice(text_bytes(rows["word"][row_slice]))
                    counts_by_lang[lang_index] += lattice.expected_uses(
                        log_probs_bc.value[:, lang_index],
                        rows["count"][row_slice].to_numpy(),
                    )
        for lang_index, counts in counts_by_lang.items():
            nonzero_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "piece": nonzero_ids,
                    "language": np.full(len(nonzero_ids), lang_index),
                    "uses": counts[nonzero_ids],
                }
            )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "piece long, language long, uses double"
    )
    piece_ids, lang_indices, totals = (
        partial_counts_df.groupBy("piece", "language")
        .agg(F.sum("uses"))
        .toArrow()
        .columns
    )
    expected_counts = np.zeros(log_probs.shape)
    expected_counts[piece_ids.to_numpy(), lang_indices.to_numpy()] = totals.to_numpy()
    return expected_counts


def _predict_languages(
    texts: pa.Array, trie: PieceTrie, log_probs: np.ndarray, languages: tuple[str, ...]
) -> pa.Array:
    """Predict each text's language by summing its word scores. Each distinct word is scored only once."""
    chunks, words = _split_letter_words(texts)
    word_scores = np.zeros((len(words.distinct), len(languages)))
    for word_slice in (
        iter_batch_slices(words.distinct, _LATTICE_BYTES) if len(words.distinct) else ()
    ):
        word_scores[word_slice] = trie.lattice(
            text_bytes(words.distinct[word_slice])
        ).word_scores(log_probs)
    chunk_to_text = chunks.owners()
    word_to_chunk = words.owners()

    def sum_scores_by_text(lang_scores: np.ndarray) -> np.ndarray:
        chunk_scores = np.bincount(
            word_to_chunk, lang_scores[words.codes], len(chunks.distinct)
        )
        return np.bincount(chunk_to_text, chunk_scores[chunks.codes], len(texts))

    scores = np.column_stack(
        [sum_scores_by_text(lang_scores) for lang_scores in word_scores.T]
    )
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    predicted_langs = pc.if_else(
        has_letter, pa.array(languages).take(scores.argmax(axis=1)), UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [predicted_langs, pc.if_else(has_letter, posterior, 0.0)], ["lang", "score"]
    )
