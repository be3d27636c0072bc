"""Language-agnostic surface features, computed on full texts, that distinguish prose from low-quality text."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.words import text_bytes

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "dividers": b"|/\\_=~\t",
    "symbols": b"#$%&*+@^`",
}
FEATURES = (
    *_BYTE_CLASSES,
    "length",
    "word_length",
    "short_words",
    "shouted_words",
    "commonest_word",
    "stuttered_words",
    "repeated_bigrams",
    "repeated_lines",
)
_SHORT_WORD_BYTES = 3
# Pseudocounts added to the word, line and byte denominators to avoid extreme ratios for short texts.
_SMOOTHING = 4
_SMOOTHING_BYTES = 24


def text_features(text_col: str) -> Column:
    """Return an array with one value per name in ``FEATURES``, mostly between 0 and 1. Null is treated as empty."""

    @arrow_udf("array<float>")
    def compute_batch_features(texts: pa.Array) -> pa.Array:
        class_masks = np.array(
            [
                [byte in chars for byte in range(256)]
                for chars in _BYTE_CLASSES.values()
            ],
            np.int64,
        )
        return pa.array(
            [_compute_features(raw, class_masks) for raw in text_bytes(texts)],
            pa.list_(pa.float32()),
        )

    return compute_batch_features(text_col)


def _compute_features(text: bytes, class_masks: np.ndarray) -> list[float]:
    byte_counts = class_masks @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.splitlines() if line]
    per_word = 1 / (len(words) + _SMOOTHING)
    return [
        *(byte_counts / (len(text) + _SMOOTHING_BYTES)).tolist(),
        math.log1p(len(words)) / 10,
        math.log1p(len(text) / max(len(words), 1)) / 10,
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) * per_word,
        sum(map(bytes.isupper, words)) * per_word,
        (max(Counter(words).values(), default=1) - 1) * per_word,
        sum(map(operator.eq, words, words[1:])) * per_word,
        (max(len(words) - 1, 0) - len(set(zip(words, words[1:])))) * per_word,
        (len(lines) - len(set(lines))) / (len(lines) + _SMOOTHING),
    ]
