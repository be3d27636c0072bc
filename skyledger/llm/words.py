"""Word-level utilities for Arrow batches of text. Words are delimited by ASCII whitespace; null text has none."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``distinct``."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, text_bytes(self.distinct)), np.uint64
        )[self.codes]

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every window of ``width`` words that fits within one text."""
        text_indices = self.owners()
        starts = np.flatnonzero(
            np.arange(len(text_indices)) + width <= self.bounds[1:][text_indices]
        )
        return starts, text_indices[starts]


def split_words(texts: pa.Array) -> EncodedWords:
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_empty = pc.binary_length(words).to_numpy() == 0
    encoded = words.filter(pa.array(~is_empty)).dictionary_encode()
    word_bounds = bounds - np.searchsorted(np.flatnonzero(is_empty), bounds)
    return EncodedWords(encoded.indices.to_numpy(), word_bounds, encoded.dictionary)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, where ``split`` and ``lower`` only affect ASCII. Null becomes empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of ``max_bytes`` plus at most one text, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return map(slice, [0, *split_points.tolist()], [*split_points.tolist(), len(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, so that each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a text."""
    values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[0::2], boundaries[1::2]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
