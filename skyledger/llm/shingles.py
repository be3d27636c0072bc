"""Column functions for Jaccard similarity between texts, based on word shingles."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    band_keys,
    band_width,
    build_registers,
    estimate_jaccard,
    may_reach_threshold,
)
from skyledger.llm.words import (
    hash_ngrams,
    iter_batch_slices,
    split_words,
    is_run_start,
    text_bytes,
)

_SLICE_BYTES = 2 << 20


class JaccardSimilarity(NamedTuple):
    """Texts are similar if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text is one shingle,
    and a null or blank text has none.
    """

    shingle_words: int = 5
    min_percent: int = 75

    def sketch(self, text_col: str) -> Column:
        """Return the shingle set's ``size``, its HyperMinHash ``registers`` and a ``digest`` of the word sequence."""

        @arrow_udf("size long, registers binary, digest binary")
        def sketch_texts(texts: pa.Array) -> pa.Array:
            digests = (
                hashlib.sha256(b" ".join(raw.lower().split())).digest()
                for raw in text_bytes(texts)
            )
            sketches = [
                (len(hashes), build_registers(hashes).tobytes(), digest)
                for hashes, digest in zip(self._hashed_sets(texts), digests)
            ]
            return pa.array(
                sketches,
                pa.struct(
                    {
                        "size": pa.int64(),
                        "registers": pa.binary(),
                        "digest": pa.binary(),
                    }
                ),
            )

        return sketch_texts(text_col)

    def bands(self, registers_col: str) -> Column:
        """Return a sketch's LSH band keys. Similar texts share at least one."""

        @arrow_udf("array<long>")
        def compute_band_keys(sketches: pa.Array) -> pa.Array:
            keys = band_keys(_as_matrix(sketches), band_width(self.min_percent / 100))
            return pa.array(list(keys), pa.list_(pa.int64()))

        return compute_band_keys(registers_col)

    def seems_to_hold(
        self,
        registers_col: str,
        size_col: str,
        other_registers_col: str,
        other_size_col: str,
    ) -> Column:
        """Return whether two texts may be similar, based on the collision-corrected estimate from their sketches."""

        @arrow_udf("boolean")
        def estimate_pairs(
            left: pa.Array, left_sizes: pa.Array, right: pa.Array, right_sizes: pa.Array
        ) -> pa.Array:
            estimates = estimate_jaccard(
                _as_matrix(left),
                _as_matrix(right),
                left_sizes.to_numpy(),
                right_sizes.to_numpy(),
            )
            return pa.array(may_reach_threshold(self.min_percent / 100, *estimates))

        return estimate_pairs(
            registers_col, size_col, other_registers_col, other_size_col
        )

    def holds(self, text_col: str, other_text_col: str) -> Column:
        """Return whether two texts are similar, comparing their exact shingle sets rather than hashes."""

        @arrow_udf("boolean")
        def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                list(map(self._are_similar, text_bytes(left), text_bytes(right))),
                pa.bool_(),
            )

        return verify_pairs(text_col, other_text_col)

    def hashed_set(self, text_col: str) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles."""

        @arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [hashes.view(np.int64) for hashes in self._hashed_sets(texts)],
                pa.list_(pa.int64()),
            )

        return hash_shingles(text_col)

    def is_enough(self, overlap, size, other_size):
        """Check if sets of these sizes sharing ``overlap`` elements meet the threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_batch_slices(texts, _SLICE_BYTES):
            words = split_words(pc.ascii_lower(texts[chunk]))
            word_hashes = words.hashes()
            for start, end in pairwise(words.bounds.tolist()):
                hashes = np.sort(
                    hash_ngrams(
                        word_hashes[start:end],
                        max(1, min(self.shingle_words, end - start)),
                    )
                )
                yield hashes[is_run_start(hashes)]

    def _are_similar(self, text: bytes, other_text: bytes) -> bool:
        left = self._full_set(text)
        right = self._full_set(other_text)
        return bool(left) and self.is_enough(len(left & right), len(left), len(right))

    def _full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def _as_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), REGISTER).reshape(-1, BUCKETS)
