"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton, in one scan without a shuffle.

Documents and benchmark items are normalized the same way: A-Z is lowercased, and every non-alphanumeric ASCII character
is a word separator. A window is an n-gram of ``window_words`` words from an item's question or answer; a shorter text
is a single window. Matches are mapped back to offsets in the original text.

The automaton stores each item once, split into pieces of half a window; overlapping windows would need ten times as
many nodes. Every window contains a whole piece, so looking up the few windows around each match finds them all. To
bound task memory, each automaton indexes at most ``block_bytes`` plus one item. A larger benchmark is searched in
blocks, one scan per block, with the same result.

Null and blank texts, in the corpus or the benchmark, have no words and never match. Texts are never truncated. Each
corpus row, including duplicates, is checked independently of other rows and of its other columns. Benchmark rows with
the same ``item_id`` form one item, and a null id is treated as the empty string. An empty benchmark matches nothing.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.corpus import limit_arrow_batches
from skyledger.llm.words import merge_spans, text_bytes, word_offsets
from skyledger.sources.workspace import stage_as_parquet, unique_name

# Lowercases each byte and maps word separators to spaces. Length is preserved, so offsets remain valid.
_NORMALIZATION_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else 0x20 for value in range(256)
).lower()
_HIT_TYPE = pa.struct(
    {name: pa.int32() for name in ("first_word", "end_word", "start", "end")}
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hits": pa.list_(_HIT_TYPE),
    }
)


class BenchmarkIndex:
    """An index of benchmark items, built from ``item_id`` and the given text columns, such as question and answer."""

    def __init__(
        self,
        items_df: DataFrame,
        text_columns: Sequence[str] = ("text",),
        window_words: int = 10,
        block_bytes: int = 3 << 20,
    ):
        self._window_words = window_words
        sc = items_df.sparkSession.sparkContext
        self._blocks = [
            sc.broadcast(block)
            for block in _iter_item_blocks(items_df, text_columns, block_bytes)
        ]

    def mark(self, docs: DataFrame, output_col: str = "overlap") -> DataFrame:
        """Add or replace a struct column describing the overlap between each row's ``text`` and the benchmark.

        Its fields are ``n_words``, ``n_hit`` (matched words), the sorted ``item_ids`` and the merged ``hits``:
        ``first_word`` to ``end_word``, and ``start`` to ``end`` in characters. Both are zero-based and end-exclusive.
        """
        limit_arrow_batches(docs.sparkSession)
        *other_blocks, last_block = self._blocks
        if not other_blocks:
            return docs.withColumn(output_col, self._scan(last_block))
        digest_col = unique_name("digest")
        prior_col = unique_name("earlier")
        keyed_df = docs.withColumn(digest_col, sha2("text", 256))
        scan_dfs = [
            keyed_df.select(digest_col, self._scan(block).alias(prior_col))
            for block in other_blocks
        ]
        matched_df = reduce(DataFrame.union, scan_dfs).where(
            col(prior_col)["n_hit"] > 0
        )
        overlaps_df = stage_as_parquet(
            matched_df.groupBy(digest_col).agg(collect_set(prior_col).alias(prior_col))
        )
        joined_df = docs.join(overlaps_df, sha2("text", 256) == col(digest_col), "left")
        return joined_df.withColumn(output_col, self._scan(last_block, prior_col)).drop(
            digest_col, prior_col
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop rows whose ``text`` contains a benchmark passage, preserving all columns."""
        overlap_col = unique_name("overlap")
        return (
            self.mark(docs, overlap_col)
            .where(col(overlap_col)["n_hit"] == 0)
            .drop(overlap_col)
        )

    def _scan(self, block_bc: Broadcast, prior_col: str | None = None) -> Column:
        """Compute the overlap of ``text`` with one block, merged with earlier blocks' overlaps from ``prior_col``."""
        window_words = self._window_words

        @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
        def scan_texts(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            scanner = _OverlapScanner(block_bc.value, window_words)
            for texts, overlaps in batches:
                yield pa.array(
                    list(map(scanner.overlap, text_bytes(texts), overlaps.to_pylist())),
                    _OVERLAP_TYPE,
                )

        return scan_texts(
            "text", col(prior_col) if prior_col else lit(None).cast("int")
        )


def _iter_item_blocks(
    items_df: DataFrame, text_columns: Sequence[str], block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    item_id_expr = coalesce(col("item_id").cast("string"), lit(""))
    texts_df = items_df.select(
        item_id_expr, explode(array_compact(array(*text_columns)).cast("array<binary>"))
    )
    block, size = [], 0
    for item_id, text in texts_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id) + len(text) + 1
    yield block


def _join_with_word_boundaries(words: list[bytes]) -> str:
    """Join words with a space on both sides of each so only whole words match. Decodes one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _OverlapScanner:
    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self._window_words = window_words
        self._piece_words = (window_words + 1) // 2
        self._owners: dict[bytes, list[str]] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_id, text in items:
            if words := text.translate(_NORMALIZATION_TABLE).split():
                self._add(item_id, words)
        self._automaton.make_automaton()

    def _add(self, item_id: str, words: list[bytes]) -> None:
        width = min(self._window_words, len(words))
        for window in {
            b" ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        }:
            self._owners.setdefault(window, []).append(item_id)
        step = self._piece_words if width == self._window_words else width
        for start in range(0, len(words) - step + 1, step):
            self._automaton.add_word(
                _join_with_word_boundaries(words[start : start + step]), step
            )

    def _candidates(
        self, starts: np.ndarray, ends: np.ndarray, n_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate spans: each match, which may be a short item, and the windows it could be the first piece of."""
        yield from zip(starts.tolist(), ends.tolist())
        piece_starts = starts[ends - starts == self._piece_words]
        window_starts = np.unique(
            np.subtract.outer(piece_starts, np.arange(self._piece_words))
        )
        valid_starts = window_starts[
            (window_starts >= 0) & (window_starts + self._window_words <= n_words)
        ]
        yield from zip(
            valid_starts.tolist(), (valid_starts + self._window_words).tolist()
        )

    def overlap(self, text: bytes, prior_overlaps: list[dict] | None) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = (
            list(self._automaton.iter(_join_with_word_boundaries(words)))
            if self._owners
            else []
        )
        if not matches and not prior_overlaps:
            return len(words), 0, [], []
        byte_starts, byte_ends = word_offsets(normalized)
        spans = [
            (hit["first_word"], hit["end_word"])
            for overlap in prior_overlaps or ()
            for hit in overlap["hits"]
        ]
        item_ids = {
            item_id
            for overlap in prior_overlaps or ()
            for item_id in overlap["item_ids"]
        }
        if matches:
            match_ends, lengths = np.array(matches).T
            end_words = (
                np.searchsorted(np.cumsum(byte_ends - byte_starts + 1), match_ends) + 1
            )
            matched_windows = set()
            for start, end in self._candidates(
                end_words - lengths, end_words, len(words)
            ):
                if (window := b" ".join(words[start:end])) in self._owners:
                    spans.append((start, end))
                    matched_windows.add(window)
            item_ids.update(*(self._owners[window] for window in matched_windows))
        # Map byte offsets to character offsets by skipping UTF-8 continuation bytes (10xxxxxx).
        char_offsets = np.append(
            0, np.cumsum(np.frombuffer(text, np.uint8) >> 6 != 0b10)
        )
        hits = [
            (
                start,
                end,
                char_offsets[byte_starts[start]],
                char_offsets[byte_ends[end - 1]],
            )
            for start, end in merge_spans(spans)
        ]
        return (
            len(words),
            sum(end - start for start, end, _, _ in hits),
            sorted(item_ids),
            hits,
        )
