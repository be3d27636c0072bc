"""Substring deduplication: remove passages found in an earlier document, using super-k-mer partitioning.

The method follows k-mer counters such as KMC 2 (Deorowicz et al., 2015), with words in place of bases. A window's
minimiser is the smallest hash among its short word n-grams, so identical windows share a minimiser, and adjacent
windows usually do. A run of adjacent windows with one minimiser, a super-k-mer, is shuffled to that minimiser's bucket
as a single string. This shuffles about three times the text size, versus fifty times for individual windows. Sorting
a bucket's windows then groups the duplicates.

A first pass over the minimisers alone reduces the shuffle further. A bucket used by only one document cannot contain
a duplicate, so its strings are never shuffled. A skewed bucket is salted into sub-buckets (cells), whose first
occurrences are compared in a small second step.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_set,
    inline,
    least,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.corpus import limit_arrow_batches, row_key
from skyledger.llm.words import (
    hash_ngrams,
    merge_spans,
    iter_batch_slices,
    split_words,
    is_run_start,
    text_bytes,
    word_offsets,
)
from skyledger.operators.shaping import as_lookup
from skyledger.sources.workspace import stage_as_parquet

_MINIMISER_WORDS = 8
# Repetitive text keeps the same minimiser throughout, so runs are also split at multiples of this many windows.
_MAX_RUN_WINDOWS = 512
_SLICE_BYTES = 1 << 20
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, cell_runs: int = 256
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Returns, for each row of ``doc_id`` and ``text``: ``doc_id``, the remaining ``text`` with its original whitespace,
    the ``removed`` spans of word positions (0-based, end-exclusive), ``n_words`` and ``n_removed``. Words are compared
    without normalisation, and windows are matched against the original input. ``cell_runs`` is the size above which a
    bucket is split; it never affects the result.

    Null text is treated as empty, a text shorter than a window is unchanged, and long texts are searched in full.
    Duplicates within one id are ignored, so duplicate rows get identical results. A row with a null id is unchanged
    and does not affect other rows. Other columns are ignored, and an empty table gives an empty result.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), "text")
    packed_df = _pack_runs(
        texts, _find_shared_runs(texts, window_words, cell_runs), window_words
    )
    partitioned_df = packed_df.repartition("cell").sortWithinPartitions("cell")
    candidates = partitioned_df.mapInArrow(
        partial(_find_duplicates_in_cells, width=window_words),
        f"key {texts.schema['key'].dataType.simpleString()}, start int, end int, digest binary",
    )
    spans = (
        _resolve_cross_cell_duplicates(candidates)
        .groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    deduped_df = texts.join(spans, "key", "left").select(
        "key.doc_id", _remove_spans("text", "spans").alias("cut")
    )
    remaining_text = col("cut.text").cast("string").alias("text")
    return deduped_df.select(
        "doc_id", remaining_text, "cut.removed", "cut.n_words", "cut.n_removed"
    )


def _find_shared_runs(texts: DataFrame, width: int, cell_runs: int) -> DataFrame:
    """Return each text's ``runs`` whose minimiser also occurs in another document, with their assigned cells."""

    @arrow_udf("array<struct<minimiser: long, start: int, windows: int>>")
    def extract_runs(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                find_runs(batch[chunk], width)
                for chunk in iter_batch_slices(batch, 2 * _SLICE_BYTES)
            ]
        )

    runs = stage_as_parquet(
        texts.filter(col("key.doc_id").isNotNull()).select(
            "key.*", inline(extract_runs("text"))
        )
    )
    # Cap a bucket of n runs at sqrt(n) cells, which also bounds the first occurrences compared across cells later.
    n_cells = ceil(least(F.count("*") / cell_runs, sqrt(F.count("*"))))
    buckets = runs.groupBy("minimiser").agg(
        n_cells.alias("cells"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    cell = xxhash64("minimiser", pmod(xxhash64("doc_id", "start"), col("cells")))
    run = struct(
        cell.alias("cell"), (col("cells") > 1).alias("is_split"), "start", "windows"
    )
    shared_runs = runs.join(as_lookup(buckets.filter("shared")), "minimiser")
    return shared_runs.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        collect_set(run).alias("runs")
    )


def find_runs(texts: pa.Array, width: int) -> pa.Array:
    """Group each text's windows into runs, each with its ``minimiser``, ``start`` and number of ``windows``."""
    words = split_words(texts)
    ngram_size = min(_MINIMISER_WORDS, width)
    positions, text_indices = words.window_starts(width)
    minimisers = _sliding_minimum(
        hash_ngrams(words.hashes(), ngram_size), width - ngram_size + 1
    )[positions]
    starts = (positions - words.bounds[text_indices]).astype(np.int32)
    run_starts = np.flatnonzero(
        is_run_start(minimisers) | (starts % _MAX_RUN_WINDOWS == 0)
    )
    fields = [
        minimisers[run_starts].view(np.int64),
        starts[run_starts],
        np.diff(run_starts, append=len(starts)).astype(np.int32),
    ]
    offsets = np.searchsorted(
        text_indices[run_starts], np.arange(len(texts) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["minimiser", "start", "windows"])
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _pack_runs(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Return one row per run, with the words covered by its windows joined into a ``packed`` string."""

    def pack(text: bytes, starts: list[int], window_counts: list[int]) -> list[bytes]:
        words = text.split()
        return [
            b" ".join(words[start : start + count + width - 1])
            for start, count in zip(starts, window_counts)
        ]

    @arrow_udf("array<binary>")
    def pack_runs(
        batch: pa.Array, starts: pa.Array, window_counts: pa.Array
    ) -> pa.Array:
        strings = map(
            pack, text_bytes(batch), starts.to_pylist(), window_counts.to_pylist()
        )
        return pa.array(list(strings), pa.list_(pa.binary()))

    packed_df = texts.join(runs, "key").withColumn(
        "words", pack_runs("text", "runs.start", "runs.windows")
    )
    exploded_df = packed_df.select("key", inline(arrays_zip("runs", "words")))
    return exploded_df.select(
        "key",
        "runs.cell",
        "runs.is_split",
        "runs.start",
        col("words").cast("string").alias("packed"),
    )


def _find_duplicates_in_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in runs sorted by cell, processing a few complete cells at a time."""
    pending = []
    for batch in batches:
        for chunk in iter_batch_slices(batch["packed"], _SLICE_BYTES):
            runs = batch[chunk]
            cells = runs["cell"].to_numpy()
            last_cell_start = int(np.searchsorted(cells, cells[-1]))
            if last_cell_start:
                yield from _find_duplicates_in_runs(
                    pa.concat_batches([*pending, runs[:last_cell_start]]), width
                )
                pending = []
            pending.append(runs[last_cell_start:])
    if pending:
        yield from _find_duplicates_in_runs(pa.concat_batches(pending), width)


def _find_duplicates_in_runs(
    runs: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans that duplicate an earlier document, then windows to check across cells, with their ``digest``."""
    words = split_words(runs["packed"])
    positions, run_indices = words.window_starts(width)
    starts = (
        runs["start"].to_numpy()[run_indices] + positions - words.bounds[run_indices]
    ).astype(np.int32)
    doc_ranks = pc.rank(runs["key"].field("doc_id"), tiebreaker="dense").to_numpy()[
        run_indices
    ]
    window_ranks = _dense_rank_windows(
        np.lib.stride_tricks.sliding_window_view(words.codes, width)[positions]
    )
    min_doc_ranks = np.full(len(window_ranks) + 1, doc_ranks.max())
    np.minimum.at(min_doc_ranks, window_ranks, doc_ranks)
    is_duplicate = doc_ranks > min_doc_ranks[window_ranks]

    def build_span_batch(
        first_idx: np.ndarray, last_idx: np.ndarray, digests: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            runs["key"].take(run_indices[first_idx]),
            starts[first_idx],
            starts[last_idx] + np.int32(width),
            digests,
        ]
        return pa.record_batch(columns, ["key", "start", "end", "digest"])

    is_start = is_run_start(is_duplicate) | is_run_start(run_indices)
    first_idx = np.flatnonzero(is_duplicate & is_start)
    last_idx = np.flatnonzero(is_duplicate & np.roll(is_start, -1))
    yield build_span_batch(first_idx, last_idx, pa.nulls(len(first_idx), pa.binary()))

    unresolved = np.flatnonzero(
        ~is_duplicate & runs["is_split"].to_numpy(zero_copy_only=False)[run_indices]
    )
    if len(unresolved):
        text = b" ".join(text_bytes(runs["packed"]))
        word_starts, word_ends = word_offsets(text)
        byte_ranges = zip(
            word_starts[positions[unresolved]].tolist(),
            word_ends[positions[unresolved] + width - 1].tolist(),
        )
        yield build_span_batch(
            unresolved,
            unresolved,
            pa.array([hashlib.sha256(text[a:b]).digest() for a, b in byte_ranges]),
        )


def _dense_rank_windows(windows: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each row of word codes. Rows share a rank only if they are identical."""
    row_type = pa.binary(windows.shape[1] * windows.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(windows), [None, pa.py_buffer(np.ascontiguousarray(windows))]
    )
    return pc.rank(rows, tiebreaker="dense").to_numpy()


def _resolve_cross_cell_duplicates(candidates: DataFrame) -> DataFrame:
    """Keep confirmed duplicates, plus windows from split buckets that another cell found in an earlier document.

    Confirmed duplicates pass through the same shuffle, partitioned by row key, so each cell is processed only once.
    """
    is_confirmed = col("digest").isNull()
    min_doc_id = F.min("key.doc_id").over(
        Window.partitionBy("digest", when(is_confirmed, col("key")))
    )
    return candidates.withColumn("earliest", min_doc_id).filter(
        is_confirmed | (col("key.doc_id") > col("earliest"))
    )


def _remove_spans(text: str, spans: str) -> Column:
    @arrow_udf(
        "text binary, removed array<struct<start: int, end: int>>, n_words long, n_removed long"
    )
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        fields = {
            "text": pa.binary(),
            "removed": pa.list_(_SPAN_TYPE),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
        }
        return pa.array(
            list(
                map(_remove_spans_from_text, text_bytes(texts), span_lists.to_pylist())
            ),
            pa.struct(fields),
        )

    return remove_spans(text, spans)


def _remove_spans_from_text(text: bytes, spans: list[dict] | None) -> tuple:
    """Remove each word span from the text, along with its trailing whitespace."""
    removed = merge_spans((span["start"], span["end"]) for span in spans or ())
    offsets = np.append(word_offsets(text)[0], len(text))
    boundaries = [
        0,
        *(offsets[position] for span in removed for position in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    return (
        remaining_text,
        removed,
        len(offsets) - 1,
        sum(end - start for start, end in removed),
    )
