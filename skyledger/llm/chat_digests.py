"""Digests of conversations reconstructed from chat trees, for round-trip validation against the input."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_BATCH_ROWS = 10_000


def digest_conversations(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss-mask text per ``conv_id`` from ``read_chat_trees``.

    Each turn is hashed as role, newline, text, newline. Only multi-part conversations are shuffled as text: partial
    digests cannot be merged, so their parts are streamed through the hash in order.
    """

    def digest_if_single_part(text: Column) -> Column:
        return when(col("is_whole"), sha2(text, 256)).otherwise(text)

    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    part_stats_df = parts_df.select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        digest_if_single_part(array_join(serialized_turns, "")).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        digest_if_single_part(col("loss_text")).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    schema = part_stats_df.drop("part", "is_whole").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged_rows = (
            _digest_parts(conversation)
            for _, conversation in groupby(rows, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(merged_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        part_stats_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_parts, schema)
    )


def _digest_parts(parts: Iterator[dict]) -> dict:
    totals, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: hashlib.sha256() for name in _DIGEST_COLUMNS
    }
    for part in parts:
        if part["is_whole"]:
            return part
        totals = {"conv_id": part["conv_id"]} | {
            name: totals[name] + part[name] for name in _COUNT_COLUMNS
        }
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return totals | {name: hasher.hexdigest() for name, hasher in hashers.items()}
