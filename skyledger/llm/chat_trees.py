"""Pack conversations into training sequences in which shared prefixes are stored and computed only once.

Conversations with the same leading turns form a prefix tree, which is serialized depth first. Each token keeps its
position in the original conversations, and each turn stores the token intervals of its ancestors. If a turn attends
only to those intervals and causally to itself, the model sees the same context as in the separate conversations.

Sorting conversations by their turns yields depth-first order, so trees are built in one streaming pass. Range
partitioning spreads a frequent prefix across as many tasks as needed. A conversation with a unique first turn forms its
own tree, so it skips the global sort and its texts are shuffled only once. Conversations that share only a hot system
prompt also skip the global sort, because every partition has enough of them to merge locally.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from skyledger.llm.chat_template import (
    TURN_END,
    TURN_START,
    ChatTokenizer,
    EncodedTurn,
    parse_turns,
    unescape,
)
from skyledger.llm.corpus import limit_arrow_batches
from skyledger.llm.vocabulary import ENGLISH, read_ranks
from skyledger.llm.words import merge_spans
from skyledger.operators.shaping import as_lookup, get_shuffle_partitions
from skyledger.operators.timelines import Timeline, sample_for_skew, with_running_sums
from skyledger.sources.workspace import stage_as_parquet

_BATCH_TOKENS = 1 << 18
# Minimum conversations per task for a prompt to be a hot key. Merging locally then stores about one copy of the prompt
# per this many conversations.
_HOT_KEY_ROWS_PER_TASK = 32
_MARKER_BYTES = len(TURN_START + TURN_END) + 2
_TURN_SORT_COLUMNS = ("is_last", "turn", "role", "text")
_PART_FIELDS = {
    "part": pa.int64(),
    "is_whole": pa.bool_(),
    "previous_part": pa.int64(),
    "token_offset": pa.int64(),
}
_INTERVAL_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_NODE_TYPE = pa.struct(
    {
        **_INTERVAL_FIELDS,
        "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
        "n_conversations": pa.int32(),
    }
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

Turn = tuple[str, str]
Conversation = tuple[dict, list[Turn]]


def build_chat_trees(
    turns_df: DataFrame,
    vocabulary: str = ENGLISH,
    max_tokens: int = 32_768,
    max_conversations: int = 1024,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Build tokenized prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row per tree:

    * ``token_ids``, ``position_ids`` and ``loss_mask``, of equal length;
    * ``nodes``, one per turn: its token range from ``start`` to ``end`` (exclusive), the intervals of its
      ``ancestors``, and ``n_conversations``, the number of conversations containing it, usable as a loss weight;
    * ``conversations``: each ``conv_id`` and ``part``, an ``is_whole`` flag, its ``previous_part`` if any, its
      ``token_offset`` within the conversation, and the index of its ``last_node``.

    A tree is emitted before it would exceed ``max_tokens`` or ``max_conversations``, and the next repeats the shared
    prefix. Tree boundaries also depend on partitioning, but the decoded conversations do not. A conversation longer
    than ``max_tokens`` gets its own tree. One that exceeds ``part_bytes`` is split at turn boundaries into parts with
    increasing numbers. Each part gets its own tree, so no task has to hold a whole conversation. A part's positions
    start at ``token_offset`` and its ancestors at ``-token_offset``: negative indices refer to tokens in earlier
    parts, which can be found by following ``previous_part``.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and text; a conversation whose first turn depends
    on the text tie-breaker may be left unmerged. A null role or text is treated as empty, a duplicate row is an extra
    turn, and a null ``conv_id`` is a regular id. Other columns are ignored. Empty input produces no trees.
    """
    limit_arrow_batches(turns_df.sparkSession)
    ranks_bc = turns_df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    conversation_type = pa.struct(
        {
            "conv_id": to_arrow_type(turns_df.schema["conv_id"].dataType),
            **_PART_FIELDS,
            "last_node": pa.int32(),
        }
    )
    fields = {
        "token_ids": pa.int32(),
        "position_ids": pa.int64(),
        "loss_mask": pa.bool_(),
        "nodes": _NODE_TYPE,
    }
    schema = pa.schema(
        {
            name: pa.list_(element_type)
            for name, element_type in {
                **fields,
                "conversations": conversation_type,
            }.items()
        }
    )

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_tokens = [], 0
        for tree in _build_prefix_trees(
            _iter_conversations(batches),
            ChatTokenizer(ranks_bc.value),
            max_tokens,
            max_conversations,
        ):
            rows.append({name: getattr(tree, name) for name in schema.names})
            buffered_tokens += len(tree.token_ids) + len(tree.conversations)
            if buffered_tokens >= _BATCH_TOKENS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_tokens = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _sort_by_shared_prefix(turns_df, part_bytes, ranks_bc).mapInArrow(
        build_tree_batches, from_arrow_schema(schema)
    )


def read_chat_trees(trees_df: DataFrame, vocabulary: str = ENGLISH) -> DataFrame:
    """Decode each conversation or conversation part from the tree tokens that its last turn attends to.

    Returns ``conv_id``, ``part``, ``is_whole``, ``previous_part``, ``token_offset``, the ``formatted`` text, the
    original ``turns`` and the unescaped ``loss_text`` selected by the loss mask.
    """
    limit_arrow_batches(trees_df.sparkSession)
    ranks_bc = trees_df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    id_type = to_arrow_type(
        trees_df.schema["conversations"].dataType.elementType["conv_id"].dataType
    )
    text_fields = {
        "formatted": pa.string(),
        "turns": _TURNS_TYPE,
        "loss_text": pa.string(),
    }
    schema = pa.schema({"conv_id": id_type, **_PART_FIELDS, **text_fields})

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(ranks_bc.value)
        rows = []
        buffered_chars = 0
        for row in (
            row
            for batch in batches
            for tree in zip(*batch.columns)
            for row in _decode_tree(tokenizer, *tree)
        ):
            rows.append(row)
            buffered_chars += len(row["formatted"])
            if buffered_chars >= 4 * _BATCH_TOKENS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    projected_df = trees_df.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected_df.mapInArrow(decode_trees, from_arrow_schema(schema))


def _sort_by_shared_prefix(
    turns_df: DataFrame, part_bytes: int, ranks_bc: Broadcast
) -> DataFrame:
    """Return one row per conversation or part, sorted so that rows with the longest common prefix are adjacent."""
    role, text = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    keyed_df = turns_df.select(
        struct("conv_id").alias("key"),
        col("turn").isNull().alias("is_last"),
        "turn",
        role,
        text,
    )
    sized_df = keyed_df.withColumn(
        "size", octet_length("role") + octet_length("text") + _MARKER_BYTES
    )
    fingerprints_df = _fingerprint_conversations(sized_df)
    oversized_keys_df = stage_as_parquet(
        fingerprints_df.where(col("size") > part_bytes).select("key")
    )
    shared_keys_df, may_have_hot_prompts = _find_cross_partition_prefixes(
        fingerprints_df
    )
    within_limit_df = sized_df.join(oversized_keys_df, "key", "left_anti")
    unshared_df, shared_df = (
        _collect_whole_conversations(within_limit_df.join(shared_keys_df, "key", how))
        for how in ("left_anti", "left_semi")
    )
    parts_df = _link_parts(
        _split_into_parts(
            sized_df.join(oversized_keys_df, "key", "left_semi"), part_bytes
        ),
        ranks_bc,
    )
    first_parts_df = parts_df.where(col("part") == 0)
    later_parts_df = parts_df.where(col("part") > 0)
    turn_hashes = transform("turns", lambda turn: xxhash64(turn.role, turn.text))
    sorted_df = (
        shared_df.unionByName(first_parts_df)
        .withColumn("path", turn_hashes)
        .orderBy("path", "key", "part")
        .drop("path")
    )
    local_df = (
        unshared_df.withColumn("path", turn_hashes)
        .sortWithinPartitions("path")
        .drop("path")
        if may_have_hot_prompts
        else unshared_df
    )
    combined_df = sorted_df.unionByName(local_df).unionByName(later_parts_df)
    return combined_df.select(
        struct("key.conv_id", *_PART_FIELDS).alias("name"), "turns.role", "turns.text"
    )


def _fingerprint_conversations(turns_df: DataFrame) -> DataFrame:
    """Compute each conversation's ``size`` and three hashes without shuffling any text.

    ``opening`` hashes the first turn. ``prompt`` combines it with all system turns, and ``question`` combines it with
    the first non-system turn.
    """
    content_hash = xxhash64("role", "text")
    is_system = col("role") == "system"
    turn = struct("is_last", "turn", "role", content_hash.alias("hash"))
    first_turn_hash = F.min(turn)["hash"]
    return stage_as_parquet(
        turns_df.groupBy("key").agg(
            F.sum("size").alias("size"),
            first_turn_hash.alias("opening"),
            xxhash64(first_turn_hash, bit_xor(when(is_system, content_hash))).alias(
                "prompt"
            ),
            xxhash64(first_turn_hash, F.min(when(~is_system, turn))["hash"]).alias(
                "question"
            ),
        )
    )


def _find_cross_partition_prefixes(
    fingerprints_df: DataFrame,
) -> tuple[DataFrame, bool]:
    """Return the keys of conversations that need the global sort, and whether the rest may share a hot prompt."""

    def find_frequent_values(df: DataFrame, column: str, min_count: int) -> DataFrame:
        return as_lookup(df.groupBy(column).count().where(col("count") >= min_count))

    shared_df = stage_as_parquet(
        fingerprints_df.join(
            find_frequent_values(fingerprints_df, "opening", 2), "opening", "left_semi"
        )
    )
    hot_key_threshold = _HOT_KEY_ROWS_PER_TASK * get_shuffle_partitions(fingerprints_df)
    if shared_df.count() < hot_key_threshold:
        return shared_df.select("key"), False
    rare_prompt_df = shared_df.join(
        find_frequent_values(shared_df, "prompt", hot_key_threshold),
        "prompt",
        "left_anti",
    )
    same_question_df = shared_df.join(
        find_frequent_values(shared_df, "question", 2), "question", "left_semi"
    )
    return (
        stage_as_parquet(
            rare_prompt_df.select("key").union(same_question_df.select("key"))
        ),
        True,
    )


def _collect_whole_conversations(turns_df: DataFrame) -> DataFrame:
    # Repartition first: map-side aggregation does not shrink lists and would only sort the texts twice.
    grouped = turns_df.repartition("key").groupBy("key")
    zero = lit(0).cast("long")
    null = lit(None).cast("long")
    single_part_columns = {
        "part": zero,
        "is_whole": lit(True),
        "previous_part": null,
        "token_offset": zero,
    }
    return grouped.agg(_collect_sorted_turns()).withColumns(single_part_columns)


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    order_columns = _TURN_SORT_COLUMNS[:2]
    timeline = replace(
        Timeline(["key"], order_columns).fitted(
            sample_for_skew(turns_df.select("key", *order_columns))
        ),
        order=_TURN_SORT_COLUMNS,
    )
    part = floor((col("size_so_far") - col("size")) / part_bytes).alias("part")
    is_whole = (F.sum("size") == F.max("size_total")).alias("is_whole")
    return (
        with_running_sums(turns_df, timeline, ["size"])
        .groupBy("key", part)
        .agg(is_whole, _collect_sorted_turns())
    )


def _link_parts(parts_df: DataFrame, ranks_bc: Broadcast) -> DataFrame:
    """Add each part's ``previous_part`` and ``token_offset``. The window shuffles only one token count per part."""

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = ChatTokenizer(ranks_bc.value).encode
        for batch in batches:
            counts = [
                sum(
                    len(encode(turn["role"], turn["text"]).token_ids)
                    for turn in part.as_py()
                )
                for part in batch
            ]
            yield pa.array(counts, pa.int64())

    counted_df = stage_as_parquet(parts_df.withColumn("tokens", count_tokens("turns")))
    part_window = Window.partitionBy("key").orderBy("part")
    previous_part = lag("part").over(part_window)
    offset = F.sum("tokens").over(part_window) - col("tokens")
    links_df = counted_df.select(
        "key",
        "part",
        previous_part.alias("previous_part"),
        offset.alias("token_offset"),
    )
    return counted_df.drop("tokens").join(as_lookup(links_df), ["key", "part"])


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _iter_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    for batch in batches:
        for metadata, roles, texts in zip(*batch.columns):
            yield metadata.as_py(), list(zip(roles.as_py(), texts.as_py()))


class _PrefixTree:
    """A prefix tree that extends only its most recent branch, so it expects conversations in depth-first order."""

    def __init__(self, token_offset: int = 0):
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes = []
        self.conversations = []
        self._turns: list[Turn] = []
        self._branch: list[int] = []
        self._earlier_parts = [(-token_offset, 0)] if token_offset else []

    def shared_turns(self, turns: list[Turn], token_offset: int) -> int:
        """Count the leading turns shared with the current branch.

        Continuation parts share none, because identical turns may have different preceding context.
        """
        if token_offset or self._earlier_parts:
            return 0
        return len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(self._turns, turns)))
        )

    def add(
        self, metadata: dict, turns: list[Turn], new_turns: list[EncodedTurn]
    ) -> None:
        self._turns, self._branch = turns, self._branch[: len(turns) - len(new_turns)]
        for turn in new_turns:
            self._extend_branch(turn)
        for index in self._branch:
            self.nodes[index]["n_conversations"] += 1
        self.conversations.append(metadata | {"last_node": self._branch[-1]})

    def _extend_branch(self, turn: EncodedTurn) -> None:
        parent = self.nodes[self._branch[-1]] if self._branch else None
        spans = (
            [*parent["ancestors"], (parent["start"], parent["end"])]
            if parent
            else self._earlier_parts
        )
        ancestors = merge_spans(spans)
        position = sum(end - start for start, end in ancestors)
        start = len(self.token_ids)
        self.token_ids += turn.token_ids
        self.loss_mask += turn.loss_mask
        self.position_ids += range(position, position + len(turn.token_ids))
        self._branch.append(len(self.nodes))
        self.nodes.append(
            {
                "start": start,
                "end": len(self.token_ids),
                "ancestors": ancestors,
                "n_conversations": 0,
            }
        )


def _build_prefix_trees(
    conversations: Iterator[Conversation],
    tokenizer: ChatTokenizer,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for metadata, turns in conversations:
        prefix_length = tree.shared_turns(turns, metadata["token_offset"])
        new_turns = [tokenizer.encode(*turn) for turn in turns[prefix_length:]]
        total_tokens = len(tree.token_ids) + sum(
            len(turn.token_ids) for turn in new_turns
        )
        if (
            not prefix_length
            or total_tokens > max_tokens
            or len(tree.conversations) == max_conversations
        ):
            if tree.conversations:
                yield tree
            tree = _PrefixTree(metadata["token_offset"])
            new_turns = [
                tokenizer.encode(*turn) for turn in turns[:prefix_length]
            ] + new_turns
        tree.add(metadata, turns, new_turns)
    if tree.conversations:
        yield tree


def _decode_tree(
    tokenizer: ChatTokenizer, token_ids, loss_mask, nodes, conversations
) -> Iterator[dict]:
    token_ids = token_ids.values.to_numpy()
    loss_mask = loss_mask.values.to_numpy(zero_copy_only=False)
    for conversation in conversations.as_py():
        last_node = nodes[conversation["last_node"]].as_py()
        token_indices = np.concatenate(
            [
                np.arange(max(span["start"], 0), span["end"])
                for span in [*last_node["ancestors"], last_node]
            ]
        )
        tokens = token_ids[token_indices].tolist()
        loss_spans = np.flatnonzero(
            np.diff(loss_mask[token_indices], prepend=False, append=False)
        ).reshape(-1, 2)
        formatted = tokenizer.decode(tokens)
        yield conversation | {
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": "".join(
                unescape(tokenizer.decode(tokens[start:end]))
                for start, end in loss_spans
            ),
        }
