"""Build a training data mixture that keeps every source at its target proportion throughout training.

Each source's documents are shuffled, concatenated, repeated until its target is reached, and split into fixed-size
blocks. Slot ``n`` of the schedule maps to the van der Corput point ``reverse_bits(n)`` and is assigned to the source
whose cumulative weight range contains that point. A source's k-th slot holds its k-th block. Any contiguous range of
slots then matches each source's share to within a few blocks, whereas random sampling would deviate by about the
square root of the range's length.

Only built-in Spark functions are used. No window partition exceeds roughly the square root of a source's row count,
and sources are never collected to the driver, so this scales to one very large source or to millions of sources.

Sizes are in words. Null or blank texts have size 0 and are never sampled; long texts span as many blocks as needed. A
null source is treated as a separate source, and a null ``doc_id`` as a regular id. Rows with the same id, text and
source are deduplicated. Ties in the shuffle order are broken by id, so reruns are deterministic. Empty input returns
an empty mixture.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    conv,
    explode,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.corpus import WORD_REGEX, row_key, text_or_empty
from skyledger.llm.running_totals import with_exclusive_prefix_sums
from skyledger.operators.ranking import with_global_rank
from skyledger.operators.shaping import get_shuffle_partitions
from skyledger.sources.workspace import stage_as_parquet, unique_name

_SOURCE_SHARDS = 4096


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a staged table of each document's ``key`` (a struct containing ``doc_id``), ``source`` and ``size``."""
    size = regexp_count(text_or_empty(), lit(WORD_REGEX)).cast("long")
    return stage_as_parquet(
        docs.select(
            _document_key().alias("key"), "source", size.alias("size")
        ).distinct()
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = sizes.select("source", col("source").isNull().alias("is_null")).distinct()
    weight = lit([float(weight) for weight in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return with_global_rank(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """Allocate ``budget`` times the corpus size by weight. Returns ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    ``weights`` has ``source`` and ``weight`` columns. Sources without a positive weight get a target of zero.
    """
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    source_stats = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )
    sources = stage_as_parquet(source_stats.filter(col("source_size").isNotNull()))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def schedule_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the schedule with one row per document chunk in a block, to be read in ``slot``, ``block_offset`` order.

    A chunk is ``n_words`` words starting at ``first_word`` of document ``key``, in pass ``epoch`` over its source. All
    indices are zero-based. Each source contributes its target rounded to a whole word, so its last block may be partial
    and its last document truncated. Slot numbers are not contiguous.
    """
    quotas = _compute_block_quotas(targets, block_words)
    chunks = _pieces(sizes, quotas, block_words, seed).join(
        _assign_slots(quotas), ["first_point", "block"]
    )
    return chunks.select(
        "slot", "block_offset", "source", "key", "epoch", "first_word", "n_words"
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return per-document ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``."""
    sampled_counts = schedule.groupBy("key").agg(F.sum("n_words").alias("taken"))
    doc_stats = (
        _join_on_source(sizes, targets)
        .join(sampled_counts, "key", "left")
        .fillna({"taken": 0})
    )
    return doc_stats.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each sampled document once per ``epoch``, with ``taken`` (words sampled) and its starting ``slot``.

    These three columns overwrite input columns of the same name. All other columns are preserved.
    """
    join_key = unique_name("key")
    samples = schedule.groupBy(col("key").alias(join_key), "epoch")
    samples = samples.agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
    # Match the key types exactly so that the join reuses the deduplication shuffle.
    keyed_docs = docs.drop("epoch", "taken", "slot").withColumn(
        join_key, _document_key().cast(samples.schema[join_key].dataType)
    )
    return keyed_docs.dropDuplicates([join_key]).join(samples, join_key).drop(join_key)


def _document_key() -> Column:
    return row_key().withField("source_hash", xxhash64("source"))


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    """Null-safe join to a staged ``source_lookup``. Spark broadcasts it if small, or else splits skewed partitions."""
    renamed = source_lookup.withColumnRenamed("source", "same_source")
    return df.join(renamed, col("source").eqNullSafe(col("same_source"))).drop(
        "same_source"
    )


def _compute_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Give each source a cumulative range of ``blocks`` points from ``first_point``, which also identifies it."""
    quotas = targets.withColumn("words", F.round("target").cast("long")).filter(
        col("words") > 0
    )
    quotas = quotas.withColumn(
        "blocks", _div(col("words") + block_words - 1, block_words)
    )
    shard = pmod(xxhash64("source"), lit(_SOURCE_SHARDS))
    return stage_as_parquet(
        with_exclusive_prefix_sums(
            quotas, {"first_point": col("blocks")}, [], shard, ["source"]
        )
    )


def _assign_slots(quotas: DataFrame) -> DataFrame:
    """Assign slots to each source and number them sequentially as ``block``.

    The first ``2 ** bits`` van der Corput points cover each integer once, so every source gets exactly its quota.
    Bit reversal is its own inverse, so the slots for a source's range can be enumerated directly without a search.
    """
    bits = max(int(quotas.agg(F.sum("blocks")).first()[0] or 0) - 1, 1).bit_length()
    stride = ceil(sqrt("blocks"))
    last_point = col("first_point") + col("blocks") - 1
    start = explode(sequence("first_point", last_point, stride))
    ranges = quotas.select("first_point", "blocks", start.alias("start")).repartition(
        get_shuffle_partitions(quotas), "start"
    )
    point = explode(sequence("start", least(col("start") + stride - 1, last_point)))
    slot = conv(reverse(lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    # Stage the slots. Otherwise Spark estimates their size from the number of sources and broadcasts them.
    slots = stage_as_parquet(
        ranges.select("first_point", point.alias("point")).select(
            "first_point", slot.alias("slot")
        )
    )
    return with_exclusive_prefix_sums(
        slots,
        {"block": lit(1)},
        ["first_point"],
        shiftright("slot", bits // 2),
        ["slot"],
    )


def _pieces(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Reshuffle each source's documents for every epoch and split them into chunks at block boundaries."""
    epoch = explode(
        sequence(lit(0), _div(col("words") - 1, col("source_size")).cast("int"))
    )
    doc_epochs = _join_on_source(sizes.filter(col("size") > 0), quotas).withColumn(
        "epoch", epoch
    )
    doc_epochs = doc_epochs.withColumn("draw", xxhash64("key", "epoch", lit(seed)))
    shard = pmod("draw", ceil(sqrt("source_size") / 16))
    packed = with_exclusive_prefix_sums(
        doc_epochs,
        {"offset": col("size")},
        ["first_point", "epoch"],
        shard,
        ["draw", "key"],
    )
    packed = packed.withColumn(
        "begin", col("epoch") * col("source_size") + col("offset")
    )
    packed = packed.withColumn(
        "end", least(col("begin") + col("size"), "words")
    ).filter(col("begin") < col("end"))

    blocks = sequence(
        _div(col("begin"), block_words), _div(col("end") - 1, block_words)
    )
    block_begin = col("block") * block_words
    begin = greatest("begin", block_begin)
    end = least("end", block_begin + block_words)
    chunk_cols = {
        "block_offset": begin - block_begin,
        "first_word": begin - col("begin"),
        "n_words": end - begin,
    }
    return packed.withColumn("block", explode(blocks)).withColumns(chunk_cols)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
