"""Per-key bitmaps of integers, such as offsets or seconds, packed into 64-bit words.

Each task packs its own rows before the shuffle. This removes duplicates, shrinks a dense set 64-fold, and spreads a
hot key over one group per word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    btrim,
    call_function,
    col,
    length,
    lit,
    octet_length,
    pmod,
    shiftright,
    split,
    substring_index,
    transform,
    when,
)

_WORD_SHIFT = 6
WORD_BITS = 1 << _WORD_SHIFT


def pack_bitmap_words(df: DataFrame, key_col: str, value: Column) -> DataFrame:
    """Return one bitmap ``word`` per key and ``word_no``, marking which of 64 consecutive integers are present."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(value, WORD_BITS).cast("int")
    )
    return df.groupBy(key_col, shiftright(value, _WORD_SHIFT).alias("word_no")).agg(
        bit_or(bit).alias("word")
    )


def summarize_bitmap_words(words: DataFrame) -> DataFrame:
    """Replace each bitmap ``word`` with a summary of its values.

    ``members`` is the value count, ``first`` and ``last`` are the minimum and maximum, and ``holes`` lists the
    length of each gap between them.
    """
    bit_count = F.bit_count("word")
    bit_string = F.bin("word")
    base = col("word_no") * WORD_BITS
    zero_runs = array_remove(split(btrim(bit_string, lit("0")), "1+"), "")
    gap_lengths = transform(zero_runs, lambda zeros: length(zeros).cast("bigint"))
    summary_cols = {
        "members": bit_count,
        "first": base + octet_length(substring_index(bit_string, "1", -1)),
        "last": base + octet_length(bit_string) - 1,
        "holes": when(bit_count > 1, gap_lengths).otherwise(array()),
    }
    return words.withColumns(summary_cols).drop("word")
