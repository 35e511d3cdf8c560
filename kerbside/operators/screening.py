"""Bloom filter pre-filtering to keep non-matching rows out of a join's shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_KEYS_PER_WORD = 8
_MOST_WORDS = 2**20
# Offsets of the four 6-bit hash fields that select a key's bits. The remaining bits select its word.
_BIT_FIELDS = range(0, 24, 6)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    The first DataFrame contains every match, including null keys, with a false positive rate of
    about 3%, so an exact join must follow. The keys are broadcast as a Bloom filter of bounded size.
    Any number of keys is supported, but the false positive rate rises beyond about eight million.
    """
    keys_df = keys_df.select(
        *[col(name).cast(df.schema[name].dataType) for name in key_cols]
    )
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    key_hash = xxhash64(*key_cols)
    word_index = shiftrightunsigned(key_hash, _BIT_FIELDS.stop) % num_words
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    )
    one = lit(1).cast("bigint")
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
