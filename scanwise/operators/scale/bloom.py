"""A Bloom filter on key columns, used to keep most rows of a large table out of a shuffle.

The filter is a DataFrame of bounded size, so it can always be broadcast. Beyond roughly ten million keys its
false positive rate keeps rising, but it never produces false negatives.
"""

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
    xxhash64,
    zeroifnull,
)

# The filter has at most 2 ** 20 64-bit words, and each key sets three bits in a single word.
_SLOT_BITS = 20
_NUM_HASHES = 3

# Above this number of keys, the false positive rate becomes high.
BLOOM_CAPACITY = 10 * 2**_SLOT_BITS


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the ``keys`` columns of ``df``. Null is treated as a regular value."""
    slot, mask = _compute_slot_and_mask(keys)
    return df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))


def split_by_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches. Key types must match those in the filter."""
    slot, mask = _compute_slot_and_mask(keys)
    joined_df = df.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined_df.filter(might_contain).drop(
        *bloom_filter.columns
    ), joined_df.filter(~might_contain).drop(*bloom_filter.columns)


def _compute_slot_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    low_bit = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, _SLOT_BITS + 6 * hash_index).bitwiseAND(63)
        for hash_index in range(_NUM_HASHES)
    )
    bits = (
        call_function("shiftleft", low_bit, position.cast("int"))
        for position in bit_positions
    )
    return key_hash.bitwiseAND(2**_SLOT_BITS - 1), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
