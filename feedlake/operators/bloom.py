"""A DataFrame-based Bloom filter for key sets that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of key count. The false positive rate stays
# below 1% up to 16 million keys and rises gradually beyond that.
MAX_WORDS = 2**22
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], num_keys: int
) -> DataFrame:
    """Return all rows that match ``keys``, plus some false positives, without shuffling ``df``.

    The filter is sized for ``num_keys`` keys.
    """
    word_index = F.pmod(
        F.xxhash64(*on), F.lit(min(MAX_WORDS, num_keys // KEYS_PER_WORD + 1))
    )
    one = F.lit(1).cast("long")
    bit_offsets = (F.shiftright(F.hash(*on), 6 * i) for i in range(BITS_PER_KEY))
    masks = [F.call_function("shiftleft", one, offset) for offset in bit_offsets]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), may_match, "left_semi")
