"""Bloom filter pre-filtering of a large table by join key, without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the broadcast size regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Each key sets three bits in one 64-bit word of a blocked Bloom filter (Putze et al., 2007). The
    first result contains every match, plus false positives whose rate grows as the filter fills.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    word_index = pmod(shiftright("_hash", 18), lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(_hash >> {offset} & 63))" for offset in (0, 6, 12)
        )
    )
    bloom_filter = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_taken"))
    )
    joined = df.select("*", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = coalesce("_taken", lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)
