"""A Bloom filter stored as a table, so it does not have to fit on one machine.

A key hashes to one 64-bit block and sets a few bits in it (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building is an aggregation by block and probing is a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pushtide.functions.numbers import bit_mask

# Setting 7 bits per key with 3 keys per block gives a false positive rate of about 0.2%.
BITS_PER_KEY = 7
KEYS_PER_BLOCK = 3


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_mask(key: str) -> Column:
    digest = xxhash64(lit("bits"), key)
    bits = (bit_mask(shiftright(digest, 6 * i)) for i in range(BITS_PER_KEY))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the `key` column.

    Each row holds a non-empty `block`, its `bits` and the total number of `blocks`.
    """
    num_blocks = df.agg(approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    return (
        df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def filter_definitely_absent(df: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """Given one row per key, return the rows whose key is definitely not in the Bloom filter.

    A few absent keys are also dropped as false positives.
    """
    metadata = bloom.select("blocks").first()
    if metadata is None:
        return df
    probed_df = df.withColumn("block", _block_index(key, metadata.blocks)).join(
        bloom, "block", "left"
    )
    might_contain = col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    return probed_df.filter(~might_contain).select(*df.columns)
