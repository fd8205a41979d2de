"""Pre-filter join inputs with a Bloom filter to avoid shuffling rows that cannot match."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

# Each key sets one bit per word in its block. At this load the false positive rate is about 1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48
# Cap the filter at about 32 MB. Additional keys raise the false positive rate until the filter saturates.
_MAX_BLOCKS = 350_000
_MAX_KEYS = 4 * _KEYS_PER_BLOCK * _MAX_BLOCKS


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    The key columns must have the same types on both sides. ``num_keys`` is the approximate number of keys
    in ``keys_df``. They are broadcast as a size-bounded blocked Bloom filter, so the first result may
    contain false positives and still needs an exact join.
    """
    if num_keys > _MAX_KEYS:
        return df, df.limit(0)
    num_blocks = min(num_keys // _KEYS_PER_BLOCK, _MAX_BLOCKS) | 1
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, int((_hash >> {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    key_hash = xxhash64(*key_cols).alias("_hash")
    block_id = pmod("_hash", lit(num_blocks))

    # Avoid map-side aggregation: every task would shuffle a full filter, and both the task count and the
    # filter size grow with the number of keys.
    hashes_df = (
        keys_df.select(key_hash).repartition(block_id).withColumn("_block", block_id)
    )
    bloom_df = hashes_df.groupBy("_block").agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    )
    might_contain = reduce(
        operator.and_,
        (
            expr(f"(coalesce({word}, 0) & {mask}) != 0")
            for word, mask in bit_masks.items()
        ),
    )
    probed_df = (
        df.select("*", key_hash)
        .withColumn("_block", block_id)
        .join(broadcast(bloom_df), "_block", "left")
    )
    return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
        ~might_contain
    ).select(*df.columns)
