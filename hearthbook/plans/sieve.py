"""Bloom filter pre-filtering, which avoids shuffling rows that cannot match a join."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from hearthbook.plans.sizes import get_broadcast_limits, is_broadcastable

_WORD_BYTES = 8
_HASHES_PER_KEY = 3


class BloomFilterSplit(NamedTuple):
    """A DataFrame split into rows that may match a key and rows that definitely do not."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, also: Column | None = None
) -> BloomFilterSplit:
    """Split ``df`` using a Bloom filter of ``keys_df``, for key sets too large to broadcast.

    Every row that matches a key on the key columns is a candidate. False positives are possible,
    because the filter is capped at the broadcast limits regardless of the number of keys. ``df`` is
    scanned once per output. If the keys can be broadcast, or broadcasting is disabled, all rows are
    candidates. Rows that satisfy ``also`` are candidates regardless of their key.
    """
    max_bytes, max_rows = get_broadcast_limits(df.sparkSession)
    num_words = min(max_rows, max_bytes // _WORD_BYTES)
    if num_words < 1 or is_broadcastable(keys_df):
        return BloomFilterSplit(df, df.limit(0))

    # Equal keys must have the same hash on both sides, even if their types differ.
    key_exprs = [
        col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns
    ]
    word_index = pmod(xxhash64(*key_exprs), num_words)
    bit_positions = [
        pmod(F.hash(*key_exprs, lit(n)), 8 * _WORD_BYTES)
        for n in range(_HASHES_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)

    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    if also is not None:
        is_candidate |= also.eqNullSafe(True)
    return BloomFilterSplit(
        joined_df.filter(is_candidate).select(df.columns),
        joined_df.filter(~is_candidate).select(df.columns),
    )
