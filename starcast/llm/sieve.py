"""Bloom filter joins: join documents to a table that matches few of them, without shuffling all the others.

A lookup table that is too large to broadcast is summarized in a Bloom filter of bounded size. Rows that the
filter rules out have no match and skip the shuffle. The remaining candidates are joined as usual, so
false positives cost time but do not affect the result.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import fits_broadcast
from starcast.sources.tables import Table, store

# The Bloom filter is broadcast as a table of at most this many 64-bit words.
MAX_WORDS = 2**21

_NUM_HASH_BITS = 4
# These load factors give false positive rates of about 1% and 50%, respectively.
_KEYS_PER_WORD = 5
_MAX_KEYS_PER_WORD = 32


def bloom_join(df: DataFrame, lookup_table: Table, how: str) -> DataFrame:
    """Join a wide DataFrame to a table that matches few of its rows. ``df`` may be read twice.

    Args:
        lookup_table: A table that is unique on its key.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
    """
    join_key = list(lookup_table.key)
    if fits_broadcast(lookup_table):
        return df.join(F.broadcast(lookup_table.df), join_key, how)
    if _exceeds_bloom_capacity(lookup_table):
        return df.join(lookup_table.df, join_key, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup_table)
    joined = candidates.join(lookup_table.df, join_key, how)
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def bloom_filter_join(df: DataFrame, lookup_table: Table, how: str) -> DataFrame:
    """Run a ``semi`` or ``anti`` join like :func:`bloom_join`, but avoid shuffling the matching rows as well.

    An extra scan of the keys finds the Bloom filter's false positives. Candidates are joined against those only.
    """
    if fits_broadcast(lookup_table) or _exceeds_bloom_capacity(lookup_table):
        return bloom_join(df, lookup_table, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup_table)
    false_positives = store(
        candidates.select(*lookup_table.key)
        .distinct()
        .join(lookup_table.df, list(lookup_table.key), "anti")
    )
    if how == "semi":
        return bloom_join(
            candidates, false_positives.keyed_by(lookup_table.key), "anti"
        )
    return bloom_join(
        candidates, false_positives.keyed_by(lookup_table.key), "semi"
    ).unionByName(unmatched)


def bloom_prefilter(df: DataFrame, lookup_table: Table) -> DataFrame:
    """Drop rows that the Bloom filter rules out, unless the table can be broadcast or exceeds the filter's capacity."""
    return (
        df
        if fits_broadcast(lookup_table) or _exceeds_bloom_capacity(lookup_table)
        else split_by_bloom_filter(df, lookup_table)[0]
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_table`` and rows whose key is definitely not."""
    n_words = min(math.ceil(lookup_table.n_rows / _KEYS_PER_WORD) or 1, MAX_WORDS)
    word_idx, mask = _word_index_and_mask(lookup_table.key, n_words)
    bloom_filter = lookup_table.df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    is_candidate = reduce(
        and_,
        map(F.isnotnull, lookup_table.key),
        F.col("_bits").bitwiseAND(mask).eqNullSafe(mask),
    )
    return probed.where(is_candidate).drop(*bloom_filter.columns), probed.where(
        ~is_candidate
    ).drop(*bloom_filter.columns)


def _exceeds_bloom_capacity(lookup_table: Table) -> bool:
    return lookup_table.n_rows > MAX_WORDS * _MAX_KEYS_PER_WORD


def _word_index_and_mask(key: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return the index of a key's Bloom filter word and the bit mask that it sets in that word."""
    key_hash = F.xxhash64(*key)
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASH_BITS)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return F.shiftrightunsigned(key_hash, 6 * _NUM_HASH_BITS) % n_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
