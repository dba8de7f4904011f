"""Semi and anti joins that select or drop a few large rows by key without shuffling the whole table.

A broadcast Bloom filter prefilters the rows map-side, so only possible matches reach the exact join.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3

# Maximum filter size in 64-bit words. Beyond it, extra keys only send more false positives to the exact join.
_MOST_WORDS = 2**22


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` with the materialized ``keys`` table on all of its columns. Join key types must match."""
    return _apply_bloom_filter(rows, keys, "semi").join(keys, keys.columns, "semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``bloom_semi_join``."""
    return _apply_bloom_filter(rows, keys, "anti").unionByName(
        _apply_bloom_filter(rows, keys, "semi").join(keys, keys.columns, "anti")
    )


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    word_index = pmod(
        xxhash64(*keys.columns),
        lit(min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)),
    )
    bit_positions = [F.hash(*keys.columns, lit(salt)) for salt in range(_BITS_PER_KEY)]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    return rows.join(
        broadcast(bloom),
        (word_index == bloom["word"]) & (mask.bitwiseAND(bloom["bits"]) == mask),
        how,
    )
