"""A salted shuffle join that distributes each hot key across several tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from skytally.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 10
_SALTS_PER_TASK = 4

# Only the hottest keys need salting. Any other key has less than 0.1% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 1_000


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the equivalent of ``left.join(right, keys, how)`` for an inner, left, semi or anti join.

    Each hot key gets a salt count proportional to its frequency, and matching rows on the other side are replicated
    per salt. Inner joins salt both sides; other join types salt only the left, as they must not replicate left rows.
    """
    salt_counts = {"_left_salt": _estimate_salt_counts(left, keys)}
    if how == "inner":
        salt_counts["_right_salt"] = _estimate_salt_counts(right, keys)
        right = _with_salt(right, "_right_salt", salt_counts["_right_salt"])
        left = _replicate_per_salt(left, "_right_salt", salt_counts["_right_salt"])
    left = _with_salt(left, "_left_salt", salt_counts["_left_salt"])
    right = _replicate_per_salt(right, "_left_salt", salt_counts["_left_salt"])
    return left.join(right.hint("merge"), [*keys, *salt_counts], how).drop(*salt_counts)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys with too many rows for one task, estimated in one scan of the key columns."""
    return _estimate_salt_counts(df, keys) > 1


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate the salt count for each row's key from a sample. A bad estimate affects performance, not correctness."""
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
    )
    frequent_keys = sample_counts.filter(col("count") >= _MIN_HOT_KEY_SAMPLES).orderBy(
        desc("count")
    )
    key_counts = dict(frequent_keys.take(_MAX_HOT_KEYS + 1))
    sample_size = key_counts.pop(None, 0)  # The rollup's grand total.
    rows_per_salt = (
        sample_size / get_shuffle_partitions(df.sparkSession) / _SALTS_PER_TASK
    )
    hot_keys = {
        key: math.ceil(count / rows_per_salt)
        for key, count in key_counts.items()
        if count > rows_per_salt
    }
    if not hot_keys:
        return lit(1)
    salt_count_by_hash = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    return when(key_hash.isin(list(hot_keys)), salt_count_by_hash[key_hash]).otherwise(
        1
    )


def _with_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    row_hash = F.hash(
        *[
            column
            for column, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    )
    # The partition ID spreads duplicate rows across salts and, unlike a random salt, is stable across task retries.
    return df.withColumn(
        salt_col, pmod(pmod(row_hash, num_salts) + spark_partition_id(), num_salts)
    )


def _replicate_per_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    return df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
