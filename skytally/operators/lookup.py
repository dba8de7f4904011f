"""Join a skewed DataFrame to a lookup table that has few rows per key."""

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skytally.operators.salting import salted_join
from skytally.storage import checkpoint_df, materialize

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}
_BYTES_PER_FIELD = 8

# A micro-batch's join output is repartitioned to one task per core, within these limits.
_MIN_MATCHES_PER_TASK = 2_000
_MAX_MATCHES_PER_TASK = 2_000_000

# Maximum number of keys in a filter pushed down to the Parquet reader.
_MAX_FILTER_KEYS = 5_000


class Lookup:
    """A lookup table, computed once, that uses a broadcast join if it is small and a salted join otherwise.

    Small means within ``spark.sql.autoBroadcastJoinThreshold``. Leaving the choice to adaptive query execution would
    shuffle the large side before the table's size is known. The table is checkpointed unless ``is_stored`` marks it
    as already materialized and cheap to re-read. The pass that estimates its size can also compute the maximum of
    the count column ``greatest_of``, exposed as ``greatest``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        is_stored: bool = False,
        greatest_of: str | None = None,
    ):
        self.keys = list(keys)
        self.table = table if is_stored else checkpoint_df(table)
        self._is_stored = is_stored
        self._limit = _get_broadcast_threshold(table.sparkSession)
        self._bytes, self.greatest = _compute_table_stats(self.table, greatest_of)
        self.is_empty = self._bytes == 0
        self.is_small = self._bytes <= self._limit

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of ``df.join(table, keys, how)`` for an inner, left, semi or anti join."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A lookup can't make a {how} join.")
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)

    def join_batch(self, batch: DataFrame) -> DataFrame:
        """Inner join a streaming micro-batch to the table. The batch must be cheap to re-read.

        A small batch is broadcast to avoid shuffling the larger table. If it has only a few thousand keys, predicate
        pushdown reads just the matching Parquet pages from a copy of the table that is sorted once for all batches.
        """
        if _compute_table_stats(batch)[0] > min(self._limit, self._bytes):
            return self.join(batch)
        table = (
            self.table if self._is_stored or self.is_small else self._narrowed_to(batch)
        )
        matches = broadcast(batch).join(table, self.keys)
        # Without repartitioning, a hot key's matches would overload one task while the others write small files.
        row_count = matches.count()
        cores = batch.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(row_count // _MIN_MATCHES_PER_TASK, cores),
            math.ceil(row_count / _MAX_MATCHES_PER_TASK),
            1,
        )
        return matches.repartition(num_tasks)

    def _narrowed_to(self, batch: DataFrame) -> DataFrame:
        batch_keys = (
            batch.select(self.keys[0]).dropna().distinct().take(_MAX_FILTER_KEYS + 1)
        )
        if len(batch_keys) > _MAX_FILTER_KEYS:
            return self.table
        return self._sorted_table.filter(
            col(self.keys[0]).isin([key for (key,) in batch_keys])
        )

    @cached_property
    def _sorted_table(self) -> DataFrame:
        return materialize(self.table.orderBy(*self.keys))


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table; see ``Lookup``."""
    return Lookup(table, keys).join(df, how)


def _compute_table_stats(table: DataFrame, greatest_of: str | None = None) -> list[int]:
    """Return the estimated size in bytes and the maximum of column ``greatest_of``. Both are 0 for an empty table."""
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in table.schema
    )
    return [
        stat or 0
        for stat in table.agg(F.sum(row_bytes), F.max(greatest_of or lit(0))).first()
    ]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + _BYTES_PER_FIELD
        )
    if isinstance(data_type, ArrayType | MapType):
        return _estimate_bytes(to_json(value), StringType()) * _BYTES_PER_FIELD
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value).cast("long"), lit(0)) + _BYTES_PER_FIELD
    return lit(_BYTES_PER_FIELD)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(amount) * _BYTES_PER_UNIT[unit]
