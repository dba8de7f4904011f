"""Collapse duplicate rows into one row with a count, and defer expanding them until the end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from skytally.operators.lookup import Lookup
from skytally.session import get_shuffle_partitions

# Maximum number of copies generated from a single row in one explode.
_COPIES_PER_CHUNK = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``. Duplicates are partially aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(counts: DataFrame, max_copies: int) -> DataFrame:
    """Invert ``count_duplicates`` for counts up to ``max_copies``, distributing large counts across tasks."""
    for chunk_size in (_COPIES_PER_CHUNK**2, _COPIES_PER_CHUNK):
        if max_copies > chunk_size:
            counts = _repartition_in_chunks(counts, chunk_size)
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return counts.withColumn("_copy", exploded_copies).drop("copies", "_copy")


class DuplicateAwareLookup:
    """A lookup table for inner joins that may have any number of duplicate rows per key.

    ``counts`` is the output of ``count_duplicates``. The join runs on the deduplicated rows, and the result is then
    expanded to one row per original match. Large expansions are distributed across the cluster.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str], is_stored: bool = False):
        self._partners = Lookup(counts, keys, is_stored, greatest_of="copies")
        self.is_small = self._partners.is_small

    def join(self, df: DataFrame) -> DataFrame:
        return expand_duplicates(self._partners.join(df), self._partners.greatest)

    def join_batch(self, batch: DataFrame) -> DataFrame:
        return expand_duplicates(
            self._partners.join_batch(batch), self._partners.greatest
        )


def _repartition_in_chunks(counts: DataFrame, chunk_size: int) -> DataFrame:
    offsets = explode(sequence(lit(0), col("copies") - 1, lit(chunk_size).cast("long")))
    chunks = counts.withColumn("_start", offsets)
    shuffled = chunks.repartition(
        get_shuffle_partitions(counts.sparkSession), *chunks.columns
    )
    return shuffled.withColumn(
        "copies", least(col("copies") - col("_start"), lit(chunk_size))
    ).drop("_start")
