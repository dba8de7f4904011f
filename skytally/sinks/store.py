"""Interfaces for the three result table types: overwrite, append and upsert. All writes are idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class PartitionLayout:
    """How a file-based store partitions a keyed table, so that upserts avoid a full rewrite.

    The default is a single partition, which suits tables with one row per airline or route. Set ``is_large`` to
    hash-partition by key. If changes cluster in time, set ``week_of`` to a timestamp key to partition by week.
    """

    is_large: bool = False
    week_of: str | None = None


class Readable(Protocol):
    def read(self, schema: StructType) -> DataFrame:
        """Read the table with the given schema. Return an empty DataFrame if it has never been written."""


class Table(Readable, Protocol):
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``. If computing ``df`` fails, the table is unchanged."""


class Log(Readable, Protocol):
    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch with an added ``batch_id`` column, replacing any earlier attempt at the same batch."""


class KeyedTable(Table, Protocol):
    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Delete stored rows whose key is in ``df`` or ``removed``, then insert ``df``. Key matching is null-safe."""


class Store(Protocol):
    """A storage backend for named result tables."""

    def table(self, name: str) -> Table: ...

    def log(self, name: str) -> Log: ...

    def keyed(
        self,
        name: str,
        keys: Sequence[str],
        layout: PartitionLayout = PartitionLayout(),
    ) -> KeyedTable: ...


def replace_and_read(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with ``df`` and read it back."""
    table.replace(df)
    return table.read(df.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
