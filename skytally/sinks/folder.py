"""Result tables stored as plain Parquet directories, readable by any Parquet reader."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from skytally import storage
from skytally.functions.times import utc_date
from skytally.session import get_shuffle_partitions
from skytally.sinks.store import PartitionLayout, create_empty_df

_PARTITION_COLUMN = "part"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class ParquetTable:
    spark: SparkSession
    path: str

    def replace(self, df: DataFrame) -> None:
        _write(storage.materialize_before_overwrite(df, self.path), self.path)

    def read(self, schema: StructType) -> DataFrame:
        storage.check_committed(self.spark, self.path)
        return _read(self.spark, self.path, schema)


@dataclass(frozen=True)
class ParquetLog:
    """A log with one ``batch_id=N`` directory per batch, so any Parquet reader sees a single partitioned table."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        _write(df, f"{self.path}/batch_id={batch_id}")

    def read(self, schema: StructType) -> DataFrame:
        return _read(self.spark, self.path, schema)

    def latest_batch_id(self) -> int | None:
        """Return the highest committed batch ID, or None if no batch has committed."""
        batch_ids = sorted(
            map(int, storage.list_partition_values(self.spark, self.path, "batch_id")),
            reverse=True,
        )
        return next(
            (
                n
                for n in batch_ids
                if storage.is_committed(self.spark, f"{self.path}/batch_id={n}")
            ),
            None,
        )


@dataclass(frozen=True)
class KeyedParquetTable:
    """A Parquet table partitioned by ``part``. Upserts rewrite only the partitions that contain a changed key.

    Spark stages the new partitions and swaps them in on job commit, so a failed upsert leaves the table unchanged.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    layout: PartitionLayout = PartitionLayout()

    def replace(self, df: DataFrame) -> None:
        partitioned_df = storage.materialize_before_overwrite(df, self.path).withColumn(
            _PARTITION_COLUMN, self._part(stored_parts=[])
        )
        self._write_parts(partitioned_df, "static")

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        stored_partitions = storage.list_partition_values(
            self.spark, self.path, _PARTITION_COLUMN
        )
        partition_col = self._part(stored_partitions).alias(_PARTITION_COLUMN)
        if not stored_partitions:
            self._write_parts(df.select("*", partition_col), "dynamic")
            return

        updates_df = storage.checkpoint_df(df.select("*", partition_col))
        changed_keys_df = updates_df.select(*self.keys, _PARTITION_COLUMN)
        if removed is not None:
            changed_keys_df = changed_keys_df.union(
                storage.checkpoint_df(removed.select(*self.keys, partition_col))
            )
        affected_partitions = {
            name
            for (name,) in changed_keys_df.select(_PARTITION_COLUMN)
            .distinct()
            .collect()
        }
        stored_df = self._read_parts(
            affected_partitions.intersection(stored_partitions), updates_df.schema
        )
        merged_df = stored_df.join(
            changed_keys_df,
            [stored_df[key].eqNullSafe(changed_keys_df[key]) for key in self.keys],
            "anti",
        ).union(updates_df)
        non_empty_partitions = (
            affected_partitions
            if removed is None
            else {
                name
                for (name,) in merged_df.select(_PARTITION_COLUMN).distinct().collect()
            }
        )
        if non_empty_partitions:
            self._write_parts(merged_df, "dynamic")
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        for empty_partition in (
            affected_partitions.intersection(stored_partitions) - non_empty_partitions
        ):
            _write(
                create_empty_df(self.spark, df.schema),
                f"{self.path}/{_PARTITION_COLUMN}={empty_partition}",
            )

    def read(self, schema: StructType) -> DataFrame:
        return _read(self.spark, self.path, schema)

    def _part(self, stored_parts: Sequence[str]) -> Column:
        """Return each row's week, or a hash bucket such as ``3of16`` that records the bucket count for later writes."""
        if self.layout.week_of:
            return coalesce(
                trunc(utc_date(self.layout.week_of), "week").cast("string"),
                lit("undated"),
            )
        if stored_parts:
            num_buckets = int(stored_parts[0].rpartition("of")[2])
        else:
            num_buckets = (
                get_shuffle_partitions(self.spark) if self.layout.is_large else 1
            )
        return concat(
            pmod(xxhash64(*self.keys), lit(num_buckets)), lit(f"of{num_buckets}")
        )

    def _read_parts(self, partitions: set[str], schema: StructType) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[
                f"{self.path}/{_PARTITION_COLUMN}={partition}"
                for partition in partitions
            ]
        )

    def _write_parts(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.hint("rebalance", _PARTITION_COLUMN).write.options(
            **_SUCCESS_MARKER_OPTIONS, partitionOverwriteMode=overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=_PARTITION_COLUMN)


@dataclass(frozen=True)
class FolderStore:
    """A store that keeps each result table in a subdirectory of ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}")

    def log(self, name: str) -> ParquetLog:
        return ParquetLog(self.spark, f"{self.root}/{name}")

    def keyed(
        self,
        name: str,
        keys: Sequence[str],
        layout: PartitionLayout = PartitionLayout(),
    ) -> KeyedParquetTable:
        return KeyedParquetTable(self.spark, f"{self.root}/{name}", keys, layout)


def create_temp_store(spark: SparkSession) -> FolderStore:
    """Create an empty store that is deleted when the application exits."""
    return FolderStore(spark, storage.create_temp_dir(spark))


def _write(df: DataFrame, path: str) -> None:
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
