"""Table-backed state for ``foreachBatch`` writers, stored alongside the stream's checkpoint."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import StructType

from skytally import storage
from skytally.sinks.store import create_empty_df


@dataclass(frozen=True)
class BatchStateStore:
    """Stores a micro-batch's state for the next batch, or for a replay of the same batch.

    Writes alternate between two directories. Spark only replays the latest batch, so the previous batch's state
    is always intact and old state does not accumulate.
    """

    spark: SparkSession
    path: str

    def leave(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the state for ``batch_id`` and read it back."""
        state_df = df.withColumn("noted_by", lit(batch_id).cast("long"))
        writer = state_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(batch_id), mode="overwrite")
        return self.left_by(batch_id, df.schema)

    def left_by(self, batch_id: int, schema: StructType) -> DataFrame:
        if not storage.is_committed(self.spark, self._folder(batch_id)):
            return create_empty_df(self.spark, schema)
        state_df = self.spark.read.schema(
            StructType([*schema]).add("noted_by", "long")
        ).parquet(self._folder(batch_id))
        return state_df.filter(col("noted_by") == batch_id).drop("noted_by")

    def decided(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the changes saved for this batch, saving ``changes`` first if there are none.

        A replay must reuse the original changes because some may already have been applied.
        """
        saved_changes = self.left_by(batch_id, changes.schema)
        return (
            self.leave(changes, batch_id) if saved_changes.isEmpty() else saved_changes
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"


@dataclass(frozen=True)
class DailyHistory:
    """Full row history, partitioned by the date column ``day`` expressed as days since the Unix epoch."""

    spark: SparkSession
    path: str
    day: str

    def extend(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch, overwriting any earlier attempt with the same ``batch_id``."""
        output_df = df.withColumns(
            {"day_no": unix_date(self.day), "batch_id": lit(batch_id)}
        )
        writer = output_df.hint("rebalance", "day_no").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=["day_no", "batch_id"])

    def read(self, schema: StructType, days: Iterable[int]) -> DataFrame:
        """Read the rows for ``days`` with their ``batch_id``, without listing files in other partitions."""
        schema = StructType([*schema]).add("day_no", "integer").add("batch_id", "long")
        stored_days = set(
            storage.list_partition_values(self.spark, self.path, "day_no")
        )
        partition_paths = [
            f"{self.path}/day_no={day}"
            for day in sorted(set(days))
            if str(day) in stored_days
        ]
        if not partition_paths:
            return create_empty_df(self.spark, schema).drop("day_no")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
            .drop("day_no")
        )
