"""The message topic, backed by Kafka or a Parquet directory. Both return the columns of ``MESSAGES_SCHEMA``."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
    try_element_at,
)

from skytally import storage
from skytally.schemas import MESSAGES_SCHEMA
from skytally.sources.files import stream_files

# Starting offset per partition. Unlisted partitions are not read.
Offsets = Mapping[int, int]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class Topic(Protocol):
    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, starting_offsets: Offsets | None = None) -> DataFrame:
        """Stream messages from ``starting_offsets``, or from the earliest offsets by default."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's binary ``payload`` as a message without a key, blocking until all are stored."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replaying an archive or running without a broker.

    ``files_per_batch`` limits the replay rate.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGES_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, starting_offsets: Offsets | None = None) -> DataFrame:
        messages = stream_files(
            self.spark, self.path, "parquet", MESSAGES_SCHEMA, self.files_per_batch
        )
        if starting_offsets is None:
            return messages
        partitions = lit(list(starting_offsets)).cast("array<int>")
        offsets = lit(list(starting_offsets.values())).cast("array<bigint>")
        starting_offset = try_element_at(
            map_from_arrays(partitions, offsets), "msg_partition"
        )
        return messages.filter(col("msg_offset") >= starting_offset)

    def publish(self, payloads_df: DataFrame) -> None:
        """Write one topic partition per task, without a shuffle. New offsets start above the topic's maximum."""
        metadata_columns = {
            "msg_offset": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            + self._next_offset(),
            "msg_partition": spark_partition_id(),
            "sent_at": current_timestamp(),
        }
        self.append(payloads_df.withColumns(metadata_columns))

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp, such as those from another topic."""
        messages.select(*MESSAGES_SCHEMA.names).write.parquet(self.path, mode="append")

    def _next_offset(self) -> int:
        if not storage.exists(self.spark, self.path):
            return 0
        return self.read().agg(F.max("msg_offset") + 1).first()[0] or 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, e.g. credentials, ``maxOffsetsPerTrigger`` or ``startingOffsets=latest``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        options = self._reader_options(None) | {"startingOffsets": "earliest"}
        return _to_messages(self.spark.read.format("kafka").options(**options).load())

    def stream(self, starting_offsets: Offsets | None = None) -> DataFrame:
        options = self._reader_options(starting_offsets)
        return _to_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish with at-least-once delivery: a retried task resends its messages."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        payloads_df.select(col("payload").alias("value")).write.save(
            format="kafka", topic=self.name, **options
        )

    def _reader_options(self, starting_offsets: Offsets | None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            # A topic may have as few as three partitions, so split their offset ranges to use all cores.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        if starting_offsets is None:
            return {**options, "subscribe": self.name}
        return {
            **options,
            "assign": json.dumps({self.name: sorted(starting_offsets)}),
            "startingOffsets": json.dumps({self.name: dict(starting_offsets)}),
        }


def _to_messages(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select("offset", "partition", "timestamp", "value").toDF(
        *MESSAGES_SCHEMA.names
    )
