"""Start checkpointed streaming queries, using the appropriate table type for each output mode."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.session import (
    get_shuffle_partitions,
    temporary_settings,
    filter_unset_settings,
)
from skytally.sinks.folder import create_temp_store
from skytally.sinks.store import PartitionLayout, Readable, Store
from skytally.storage import create_temp_dir

BatchWriter = Callable[[DataFrame, int], None]

_MAX_SMALL_STATE_PARTITIONS = 32

# Keeps streaming state on disk instead of on the executors' heaps.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_log = logging.getLogger(__name__)


class StateSize(Enum):
    """Expected state store size: stateless, small (a row per airline, route or day) or large (a row per leg)."""

    NONE = auto()
    SMALL = auto()
    LARGE = auto()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its result table."""

    query: StreamingQuery
    table: Readable
    schema: StructType

    def result(self) -> DataFrame:
        """Return the current contents of the result table."""
        return self.table.read(self.schema)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result table, or raise its error if it failed."""
        self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming jobs, writing each to a same-named table in ``store`` with checkpoints in ``progress_folder``.

    A restarted job resumes from its checkpoint, so keep or delete checkpoints and tables together. Spark may
    replay a micro-batch after a failure; all writes here are idempotent.

    Without a trigger ``interval`` (such as ``"30 seconds"``), a job stops after processing all available input.
    """

    store: Store
    progress_folder: str
    interval: str | None = None

    def append(self, name: str, df: DataFrame) -> StreamJob:
        """Append the rows of each micro-batch."""
        table = self.store.log(name)
        return StreamJob(self.start(name, df, "append", table.append), table, df.schema)

    def append_changes(
        self, name: str, aggregates: DataFrame, state_size: StateSize = StateSize.SMALL
    ) -> StreamJob:
        """Append the aggregate rows updated by each micro-batch."""
        table = self.store.log(name)
        return StreamJob(
            self.start(name, aggregates, "update", table.append, state_size),
            table,
            aggregates.schema,
        )

    def upsert(
        self,
        name: str,
        aggregates: DataFrame,
        keys: Sequence[str],
        layout: PartitionLayout = PartitionLayout(),
    ) -> StreamJob:
        """Upsert the aggregate rows updated by each micro-batch, matching on ``keys``."""
        table = self.store.keyed(name, keys, layout)
        state_size = StateSize.LARGE if layout.is_large else StateSize.SMALL
        query = self.start(
            name,
            aggregates,
            "update",
            lambda updates, _: table.upsert(updates),
            state_size,
        )
        return StreamJob(query, table, aggregates.schema)

    def replace(self, name: str, aggregates: DataFrame) -> StreamJob:
        """Overwrite the table with the complete result after each micro-batch."""
        table = self.store.table(name)
        query = self.start(
            name,
            aggregates,
            "complete",
            lambda snapshot, _: table.replace(snapshot),
            StateSize.SMALL,
        )
        return StreamJob(query, table, aggregates.schema)

    def start(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        write: BatchWriter,
        state_size: StateSize = StateSize.NONE,
    ) -> StreamingQuery:
        """Start a query that calls ``write`` for each micro-batch; see ``start_stream``."""
        return start_stream(
            df, output_mode, write, self.progress_of(name), self.interval, state_size
        )

    def progress_of(self, name: str) -> str:
        return f"{self.progress_folder}/{name}"


def start_stream(
    df: DataFrame,
    output_mode: str,
    write: BatchWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    state_size: StateSize = StateSize.NONE,
) -> StreamingQuery:
    """Start a query that calls ``write`` for each micro-batch, resuming from ``checkpoint_dir``."""

    def write_and_log(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        write(batch, batch_id)
        _log.info(
            "Batch %d of %s took %.1f s.",
            batch_id,
            checkpoint_dir,
            time.monotonic() - start_time,
        )

    spark = df.sparkSession
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with temporary_settings(spark, _get_state_settings(state_size, spark)):
        return writer.foreachBatch(write_and_log).start()


def _get_state_settings(state_size: StateSize, spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for the given state size.

    Small state gets few partitions, because state partitions are never coalesced and each writes files every batch.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if state_size is StateSize.SMALL:
        return {
            partitions_key: str(
                min(get_shuffle_partitions(spark), cores, _MAX_SMALL_STATE_PARTITIONS)
            )
        }
    if state_size is StateSize.LARGE:
        return filter_unset_settings(
            spark, {partitions_key: str(cores)} | _ROCKSDB_STATE_SETTINGS
        )
    # Micro-batches are cached too briefly to justify the cost of compression.
    return filter_unset_settings(
        spark, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    )


def run_concurrently(
    job_factories: Mapping[str, Callable[[], StreamJob]],
) -> dict[str, DataFrame]:
    """Start the jobs in order, wait for all of them to terminate, and return their result tables.

    If one fails, the others are stopped and its error is raised.
    """
    jobs = {}
    with ExitStack() as stack:
        for name, start_job in job_factories.items():
            jobs[name] = start_job()
            stack.callback(jobs[name].query.stop)
        running = list(jobs.values())
        while running:
            running = [job for job in running if not job.query.awaitTermination(2)]
    return {name: job.result() for name, job in jobs.items()}


def reusing_batch(write: BatchWriter) -> BatchWriter:
    """Decorate a writer to persist its micro-batch, so it is read and decoded only once across multiple actions."""

    def write_persisted(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return write_persisted


def create_temp_runner(spark: SparkSession) -> StreamRunner:
    """Create a runner with an empty store and no checkpoints, whose jobs stop after processing all available input."""
    return StreamRunner(create_temp_store(spark), create_temp_dir(spark))
