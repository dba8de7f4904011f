"""Ingestion streams that publish, decode, validate or deduplicate messages for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skytally.messages.codec import decode, encode
from skytally.messages.screening import ERROR_COLUMNS, validate_messages
from skytally.schemas import MESSAGE_KEY, SEGMENTS_SCHEMA
from skytally.sources.topic import Topic
from skytally.streaming.runner import (
    StateSize,
    StreamJob,
    StreamRunner,
    reusing_batch,
    start_stream,
)

_DEDUPLICATION_KEY = (
    "id",
    "leg_id",
    "first_segment_airline_name",
    "first_segment_departure_time_raw",
)


def start_publishing(
    segments_df: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish segments as they arrive. With a few files per batch, the trigger ``interval`` limits the replay rate.

    A batch retried after a failure is published again; ``start_deduplication`` removes the resulting duplicates.
    """
    return start_stream(
        encode(segments_df),
        "append",
        lambda payloads_df, _: topic.publish(payloads_df),
        checkpoint_dir,
        interval,
    )


def start_decoding(messages: DataFrame, runner: StreamRunner) -> StreamJob:
    """Append every message, including malformed ones, to ``decoded_messages`` as 21 typed fields."""
    return runner.append("decoded_messages", decode(messages, keep=MESSAGE_KEY))


def start_quarantine(messages: DataFrame, runner: StreamRunner) -> StreamJob:
    """Append decoded valid messages to ``accepted_messages`` and invalid ones to ``quarantined_messages``.

    The job's result is the quarantine table, which stores the original payload with the rejection reason.
    """
    accepted_log = runner.store.log("accepted_messages")
    quarantine_log = runner.store.log("quarantined_messages")
    quarantine_columns = [*MESSAGE_KEY, "sent_at", "payload", *ERROR_COLUMNS]
    is_valid = col("reason").isNull()

    @reusing_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_log.append(
            batch_df.filter(is_valid).select(*MESSAGE_KEY, *SEGMENTS_SCHEMA.names),
            batch_id,
        )
        quarantine_log.append(
            batch_df.filter(~is_valid).select(*quarantine_columns), batch_id
        )

    validated_df = validate_messages(messages).withColumn(
        "payload", when(~is_valid, col("payload"))
    )
    query = runner.start("quarantined_messages", validated_df, "append", process_batch)
    return StreamJob(
        query, quarantine_log, validated_df.select(*quarantine_columns).schema
    )


def start_deduplication(
    messages: DataFrame,
    runner: StreamRunner,
    columns: Sequence[str] = _DEDUPLICATION_KEY,
) -> StreamJob:
    """Append each distinct payload to ``distinct_messages`` once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a record to one task. This aggregation combines duplicates before
    the shuffle, and treats a record as new when all its occurrences are in the current batch. State holds a digest
    instead of the full payload, and never expires because duplicates can arrive arbitrarily late.
    """
    hashed_df = messages.filter(octet_length("payload") > 0).withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    # In a stream, current_timestamp() is the batch timestamp, which is checkpointed and unchanged on replay.
    decoded_df = decode(hashed_df, columns, keep=["digest"]).withColumn(
        "batch_time", current_timestamp()
    )
    new_records_df = (
        decoded_df.groupBy("digest", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*columns)
    )
    return runner.append_changes("distinct_messages", new_records_df, StateSize.LARGE)
