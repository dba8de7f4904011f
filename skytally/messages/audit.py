"""Topic health metrics computed from message metadata only."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
)

from skytally.functions.times import utc_date
from skytally.operators.lookup import join_lookup
from skytally.operators.ordered import assign_range_buckets
from skytally.schemas import MESSAGE_KEY


def partition_health(messages: DataFrame) -> DataFrame:
    """Summarize volume, skipped offsets and out-of-order timestamps per topic partition and UTC day.

    A topic has too few partitions for one task each to give enough parallelism. Partitions are therefore split into
    evenly sized offset range buckets, each seeded with the maximum offset and timestamp of the preceding buckets.
    """
    payload_size = coalesce(octet_length("payload"), lit(0)).alias("bytes")
    bucketed, n_buckets = assign_range_buckets(
        messages.select(*MESSAGE_KEY, "sent_at", payload_size), MESSAGE_KEY
    )
    bucket_keys = ["msg_partition", "_slice"]
    maxima = bucketed.groupBy(*bucket_keys).agg(
        F.max("msg_offset").alias("msg_offset"), F.max("sent_at").alias("sent_at")
    )
    prev_maxima = maxima.select(
        *bucket_keys,
        _max_preceding("msg_offset", "msg_partition").alias("carried_offset"),
        _max_preceding("sent_at", "msg_partition").alias("carried_time"),
    )
    running_max_cols = {
        "previous_offset": greatest(
            "carried_offset", _max_preceding("msg_offset", *bucket_keys)
        ),
        "latest_time": greatest(
            "carried_time", _max_preceding("sent_at", *bucket_keys)
        ),
    }
    enriched = (
        join_lookup(bucketed, prev_maxima, bucket_keys)
        .repartitionById(n_buckets, "_slice")
        .withColumns(running_max_cols)
    )
    offset_gap = coalesce(col("msg_offset") - col("previous_offset") - 1, lit(0))
    return enriched.groupBy("msg_partition", utc_date("sent_at").alias("sent_day")).agg(
        count("*").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(offset_gap).alias("skipped_offsets"),
        count_if(col("sent_at") < col("latest_time")).alias("out_of_order"),
    )


def offsets_at(messages: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return consumer starting offsets: the smallest offset sent at or after ``timestamp`` in each partition."""
    start_offsets = (
        messages.filter(col("sent_at") >= timestamp)
        .groupBy("msg_partition")
        .agg(F.min("msg_offset"))
    )
    return dict(start_offsets.collect())


def _max_preceding(column: str, *partition_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(column).over(window)
