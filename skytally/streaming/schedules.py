"""Track each leg's current schedule from revisions that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from skytally.functions.times import minutes_between
from skytally.messages.codec import decode
from skytally.schemas import MESSAGE_KEY, NULL_MARKER
from skytally.sinks.store import PartitionLayout
from skytally.streaming.departures import DEPARTURE
from skytally.streaming.runner import StreamJob, StreamRunner

_EQUIPMENT = "first_segment_equipment_description"
_SEND_ORDER_COLUMNS = ["sent_at", *MESSAGE_KEY]


def schedule_changes(messages: DataFrame) -> DataFrame:
    """Return each leg's original and latest scheduled departure, and the difference in minutes.

    The first and last messages are selected with min and max aggregates, so the result is independent of arrival
    order and the state holds one row per leg regardless of the number of revisions.
    """
    legs = (
        decode(messages, ["leg_id", DEPARTURE, _EQUIPMENT], keep=_SEND_ORDER_COLUMNS)
        .filter((col("leg_id") != NULL_MARKER) & col(DEPARTURE).isNotNull())
        .groupBy("leg_id")
        .agg(
            count("*").alias("messages"),
            F.min(struct(*_SEND_ORDER_COLUMNS, DEPARTURE)).alias("first"),
            F.max(struct(*_SEND_ORDER_COLUMNS, DEPARTURE, _EQUIPMENT)).alias("last"),
        )
    )
    first, last = col("first"), col("last")
    return legs.select(
        "leg_id",
        "messages",
        first[DEPARTURE].alias("original_departure"),
        last[DEPARTURE].alias("current_departure"),
        last[_EQUIPMENT].alias("current_equipment"),
        last["sent_at"].alias("last_sent_at"),
        minutes_between(first[DEPARTURE], last[DEPARTURE]).alias("shift_minutes"),
    )


def start_schedule_changes(messages: DataFrame, runner: StreamRunner) -> StreamJob:
    """Upsert the legs updated by each micro-batch into ``schedule_changes``."""
    return runner.upsert(
        "schedule_changes",
        schedule_changes(messages),
        ["leg_id"],
        PartitionLayout(is_large=True),
    )
