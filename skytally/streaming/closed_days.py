"""Final daily flight counts per airline, emitted once so that state stays bounded on an unbounded stream.

Spark's built-in watermark would silently drop late messages, so this job tracks its own watermark and open days.
Every message with a departure time ends up in exactly one place: counted in a closed day, pending in an open day,
or written to ``late_messages`` with a reason.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, unix_micros, when
from pyspark.sql.types import StructType

from skytally.functions.times import utc_date, utc_midnight
from skytally.messages.codec import decode
from skytally.schemas import MESSAGES_SCHEMA
from skytally.streaming.departures import AIRLINE, DEPARTURE
from skytally.streaming.runner import StreamJob, StreamRunner, reusing_batch
from skytally.streaming.state import BatchStateStore

_DAILY_COUNTS_SCHEMA = (
    StructType()
    .add(AIRLINE, "string")
    .add("departure_day", "date")
    .add("flights_count", "long")
)

# Counts for the open days, plus one row with a null day whose ``clock`` holds the watermark in epoch microseconds.
_STATE_SCHEMA = StructType([*_DAILY_COUNTS_SCHEMA]).add("clock", "long")


def start_closed_days(
    messages: DataFrame,
    runner: StreamRunner,
    grace_days: int = 1,
    disorder: timedelta = timedelta(0),
) -> StreamJob:
    """Append each airline's daily count to ``closed_days`` once, ``grace_days`` after the day, and evict its state.

    The watermark is the latest ``sent_at`` seen minus ``disorder``, the tolerance for out-of-order arrival.
    Messages that can't be counted go to ``late_messages``. Their ``reason`` is ``late`` if they were sent after their
    day closed, and ``overtaken`` if they were sent on time but arrived after the day was emitted.
    """
    closed_days_log = runner.store.log("closed_days")
    late_messages_log = runner.store.log("late_messages")
    state_store = _get_state_store(messages.sparkSession, runner)
    decoded_df = decode(
        messages, [AIRLINE, DEPARTURE], MESSAGES_SCHEMA.names
    ).withColumn("departure_day", utc_date(DEPARTURE))
    closes_at = unix_micros(utc_midnight(date_add("departure_day", 1 + grace_days)))

    def add_late_reason(batch_df: DataFrame, watermark: int | None) -> DataFrame:
        reason = when(unix_micros("sent_at") >= closes_at, "late").when(
            closes_at <= _micros_literal(watermark), "overtaken"
        )
        return batch_df.withColumn("reason", reason)

    @reusing_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = state_store.left_by(batch_id - 1, _STATE_SCHEMA)
        sent_times_df = batch_df.select(
            (unix_micros("sent_at") - disorder // timedelta(microseconds=1)).alias(
                "sent"
            )
        )
        timestamps_df = sent_times_df.unionByName(
            previous_state_df.select("clock"), allowMissingColumns=True
        )
        previous_watermark, watermark = timestamps_df.agg(
            F.max("clock"), F.max(coalesce("sent", "clock"))
        ).first()

        flagged_df = add_late_reason(batch_df, previous_watermark)
        late_messages_log.append(flagged_df.dropna(subset="reason"), batch_id)
        on_time_df = flagged_df.filter(col("reason").isNull()).withColumn(
            "flights_count", lit(1)
        )
        daily_counts_df = (
            on_time_df.select(*_DAILY_COUNTS_SCHEMA.names)
            .union(previous_state_df.drop("clock"))
            .dropna(subset="departure_day")
            .groupBy(AIRLINE, "departure_day")
            .agg(F.sum("flights_count").alias("flights_count"))
        )
        closed_days_log.append(
            daily_counts_df.filter(closes_at <= _micros_literal(watermark)), batch_id
        )
        watermark_df = batch_df.sparkSession.range(1, numPartitions=1).select(
            _micros_literal(watermark).alias("clock")
        )
        state_store.leave(
            daily_counts_df.filter(closes_at > _micros_literal(watermark)).unionByName(
                watermark_df, allowMissingColumns=True
            ),
            batch_id,
        )

    return StreamJob(
        runner.start("closed_days", decoded_df, "append", process_batch),
        closed_days_log,
        _DAILY_COUNTS_SCHEMA,
    )


def open_days(
    spark: SparkSession, runner: StreamRunner, latest_batch_id: int
) -> DataFrame:
    """Return the running counts for the days still open after the latest batch."""
    return (
        _get_state_store(spark, runner)
        .left_by(latest_batch_id, _DAILY_COUNTS_SCHEMA)
        .dropna(subset="departure_day")
    )


def _get_state_store(spark: SparkSession, runner: StreamRunner) -> BatchStateStore:
    return BatchStateStore(spark, runner.progress_of("open_days"))


def _micros_literal(micros: int | None) -> Column:
    return lit(micros).cast("long")
