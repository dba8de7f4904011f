"""Join the message stream with the stream of recent quotes for the same leg.

Late data must never be dropped, which rules out a watermark. Spark's stream-stream join would then keep both
streams in its state store indefinitely and process each leg in a single task. Instead, this job stores both
histories as tables and, in each micro-batch, joins each side's new rows with the other's relevant date partitions.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, date_sub, explode, unix_date

from skytally.functions.times import utc_date
from skytally.messages.codec import decode
from skytally.operators.copies import DuplicateAwareLookup, count_duplicates
from skytally.schemas import MESSAGE_KEY
from skytally.session import temporary_settings
from skytally.streaming.runner import StreamJob, StreamRunner, reusing_batch
from skytally.streaming.state import DailyHistory
from skytally.zones.cleansing import quotes

_MESSAGE_COLUMNS = [*MESSAGE_KEY, "leg_id", "sent_day"]
_QUOTE_COLUMNS = ["leg_id", "search_date", "total_fare", "seats_remaining"]
_PAIR_COLUMNS = [*MESSAGE_KEY, *_QUOTE_COLUMNS]
_DATE_COLUMNS = ("sent_day", "search_date")

# Let AQE coalesce cached plans. Otherwise even a few aggregated quotes are cached with the full shuffle partition count.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def start_recent_quotes(
    messages: DataFrame, raw_offers: DataFrame, runner: StreamRunner, days: int = 7
) -> StreamJob:
    """Join each message with its leg's quotes from 0 to ``days`` days earlier and append to ``recent_quotes``."""
    decoded = decode(messages, ["leg_id"], keep=[*MESSAGE_KEY, "sent_at"]).dropna(
        subset="leg_id"
    )
    dated_messages = decoded.withColumn("sent_day", utc_date("sent_at")).select(
        *_MESSAGE_COLUMNS
    )
    events = dated_messages.unionByName(
        quotes(raw_offers).select(*_QUOTE_COLUMNS), allowMissingColumns=True
    )
    output_table = runner.store.log("recent_quotes")
    message_history = DailyHistory(
        messages.sparkSession, runner.progress_of("seen_messages"), "sent_day"
    )
    quote_history = DailyHistory(
        messages.sparkSession, runner.progress_of("seen_quotes"), "search_date"
    )

    @reusing_batch
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_messages = batch.select(*_MESSAGE_COLUMNS).dropna()
        new_quotes = count_duplicates(batch.select(*_QUOTE_COLUMNS).dropna())
        sent_days, search_days = batch.agg(
            *[collect_set(unix_date(name)) for name in _DATE_COLUMNS]
        ).first()
        # List files before writing this batch so its quotes aren't read back. The filter excludes any earlier attempt.
        stored_quotes = quote_history.read(
            new_quotes.schema,
            (day - offset for day in sent_days for offset in range(days + 1)),
        )
        earlier_quotes = stored_quotes.filter(col("batch_id") < batch_id).drop(
            "batch_id"
        )

        with _cached(new_messages), _cached(new_quotes):
            message_history.extend(new_messages, batch_id)
            quote_history.extend(new_quotes, batch_id)
            batch.unpersist()  # Both sides are now cached, so free the batch's memory for the joins.

            matches = _join_recent_quotes(
                new_messages, new_quotes.unionByName(earlier_quotes), days
            )
            if batch_id > 0 and search_days:
                candidate_days = (
                    day + offset for day in search_days for offset in range(days + 1)
                )
                earlier_messages = message_history.read(
                    new_messages.schema, candidate_days
                ).filter(col("batch_id") < batch_id)
                matches = matches.union(
                    _join_recent_quotes(earlier_messages, new_quotes, days)
                )
            output_table.append(matches, batch_id)

    with temporary_settings(messages.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        query = runner.start("recent_quotes", events, "append", process_batch)
    return StreamJob(query, output_table, events.select(*_PAIR_COLUMNS).schema)


def _join_recent_quotes(
    messages: DataFrame, quote_counts: DataFrame, days: int
) -> DataFrame:
    """Equi-join on leg and date, so a message is never compared with quotes outside its lookback window."""
    search_dates = explode(
        array(*[date_sub("sent_day", offset) for offset in range(days + 1)])
    )
    quote_lookup = DuplicateAwareLookup(
        quote_counts.select(*_QUOTE_COLUMNS, "copies"),
        ["leg_id", "search_date"],
        is_stored=True,
    )
    return quote_lookup.join_batch(
        messages.select(*MESSAGE_KEY, "leg_id", search_dates.alias("search_date"))
    ).select(*_PAIR_COLUMNS)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of the block, spilling to disk if they don't fit in memory."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
