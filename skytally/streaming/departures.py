"""Daily and hourly departure counts. Days are based on the first segment's departure time in UTC."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    to_csv,
    window,
)

from skytally import storage
from skytally.functions.times import utc_date
from skytally.messages.codec import decode
from skytally.reports.estimates import LEG_SKETCH_BITS
from skytally.schemas import NULL_MARKER
from skytally.sinks.store import PartitionLayout
from skytally.sources.topic import Offsets, Topic
from skytally.streaming.runner import StreamJob, StreamRunner

AIRLINE = "first_segment_airline_name"
AIRPORT = "first_segment_departure_airport_code"
DEPARTURE = "first_segment_departure_time_raw"

_AIRLINE_DAY_KEY = [AIRLINE, "departure_day"]
_WINDOW_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def daily_airline_flights(messages: DataFrame) -> DataFrame:
    """Count messages per airline and daily window, formatting the window as the string ``start,end``."""
    grouped = decode(messages, [AIRLINE, DEPARTURE]).groupBy(
        window(DEPARTURE, "1 day"), AIRLINE
    )
    counts_df = grouped.agg(count("*").alias("flights_count"))
    return counts_df.select(
        to_csv("window", _WINDOW_FORMAT_OPTIONS).alias("day_window"),
        AIRLINE,
        "flights_count",
    )


def start_daily_airline_flights(messages: DataFrame, runner: StreamRunner) -> StreamJob:
    """Overwrite ``daily_airline_flights`` with all counts after each batch. Late messages are always counted."""
    return runner.replace("daily_airline_flights", daily_airline_flights(messages))


def start_daily_flights_from(
    topic: Topic, offsets: Offsets, runner: StreamRunner
) -> StreamJob:
    """Count flights per airline and day in ``daily_flights``, reading the topic from the given offsets.

    The offsets apply only to the first run. Restarts resume from the checkpoint.
    """
    name = "daily_flights"
    starting_offsets = _load_or_save_offsets(
        topic.spark, offsets, runner.progress_of(f"{name}_start")
    )
    departures_df = _decode_with_departure_day(topic.stream(starting_offsets))
    return runner.upsert(
        name,
        departures_df.groupBy(*_AIRLINE_DAY_KEY).agg(count("*").alias("flights_count")),
        _AIRLINE_DAY_KEY,
    )


def start_daily_legs(messages: DataFrame, runner: StreamRunner) -> StreamJob:
    """Estimate distinct legs per airline and day in ``daily_legs``, using one fixed-size HLL sketch per group.

    Unlike a message count, the estimate isn't inflated by duplicates or revisions.
    """
    approx_legs = hll_sketch_estimate(hll_sketch_agg("leg_id", LEG_SKETCH_BITS))
    grouped = (
        _decode_with_departure_day(messages, "leg_id")
        .filter(col("leg_id") != NULL_MARKER)
        .groupBy(*_AIRLINE_DAY_KEY)
    )
    estimates_df = grouped.agg(
        count("*").alias("messages"), approx_legs.alias("approx_legs")
    )
    return runner.upsert("daily_legs", estimates_df, _AIRLINE_DAY_KEY)


def start_airport_load(
    messages: DataFrame,
    runner: StreamRunner,
    length: str = "3 hours",
    step: str = "1 hour",
) -> StreamJob:
    """Upsert departure counts per airport and sliding window into ``airport_load``, including all late messages."""
    connecting_departure_col = "second_segment_departure_time_raw"
    counts_df = (
        decode(messages, [AIRPORT, DEPARTURE, connecting_departure_col])
        .filter(col(AIRPORT) != NULL_MARKER)
        .groupBy(col(AIRPORT).alias("airport"), window(DEPARTURE, length, step))
        .agg(
            count("*").alias("departures"),
            count(connecting_departure_col).alias("connecting_departures"),
        )
        .select("airport", "window.*", "departures", "connecting_departures")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
    layout = PartitionLayout(is_large=True, week_of="window_start")
    return runner.upsert("airport_load", counts_df, ["airport", "window_start"], layout)


def _decode_with_departure_day(messages: DataFrame, *columns: str) -> DataFrame:
    departures_df = decode(messages, [AIRLINE, DEPARTURE, *columns]).dropna(
        subset=DEPARTURE
    )
    return departures_df.withColumn("departure_day", utc_date(DEPARTURE))


def _load_or_save_offsets(spark: SparkSession, offsets: Offsets, path: str) -> Offsets:
    """Return the offsets saved at ``path``. If there are none, save and return the given offsets."""
    if not storage.is_committed(spark, path):
        spark.range(1, numPartitions=1).select(
            lit(json.dumps([*offsets.items()]))
        ).write.mode("overwrite").text(path)
        return offsets
    return dict(json.loads(spark.read.text(path).first().value))
