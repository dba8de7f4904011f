"""Sessionize closely spaced departures into waves per airline and airport.

An arbitrarily late message can merge two waves, so no wave is ever final, and Spark's session windows would
have to emit all waves after every micro-batch. Here the result table is the only state: each batch is merged with
the stored waves within the gap of its departures, and only the weekly partitions in which those end are rewritten.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from skytally.functions.parsing import null_if_missing
from skytally.functions.times import MICROS_PER_MINUTE
from skytally.messages.codec import decode
from skytally.sinks.store import PartitionLayout
from skytally.storage import checkpoint_df
from skytally.streaming.departures import AIRLINE, AIRPORT, DEPARTURE
from skytally.streaming.runner import StreamJob, StreamRunner
from skytally.streaming.state import BatchStateStore

_STATION_KEY = ["airline_name", "airport"]


def start_departure_waves(
    messages: DataFrame, runner: StreamRunner, gap_minutes: int = 30
) -> StreamJob:
    """Incrementally update ``departure_waves``. Consecutive departures in a wave are at most ``gap_minutes`` apart."""
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    table = runner.store.keyed(
        "departure_waves",
        [*_STATION_KEY, "last_departure"],
        PartitionLayout(week_of="last_departure"),
    )
    change_store = BatchStateStore(
        messages.sparkSession, runner.progress_of("wave_changes")
    )
    decoded = decode(messages, [AIRLINE, AIRPORT, DEPARTURE])
    departures = (
        decoded.select(null_if_missing(AIRLINE), null_if_missing(AIRPORT), DEPARTURE)
        .toDF(*_STATION_KEY, "departure")
        .dropna()
    )
    waves = _aggregate_bursts(departures, gap_micros)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        bursts = checkpoint_df(_aggregate_bursts(batch, gap_micros))
        adjacent_waves = _find_adjacent_waves(
            table.read(waves.schema), bursts, gap_micros
        )
        merged = _merge_into_waves(
            bursts.unionByName(adjacent_waves), gap_micros
        ).withColumn("is_current", lit(True))
        changes = change_store.decided(
            merged.unionByName(adjacent_waves.withColumn("is_current", lit(False))),
            batch_id,
        )
        table.upsert(
            changes.filter("is_current").drop("is_current"),
            removed=changes.filter("NOT is_current"),
        )

    return StreamJob(
        runner.start("departure_waves", departures, "append", merge_batch),
        table,
        waves.schema,
    )


def _find_adjacent_waves(
    waves: DataFrame, bursts: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the waves within ``gap_micros`` of a burst for the same airline and airport.

    The scan skips waves that ended more than the gap before the earliest burst.
    """
    bounds = bursts.select(
        *_STATION_KEY,
        (unix_micros("first_departure") - gap_micros).alias("from"),
        (unix_micros("last_departure") + gap_micros).alias("to"),
    )
    cutoff_micros = lit(bounds.agg(F.min("from")).first()[0]).cast("long")
    candidates = waves.filter(col("last_departure") >= timestamp_micros(cutoff_micros))
    overlap_conditions = [
        unix_micros("last_departure") >= bounds["from"],
        unix_micros("first_departure") <= bounds["to"],
    ]
    return candidates.join(
        bounds,
        [candidates[key] == bounds[key] for key in _STATION_KEY] + overlap_conditions,
        "semi",
    )


def _aggregate_bursts(departures: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate departures into tumbling windows of ``gap_micros``. Departures in one window always share a wave.

    This leaves a few dozen rows per day to sort, even for the busiest airline at its hub.
    """
    micros = unix_micros("departure")
    grouped = departures.groupBy(
        *_STATION_KEY, (micros - pmod(micros, gap_micros)).alias("slot")
    )
    return grouped.agg(
        F.min("departure").alias("first_departure"),
        F.max("departure").alias("last_departure"),
        count("*").alias("departures"),
    ).drop("slot")


def _merge_into_waves(intervals: DataFrame, gap_micros: int) -> DataFrame:
    station_window = Window.partitionBy(*_STATION_KEY).orderBy("first_departure")
    previous_max_end = F.max("last_departure").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "pause", unix_micros("first_departure") - unix_micros(previous_max_end)
        )
        .withColumn("wave", count_if(col("pause") > gap_micros).over(station_window))
        .groupBy(*_STATION_KEY, "wave")
        .agg(
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
            F.sum("departures").alias("departures"),
        )
        .drop("wave")
    )
