"""Derive each leg's flights and layovers from the segment time lists in the raw offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    lit,
    posexplode,
    size,
    split,
    struct,
    timestamp_seconds,
)

from skytally.functions.parsing import matches

_DEPARTURES_COLUMN = "segments_departure_time_epoch_seconds"
_ARRIVALS_COLUMN = "segments_arrival_time_epoch_seconds"

# Time lists contain Unix epoch seconds delimited by "||".
_SEPARATOR = r"\|\|"
_TIME_LIST_PATTERN = rf"[0-9]{{1,10}}+(?:{_SEPARATOR}[0-9]{{1,10}}+)*+"


def explode_leg_segments(raw_offers: DataFrame) -> DataFrame:
    """Return one row per leg and segment, with its timestamps, flight minutes and preceding layover minutes.

    Only offers with a leg ID and two parseable lists of equal length are used. If a leg's offers conflict, the
    most frequent pair of lists is selected, with ties broken lexicographically.
    """
    departures = split(_DEPARTURES_COLUMN, _SEPARATOR)
    arrivals = split(_ARRIVALS_COLUMN, _SEPARATOR)
    is_parseable = matches(col(_DEPARTURES_COLUMN), _TIME_LIST_PATTERN) & matches(
        col(_ARRIVALS_COLUMN), _TIME_LIST_PATTERN
    )
    itineraries = (
        raw_offers.filter(
            (col("leg_id") != "") & is_parseable & (size(departures) == size(arrivals))
        )
        .groupBy("leg_id", _DEPARTURES_COLUMN, _ARRIVALS_COLUMN)
        .count()
        .groupBy("leg_id")
        .agg(
            F.min(struct(-col("count"), _DEPARTURES_COLUMN, _ARRIVALS_COLUMN)).alias(
                "usual"
            )
        )
        .select("leg_id", "usual.*")
    )
    previous_arrivals = F.slice(array_prepend(arrivals, lit(None)), 1, size(arrivals))
    times = arrays_zip(
        departures.alias("departure"),
        arrivals.alias("arrival"),
        previous_arrivals.alias("previous"),
    )
    leg_times = itineraries.select(
        "leg_id", size(arrivals).alias("segments"), times.alias("times")
    )

    def get_epoch_seconds(field: str) -> Column:
        return col(f"segment.{field}").cast("long")

    return leg_times.select(
        "leg_id", "segments", posexplode("times").alias("place", "segment")
    ).select(
        "leg_id",
        (col("place") + 1).alias("segment_no"),
        "segments",
        timestamp_seconds(get_epoch_seconds("departure")).alias("departure_time"),
        timestamp_seconds(get_epoch_seconds("arrival")).alias("arrival_time"),
        ((get_epoch_seconds("arrival") - get_epoch_seconds("departure")) / 60).alias(
            "flight_minutes"
        ),
        ((get_epoch_seconds("departure") - get_epoch_seconds("previous")) / 60).alias(
            "layover_minutes"
        ),
    )
