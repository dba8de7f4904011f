"""Compute the earliest arrival at each airport from the timetable."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, desc, explode, lit, unix_micros

from skytally.functions.times import MICROS_PER_MINUTE, utc_date
from skytally.network.timetable import MIN_CONNECTION_MINUTES, build_timetable
from skytally.operators.lookup import Lookup
from skytally.storage import checkpoint_df, materialize


def earliest_arrivals(
    segments: DataFrame, origin: str | None = None, max_days: int = 3
) -> DataFrame:
    """Return the earliest arrival and minimum flight count from ``origin`` to each airport, per departure day.

    A journey starts on that UTC day and ends within ``max_days`` days of the start of that day. The origin defaults
    to the airport with the most departures.

    Each iteration extends the frontier (journeys improved by the previous iteration) by one flight. The state is
    one row per day and airport, so the timetable is only scanned and never self-joined.
    """
    flights = materialize(build_timetable(segments))
    origin = _busiest_airport(flights) if origin is None else origin
    legs = _explode_start_days(flights, max_days)
    first_legs = legs.filter(
        (col("from_airport") == origin)
        & (utc_date("departure_time") == col("start_day"))
    )

    best_arrivals = checkpoint_df(_best_per_airport(_to_journeys(first_legs, 1)))
    for flight_count in count(2):
        improved = best_arrivals.filter(~col("landed").eqNullSafe(col("landed_before")))
        frontier = improved.select(
            "start_day", col("airport").alias("from_airport"), "landed"
        )
        frontier_lookup = Lookup(
            frontier, ["start_day", "from_airport"], is_stored=True
        )
        if frontier_lookup.is_empty:
            break
        layover_micros = unix_micros("departure_time") - unix_micros("landed")
        connecting_legs = frontier_lookup.join(legs).filter(
            layover_micros >= MIN_CONNECTION_MINUTES * MICROS_PER_MINUTE
        )
        previous_best = best_arrivals.withColumn("landed_before", col("landed"))
        best_arrivals = checkpoint_df(
            _best_per_airport(
                previous_best.unionByName(_to_journeys(connecting_legs, flight_count))
            )
        )

    return best_arrivals.filter(col("airport") != origin).select(
        "start_day",
        "airport",
        lit(origin).cast("string").alias("origin"),
        col("landed").alias("earliest_arrival"),
        "fewest_flights",
    )


def _busiest_airport(flights: DataFrame) -> str | None:
    busiest = (
        flights.groupBy("from_airport")
        .count()
        .orderBy(desc("count"), "from_airport")
        .first()
    )
    return None if busiest is None else busiest.from_airport


def _explode_start_days(flights: DataFrame, max_days: int) -> DataFrame:
    """Explode each flight into one row per possible journey ``start_day``."""
    start_days = array(
        *[
            date_sub(utc_date("arrival_time"), day_offset)
            for day_offset in range(max_days)
        ]
    )
    legs = flights.withColumn("start_day", explode(start_days))
    return legs.filter(col("start_day") <= utc_date("departure_time"))


def _to_journeys(last_legs: DataFrame, flight_count: int) -> DataFrame:
    return last_legs.select(
        "start_day",
        col("to_airport").alias("airport"),
        col("arrival_time").alias("landed"),
        lit(None).cast("timestamp").alias("landed_before"),
        lit(flight_count).alias("fewest_flights"),
    )


def _best_per_airport(journeys: DataFrame) -> DataFrame:
    min_aggregates = [
        F.min(name).alias(name)
        for name in ("landed", "landed_before", "fewest_flights")
    ]
    return journeys.groupBy("start_day", "airport").agg(*min_aggregates)
