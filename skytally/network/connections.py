"""Compute the onward connections available to each arriving flight.

Joining a hub's arrivals to its departures would be quadratic in its traffic. Instead, a sweep-line algorithm scans
each hub's events once in reverse chronological order: a departure enters the connection window at one timestamp
and exits at an earlier one, and each arrival reads the running counts. Events are range-partitioned into
evenly sized buckets to handle skew, so even one busy hour at one hub is spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from skytally.functions.times import MICROS_PER_MINUTE
from skytally.network.timetable import MIN_CONNECTION_MINUTES, build_timetable
from skytally.operators.ordered import assign_range_buckets
from skytally.storage import materialize

# Event kinds, in tie-breaking order for events with the same timestamp.
_COMES_IN_REACH, _ARRIVES, _GOES_OUT_OF_REACH = range(3)

_TIME_COLUMNS = ["departure_time", "arrival_time"]
_SWEEP_ORDER = ["ago", "kind", "other_airport", *_TIME_COLUMNS]


def onward_connections(
    segments: DataFrame,
    shortest_minutes: int = MIN_CONNECTION_MINUTES,
    longest_minutes: int = 240,
) -> DataFrame:
    """Return each flight with the number of onward flights and destinations available to its passengers.

    An onward flight departs between ``shortest_minutes`` and ``longest_minutes`` (inclusive) after arrival and
    doesn't return to the inbound flight's origin. ``next_departure`` is the earliest such departure.
    """
    events = _build_sweep_events(
        materialize(build_timetable(segments)), shortest_minutes, longest_minutes
    )
    events, num_buckets = assign_range_buckets(events, ["hub", *_SWEEP_ORDER])
    events = events.unionByName(
        _build_carryover_events(events), allowMissingColumns=True
    )
    with_counts = _with_running_counts(events.repartitionById(num_buckets, "_slice"))

    return_flight_count = col("to_other")
    onward_flight_count = col("in_reach") - return_flight_count
    return with_counts.filter(col("kind") == _ARRIVES).select(
        col("other_airport").alias("from_airport"),
        col("hub").alias("to_airport"),
        *_TIME_COLUMNS,
        onward_flight_count.alias("onward_flights"),
        (col("destinations") - least(return_flight_count, lit(1))).alias(
            "onward_destinations"
        ),
        when(onward_flight_count > 0, col("next")).alias("next_departure"),
    )


def _build_sweep_events(
    flights: DataFrame, shortest_minutes: int, longest_minutes: int
) -> DataFrame:
    """Explode each flight into events at its two airports. ``step`` is the change in the reachable departure count."""

    def build_event(
        kind: int,
        delta: int,
        hub_column: str,
        other_column: str,
        time_column: str,
        minutes_earlier: int,
    ) -> Column:
        return struct(
            col(hub_column).alias("hub"),
            col(other_column).alias("other_airport"),
            (minutes_earlier * MICROS_PER_MINUTE - unix_micros(time_column)).alias(
                "ago"
            ),
            lit(kind).alias("kind"),
            lit(delta).alias("step"),
        )

    events = array(
        build_event(_ARRIVES, 0, "to_airport", "from_airport", "arrival_time", 0),
        build_event(
            _COMES_IN_REACH,
            1,
            "from_airport",
            "to_airport",
            "departure_time",
            shortest_minutes,
        ),
        build_event(
            _GOES_OUT_OF_REACH,
            -1,
            "from_airport",
            "to_airport",
            "departure_time",
            longest_minutes,
        ),
    )
    return flights.select(*_TIME_COLUMNS, inline(events))


def _build_carryover_events(events: DataFrame) -> DataFrame:
    """Build one event per bucket and route that carries over the departures reachable at the start of the bucket."""
    is_departure = col("kind") == _COMES_IN_REACH
    bucket_summaries = events.groupBy("hub", "other_airport", "_slice").agg(
        F.sum("step").alias("step"),
        F.max(when(is_departure, col("ago"))).alias("ago"),
        F.min(when(is_departure, col("departure_time"))).alias("departure_time"),
    )
    cumulative_window = Window.partitionBy("hub", "other_airport").orderBy("_slice")
    bucket_end_state = {
        "kind": lit(_COMES_IN_REACH),
        "step": F.sum("step").over(cumulative_window),
        "ago": F.max("ago").over(cumulative_window),
        "departure_time": F.min("departure_time").over(cumulative_window),
        "until": lead("_slice").over(cumulative_window),
    }
    carryover = bucket_summaries.withColumns(bucket_end_state).filter(col("step") > 0)
    return carryover.withColumn(
        "_slice", explode(sequence(col("_slice") + 1, "until"))
    ).drop("until")


def _with_running_counts(events: DataFrame) -> DataFrame:
    """Add running aggregates of the departures reachable at each event.

    ``in_reach`` counts those departures, ``destinations`` counts their distinct destinations, and ``to_other``
    counts those bound for the event's ``other_airport``. ``next`` is the next departure to any different airport.
    """
    delta = col("step")
    other_airport = col("other_airport")
    is_departure = col("kind") == _COMES_IN_REACH
    cumulative_window = Window.orderBy(*_SWEEP_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hub_window = cumulative_window.partitionBy("hub", "_slice")
    destination_window = cumulative_window.partitionBy("hub", "_slice", other_airport)

    # Count a destination when its first departure enters the connection window, and remove it when its last exits.
    destination_delta = when(
        col("to_other") == greatest(delta, lit(0)), least(delta, lit(1))
    ).otherwise(0)
    departure = when(is_departure, struct(other_airport, "departure_time"))
    running_aggregates = {
        "in_reach": F.sum(delta).over(hub_window),
        "destinations": F.sum(destination_delta).over(hub_window),
        "following": last(departure, True).over(
            hub_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    with_counts = events.withColumn(
        "to_other", F.sum(delta).over(destination_window)
    ).withColumns(running_aggregates)

    # If the following departure is bound for this event's other_airport, forward-fill that departure's own
    # result: the first later departure to a different airport.
    next_to_different_airport = when(
        col("following.other_airport") != other_airport, col("following.departure_time")
    )
    forward_filled = last(when(is_departure, next_to_different_airport), True).over(
        hub_window
    )
    return with_counts.withColumn(
        "next", coalesce(next_to_different_airport, forward_filled)
    )
