"""Model flight time as a function of distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from skytally.functions.exact import comoment, mean, safe_divide
from skytally.network.timetable import unpivot_segments


def fit_flight_time_regressions(segments: DataFrame) -> DataFrame:
    """Fit a least-squares regression of minutes on miles per airplane type, returning its intercept and slope.

    The coefficients are null if a type has only one distinct distance. ``r_squared`` is null if duration is constant.
    """
    miles = col("distance")
    seconds = col("seconds")
    flights = unpivot_segments(segments).filter(
        (miles > 0) & (seconds > 0) & col("equipment_description").isNotNull()
    )
    distance_moment = comoment(miles, miles)
    duration_moment = comoment(seconds, seconds)
    cross_moment = comoment(miles, seconds)
    slope = safe_divide(cross_moment, distance_moment)
    return flights.groupBy("equipment_description").agg(
        count("*").alias("flights"),
        ((mean(seconds) - slope * mean(miles)) / 60).alias("intercept_minutes"),
        (slope / 60).alias("minutes_per_mile"),
        safe_divide(
            cross_moment * cross_moment, distance_moment * duration_moment
        ).alias("r_squared"),
    )
