"""Reports on the segment table: layovers, fleets and flight durations."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from skytally.functions.exact import safe_divide
from skytally.functions.parsing import null_if_missing
from skytally.functions.times import (
    MICROS_PER_MINUTE,
    month_label,
    month_start,
    seconds_between,
    utc_date,
    utc_midnight,
)
from skytally.network.timetable import unpivot_segments, build_timetable
from skytally.operators.quantiles import MEDIAN, quantile, with_ranks

_MAX_FLIGHT_MINUTES = 24 * 60


def compute_layover_stats(segments: DataFrame, tight_minutes: int = 45) -> DataFrame:
    """Compute layover duration statistics per connecting airport and month.

    Also counts impossible layovers, tight layovers and airline changes. A layover with a negative duration is
    impossible, and is excluded from the mean, the median and the 90th percentile.
    """
    arrival_column = "first_segment_arrival_time_raw"
    group_keys = ["airport", "month"]
    connections = segments.select(
        null_if_missing("first_segment_arrival_airport_code").alias("airport"),
        month_start(utc_date(arrival_column)).alias("month"),
        seconds_between(arrival_column, "second_segment_departure_time_raw").alias(
            "seconds"
        ),
        (
            null_if_missing("first_segment_airline_name")
            != null_if_missing("second_segment_airline_name")
        ).alias("changes_airline"),
    ).dropna(subset=["airport", "seconds"])
    duration_counts = connections.groupBy(*group_keys, "seconds").agg(
        count("*").alias("rows"), count_if("changes_airline").alias("changes")
    )
    seconds = col("seconds")
    row_count = col("rows")
    valid_count = when(seconds >= 0, row_count).otherwise(0)
    stats = (
        with_ranks(duration_counts, group_keys, "seconds", valid_count)
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("connections"),
            F.sum(row_count - valid_count).alias("impossible"),
            F.sum(when(seconds < tight_minutes * 60, valid_count).otherwise(0)).alias(
                "tight"
            ),
            F.sum("changes").alias("airline_changes"),
            safe_divide(
                F.sum(seconds.cast("decimal(18,0)") * valid_count),
                60 * F.sum(valid_count),
            ).alias("avg_minutes"),
            (quantile("seconds", MEDIAN) / 60).alias("median_minutes"),
            (quantile("seconds", Fraction(9, 10)) / 60).alias("p90_minutes"),
        )
    )
    return stats.withColumn("month", month_label("month"))


def airplane_type_totals(segments: DataFrame) -> DataFrame:
    """Sum flights, minutes and miles per airline and airplane type over both segments, with each type's flight share."""
    totals = (
        unpivot_segments(segments)
        .filter(col("equipment_description").isNotNull())
        .groupBy("airline_name", "equipment_description")
        .agg(
            count("*").alias("num_of_flights"),
            count_if("is_second").alias("second_segment_flights"),
            (F.sum("seconds") / 60).alias("total_time_flying"),
            F.sum("distance").alias("total_distance"),
        )
    )
    airline_flights = F.sum("num_of_flights").over(Window.partitionBy("airline_name"))
    return totals.withColumn(
        "fleet_percentage", safe_divide(100 * col("num_of_flights"), airline_flights)
    )


def peak_airborne(segments: DataFrame) -> DataFrame:
    """Return the peak concurrent flight count and its time per airline and UTC day, a lower bound on fleet size.

    Uses a sweep line over take-off (+1) and landing (-1) events, netted per timestamp. A flight that crosses
    midnight gets another take-off event at midnight, so days can be aggregated independently. Events are first
    aggregated into 15-minute buckets so that no task has to sort an entire busy day. Flights longer than 24 hours
    are dropped as invalid.
    """
    group_keys = ["airline_name", "flight_day"]
    departure_micros = unix_micros("departure_time")
    arrival_micros = unix_micros("arrival_time")
    flights = build_timetable(segments, "airline_name").filter(
        arrival_micros - departure_micros <= _MAX_FLIGHT_MINUTES * MICROS_PER_MINUTE
    )
    flight_days = array_distinct(
        array(
            utc_date("departure_time"), utc_date(timestamp_micros(arrival_micros - 1))
        )
    )
    take_off = struct(
        greatest("departure_time", utc_midnight("flight_day")).alias("at"),
        lit(1).alias("step"),
    )
    landing = struct(col("arrival_time").alias("at"), lit(-1).alias("step"))
    net_changes = (
        flights.withColumn("flight_day", explode(flight_days))
        .select(*group_keys, inline(array(take_off, landing)))
        .groupBy(*group_keys, "at")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("take_offs"))
    )
    quarter_hour = floor(unix_seconds("at") / 900)
    intervals = net_changes.withColumns(
        {"quarter_hour": quarter_hour, "peak": col("step")}
    )
    daily_peaks = _merge_intervals(
        _merge_intervals(intervals, [*group_keys, "quarter_hour"]), group_keys
    )
    return daily_peaks.select(*group_keys, "take_offs", "peak", "at").toDF(
        *group_keys, "flights", "peak_airborne", "peak_time"
    )


def _merge_intervals(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive time intervals into one.

    For each interval, ``step`` is the net change in the airborne count, ``peak`` is the maximum count relative to
    the start of the interval, and ``at`` is when that peak is first reached.
    """
    starting_count = F.sum("step").over(
        Window.partitionBy(*group_keys).orderBy("at")
    ) - col("step")
    peak_sort_key = struct(-col("peak"), "at")
    return (
        intervals.withColumn("peak", starting_count + col("peak"))
        .groupBy(*group_keys)
        .agg(
            F.sum("step").alias("step"),
            F.sum("take_offs").alias("take_offs"),
            F.max("peak").alias("peak"),
            min_by("at", peak_sort_key).alias("at"),
        )
    )
