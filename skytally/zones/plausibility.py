"""Plausibility rules and drift detection. Cleansing only checks that values parse, not that they are plausible."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit, sqrt, when

from skytally.functions.exact import safe_divide
from skytally.functions.times import month_label, month_start

# Upper bound on an airliner's average gate-to-gate speed, in miles per minute.
_MAX_SPEED = 12

_AIRPORT_MONTH_KEY = ["starting_airport", "month"]


@dataclass(frozen=True)
class DriftThresholds:
    """Fares have drifted if their KS distance exceeds ``min_distance`` and is significant at level ``chance``."""

    min_distance: float = 0.2
    chance: float = 0.001


def get_violation_conditions() -> dict[str, Column]:
    """Map each plausibility rule to a condition that is true when a clean offer violates it."""
    minutes = col("travel_duration")
    miles = col("total_travel_distance")
    return {
        "fare_not_positive": col("total_fare") <= 0,
        "base_above_total": col("base_fare") > col("total_fare"),
        "ends_where_it_starts": col("starting_airport") == col("destination_airport"),
        "duration_not_positive": minutes <= 0,
        "distance_not_positive": miles <= 0,
        "too_fast": (minutes > 0) & (miles > minutes.cast("long") * _MAX_SPEED),
        "negative_seats": col("seats_remaining") < 0,
    }


def count_rule_violations(offers: DataFrame) -> DataFrame:
    """Return the count, monthly percentage and total income of violating offers per flight month and ``rule``.

    An offer is counted under every rule it violates.
    """
    rules = get_violation_conditions()
    flag_counts = (
        offers.withColumns(rules)
        .groupBy(month_start("flight_date").alias("month"), *rules)
        .agg(count("*").alias("offers"), F.sum("total_fare").alias("income"))
        .withColumn("all_offers", F.sum("offers").over(Window.partitionBy("month")))
    )
    return (
        flag_counts.unpivot(
            ["month", "offers", "income", "all_offers"],
            list(rules),
            "rule",
            "is_broken",
        )
        .filter("is_broken")
        .groupBy(month_label("month").alias("month"), "rule")
        .agg(
            F.sum("offers").alias("offers"),
            safe_divide(100 * F.sum("offers"), F.max("all_offers")).alias(
                "offer_percentage"
            ),
            F.sum("income").cast("double").alias("total_income"),
        )
    )


def drift(
    stored: DataFrame,
    delivered: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Measure fare drift per airport and month between a cleansed delivery and the stored offers it will replace.

    ``fare_distance`` is the two-sample Kolmogorov-Smirnov distance over fares binned into whole currency units: 0 for
    identical distributions, 1 if they don't overlap, and null if either side is empty. Unlike the means, it is
    robust to a few outliers. Aggregating per bin first bounds the window size by the range of the fares.
    The ``status`` is ``missing`` without delivered offers, ``new`` without stored ones, else ``drifted`` or ``steady``.
    """
    side_filters = {side: col("side") == side for side in ("stored", "delivered")}
    combined = stored.withColumn("side", lit("stored")).unionByName(
        delivered.withColumn("side", lit("delivered"))
    )
    binned = combined.withColumns(
        {"month": month_start("flight_date"), "unit": floor("total_fare")}
    )
    histogram = binned.groupBy(*_AIRPORT_MONTH_KEY, "unit").agg(
        *[count_if(is_side).alias(side) for side, is_side in side_filters.items()],
        *[
            F.sum(when(is_side, col("total_fare"))).alias(f"{side}_income")
            for side, is_side in side_filters.items()
        ],
    )
    return (
        histogram.withColumn(
            "gap", F.abs(_cumulative_share("stored") - _cumulative_share("delivered"))
        )
        .groupBy(*_AIRPORT_MONTH_KEY)
        .agg(
            *[F.sum(side).alias(f"{side}_offers") for side in side_filters],
            *[
                safe_divide(F.sum(f"{side}_income"), F.sum(side)).alias(
                    f"{side}_avg_fare"
                )
                for side in side_filters
            ],
            F.max("gap").alias("fare_distance"),
        )
        .withColumns(
            {"month": month_label("month"), "status": _classify_drift(thresholds)}
        )
    )


def _classify_drift(thresholds: DriftThresholds) -> Column:
    stored_count = col("stored_offers")
    delivered_count = col("delivered_offers")
    critical_value = sqrt(
        -math.log(thresholds.chance / 2)
        / 2
        * (safe_divide(lit(1), stored_count) + safe_divide(lit(1), delivered_count))
    )
    return (
        when(delivered_count == 0, "missing")
        .when(stored_count == 0, "new")
        .when(
            col("fare_distance")
            > greatest(critical_value, lit(thresholds.min_distance)),
            "drifted",
        )
        .otherwise("steady")
    )


def _cumulative_share(count_column: str) -> Column:
    running_window = Window.partitionBy(*_AIRPORT_MONTH_KEY).orderBy("unit")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return safe_divide(
        F.sum(count_column).over(running_window), F.sum(count_column).over(full_window)
    )
