"""Fare trends and seat sales estimates derived from repeated searches for the same leg.

Both reports first aggregate the quotes to one row per leg and period, so window partitions grow with the number
of periods rather than the number of quotes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    greatest,
    lag,
    lit,
    log,
    struct,
    trunc,
)

from skytally.functions.times import month_label, month_start
from skytally.schemas import ROUTE_COLUMNS

_LEG_KEY = ["leg_id", *ROUTE_COLUMNS]


def fare_index(quotes: DataFrame) -> DataFrame:
    """Compute a chained Jevons fare index (base 100) per route and search week.

    A mean fare is sensitive to the mix of legs on offer, so the index compares only the ``matched_legs`` quoted in
    both a week and the previous one: ``weekly_factor`` is the geometric mean of the ratios of their lowest
    positive fares. Weeks with no matched legs produce no row and leave the index unchanged.
    """
    weekly_fares = (
        quotes.filter(col("total_fare") > 0)
        .groupBy(*_LEG_KEY, trunc("search_date", "week").alias("search_week"))
        .agg(F.min("total_fare").cast("double").alias("fare"))
    )
    previous = lag(struct("search_week", "fare")).over(
        Window.partitionBy(*_LEG_KEY).orderBy("search_week")
    )
    weekly_changes = (
        weekly_fares.withColumn("before", previous)
        .filter(datediff("search_week", "before.search_week") == 7)
        .groupBy(*ROUTE_COLUMNS, "search_week")
        .agg(
            count("*").alias("matched_legs"),
            avg(log(col("fare") / col("before.fare"))).alias("change"),
        )
    )
    cumulative_log_change = F.sum("change").over(
        Window.partitionBy(*ROUTE_COLUMNS).orderBy("search_week")
    )
    index_columns = {
        "weekly_factor": exp("change"),
        "fare_index": 100 * exp(cumulative_log_change),
    }
    return weekly_changes.withColumns(index_columns).drop("change")


def estimate_seat_sales(quotes: DataFrame) -> DataFrame:
    """Estimate seats sold and sales income per route and flight month.

    The income reports sum all offers, purchased or not. Here sales are inferred from a drop in remaining seats
    between successive search dates on which a leg's lowest fare is unchanged; ``comparisons`` counts the date pairs
    with an unchanged fare. Sales that coincide with a fare change are missed, so the estimates are a lower bound.
    """
    flight_keys = [*_LEG_KEY, "flight_date"]
    daily_quotes = (
        quotes.filter((col("total_fare") > 0) & (col("seats_remaining") >= 0))
        .groupBy(*flight_keys, "search_date")
        .agg(F.min(struct("total_fare", "seats_remaining")).alias("now"))
    )
    fare = col("now.total_fare")
    seats_sold = greatest(
        col("before.seats_remaining") - col("now.seats_remaining"), lit(0)
    )
    return (
        daily_quotes.withColumn(
            "before",
            lag("now").over(Window.partitionBy(*flight_keys).orderBy("search_date")),
        )
        .filter(col("before.total_fare") == fare)
        .groupBy(*ROUTE_COLUMNS, month_start("flight_date").alias("month"))
        .agg(
            count("*").alias("comparisons"),
            F.sum(seats_sold).alias("seats_sold"),
            F.sum(seats_sold * fare).cast("double").alias("sales_income"),
        )
        .withColumn("month", month_label("month"))
    )
