"""The ten standard reports over the cleaned zone, and the job that stores them.

All offers are included, even duplicates and zero or negative fares, and codes are compared exactly. Offer-level
reports aggregate first and join the metrics back: a window partitioned by route or airport would send all offers
for the hottest key to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, row_number, when

from skytally.functions.exact import to_cents, fraction_sort_key, safe_divide
from skytally.functions.times import month_label, month_start
from skytally.operators.lookup import join_lookup
from skytally.operators.ordered import with_running_total
from skytally.schemas import ROUTE_COLUMNS
from skytally.sinks.store import Store, replace_and_read


def aggregate_route_days(offers: DataFrame) -> DataFrame:
    """Pre-aggregate metrics by route and flight date. Pass the result as ``days`` to reuse it across reports."""
    agg_exprs = [
        agg_func(name).alias(name)
        for name, (agg_func, _) in _get_metric_definitions().items()
    ]
    return (
        _get_metric_rows(offers, None)
        .groupBy(*ROUTE_COLUMNS, "flight_date")
        .agg(*agg_exprs)
    )


def route_avg_base_fare(offers: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Return the mean base fare per route."""
    return (
        _get_metric_rows(offers, days)
        .groupBy(*ROUTE_COLUMNS)
        .agg(_mean_per_offer("base_income").alias("avg_base_fare"))
    )


def route_duration_stats(offers: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Return the minimum, maximum and mean travel duration per route, in minutes."""
    by_route = _get_metric_rows(offers, days).groupBy(*ROUTE_COLUMNS)
    return by_route.agg(
        F.min("fewest_minutes").alias("min_travel_duration"),
        F.max("most_minutes").alias("max_travel_duration"),
        _mean_per_offer("minutes").alias("avg_travel_duration"),
    )


def offer_fare_difference(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return the signed difference between each offer's total fare and its route's mean."""
    route_totals = (
        _get_metric_rows(offers, days)
        .groupBy(*ROUTE_COLUMNS)
        .agg(*_sum_metrics("income", "offers"))
    )
    # Subtracting before dividing makes the difference exactly 0 where the fare equals the mean.
    difference = safe_divide(
        col("total_fare") * col("offers") - col("income"), col("offers")
    )
    return join_lookup(
        offers.select("leg_id", *ROUTE_COLUMNS, "total_fare"),
        route_totals,
        ROUTE_COLUMNS,
    ).select(
        "leg_id",
        *ROUTE_COLUMNS,
        col("total_fare").cast("double"),
        difference.alias("fare_difference"),
    )


def route_daily_cumulative_income(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return each route's income per flight date, with a running total."""
    daily_income = (
        _get_metric_rows(offers, days)
        .groupBy(*ROUTE_COLUMNS, "flight_date")
        .agg(*_sum_metrics("income"))
    )
    running_total = F.sum("income").over(
        Window.partitionBy(*ROUTE_COLUMNS).orderBy("flight_date")
    )
    return daily_income.select(
        *ROUTE_COLUMNS,
        "flight_date",
        col("income").cast("double").alias("total_income"),
        running_total.cast("double").alias("cum_total_fare"),
    )


def airport_non_stop_ranking(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Rank starting airports by their share of non-stop offers. Ties get the same rank."""
    airport_totals = (
        _get_metric_rows(offers, days)
        .groupBy("starting_airport")
        .agg(*_sum_metrics("non_stop", "offers"))
    )
    non_stop_count = col("non_stop")
    offer_count = col("offers")
    return airport_totals.select(
        "starting_airport",
        safe_divide(100 * non_stop_count, offer_count).alias("non_stop_percentage"),
        rank()
        .over(Window.orderBy(fraction_sort_key(non_stop_count, offer_count).desc()))
        .alias("airport_rank"),
    )


def offer_route_distance_range(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return each offer's distance with the minimum and maximum for its route."""
    agg_exprs = [
        F.min("fewest_miles").alias("min_travel_distance"),
        F.max("most_miles").alias("max_travel_distance"),
    ]
    distance_ranges = (
        _get_metric_rows(offers, days).groupBy(*ROUTE_COLUMNS).agg(*agg_exprs)
    )
    return join_lookup(
        offers.select(*ROUTE_COLUMNS, "total_travel_distance"),
        distance_ranges,
        ROUTE_COLUMNS,
    )


def monthly_route_max_fare_ranking(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Rank routes within each month by maximum total fare, breaking ties by airport codes."""
    by_route_month = _get_metric_rows(offers, days).groupBy(
        *ROUTE_COLUMNS, month_start("flight_date").alias("first_day")
    )
    max_fares = by_route_month.agg(F.max("highest").alias("highest"))
    rank_window = Window.partitionBy("first_day").orderBy(
        desc("highest"), *ROUTE_COLUMNS
    )
    return max_fares.select(
        *ROUTE_COLUMNS,
        month_label("first_day").alias("month"),
        col("highest").cast("double").alias("max_total_fare"),
        row_number().over(rank_window).alias("fare_rank"),
    )


def offer_running_airport_income(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return each offer with its airport's cumulative income, ordered by date, fare and leg. Ties share a total."""
    order_columns = ["flight_date", "total_fare", "leg_id"]
    fares = offers.select("starting_airport", *order_columns)
    offer_count = None if days is None else days.agg(F.sum("offers")).first()[0]
    running_totals = with_running_total(
        fares,
        ["starting_airport"],
        order_columns,
        "total_fare",
        "cumulative_income",
        row_count=offer_count,
    )
    return running_totals.select(
        "leg_id",
        "starting_airport",
        month_label("flight_date").alias("month"),
        col("total_fare").cast("double"),
        col("cumulative_income").cast("double"),
    )


def airport_monthly_cumulative_income(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return each starting airport's monthly income, with a running total."""
    report = with_cumulative_income(airport_monthly_income(offers, days))
    return report.withColumns(
        {
            name: col(name).cast("double")
            for name in ("total_income", "cumulative_income")
        }
    )


def offer_airport_mean_fare_rank(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return each offer with its airport's mean total fare and its global rank by that mean.

    The rank is 1 plus the offer count of all airports with a lower mean, so only the airports need to be sorted.
    """
    income = col("income")
    offer_count = col("offers")
    airport_totals = (
        _get_metric_rows(offers, days)
        .groupBy("starting_airport")
        .agg(*_sum_metrics("income", "offers"))
    )
    rank_window = Window.orderBy("exact_mean")
    ties_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    airport_ranks = airport_totals.withColumn(
        "exact_mean", fraction_sort_key(to_cents(income), offer_count)
    ).select(
        "starting_airport",
        safe_divide(income, offer_count).alias("cum_avg_total_fare"),
        (
            F.sum(offer_count).over(rank_window)
            - F.sum(offer_count).over(ties_window)
            + 1
        ).alias("airport_rank"),
    )
    return join_lookup(
        offers.select("starting_airport"), airport_ranks, ["starting_airport"]
    )


def airport_monthly_income(
    offers: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return the exact ``total_income`` per starting airport and month."""
    by_airport_month = _get_metric_rows(offers, days).groupBy(
        "starting_airport", month_start("flight_date").alias("month")
    )
    return by_airport_month.agg(F.sum("income").alias("total_income")).withColumn(
        "month", month_label("month")
    )


def with_cumulative_income(monthly_income: DataFrame) -> DataFrame:
    running_total = F.sum("total_income").over(
        Window.partitionBy("starting_airport").orderBy("month")
    )
    return monthly_income.withColumn("cumulative_income", running_total)


REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        route_avg_base_fare,
        route_duration_stats,
        offer_fare_difference,
        route_daily_cumulative_income,
        airport_non_stop_ranking,
        offer_route_distance_range,
        monthly_route_max_fare_ranking,
        offer_running_airport_income,
        airport_monthly_cumulative_income,
        offer_airport_mean_fare_rank,
    )
}

DEFAULT_REPORT = "airport_monthly_cumulative_income"


def validate_report_names(names: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in REPORTS]:
        raise ValueError(
            f"No report is named {', '.join(unknown)}. Choose from: {', '.join(REPORTS)}"
        )


def store_report(
    name: str, offers: DataFrame, store: Store, days: DataFrame | None = None
) -> DataFrame:
    """Overwrite the named report's result table and return the stored rows."""
    validate_report_names([name])
    return replace_and_read(REPORTS[name](offers, days), store.table(name))


def _get_metric_definitions() -> dict[str, tuple[Callable[[str], Column], Column]]:
    """Map each metric name to its aggregate function and per-offer expression."""
    return {
        "offers": (F.sum, lit(1)),
        "non_stop": (F.sum, when(col("is_non_stop"), 1).otherwise(0)),
        "base_income": (F.sum, col("base_fare")),
        "income": (F.sum, col("total_fare")),
        "highest": (F.max, col("total_fare")),
        "minutes": (F.sum, col("travel_duration")),
        "fewest_minutes": (F.min, col("travel_duration")),
        "most_minutes": (F.max, col("travel_duration")),
        "fewest_miles": (F.min, col("total_travel_distance")),
        "most_miles": (F.max, col("total_travel_distance")),
    }


def _get_metric_rows(offers: DataFrame, days: DataFrame | None) -> DataFrame:
    """Return ``days`` if provided, otherwise one metric row per offer. Spark prunes the unused columns."""
    if days is not None:
        return days
    return offers.select(
        *ROUTE_COLUMNS,
        "flight_date",
        *[expr.alias(name) for name, (_, expr) in _get_metric_definitions().items()],
    )


def _sum_metrics(*metrics: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in metrics]


def _mean_per_offer(metric: str) -> Column:
    return safe_divide(F.sum(metric), F.sum("offers"))
