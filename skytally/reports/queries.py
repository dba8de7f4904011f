"""Entry points that run the reports on the tables in a data directory. Stored output goes to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.reports import curated, estimates, flights, income, shopping, trends
from skytally.sinks.folder import create_temp_store
from skytally.sinks.store import replace_and_read
from skytally.sources import tables
from skytally.zones.cleansing import cleanse, quotes


def route_avg_base_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean base fare per route."""
    return _materialize_report(spark, data_dir, "route_avg_base_fare")


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean travel duration per route."""
    return _materialize_report(spark, data_dir, "route_duration_stats")


def offer_fare_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between each offer's fare and its route's mean."""
    return _materialize_report(spark, data_dir, "offer_fare_difference")


def route_daily_cumulative_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's income per flight date, with a running total."""
    return _materialize_report(spark, data_dir, "route_daily_cumulative_income")


def airport_non_stop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank starting airports by their share of non-stop offers."""
    return _materialize_report(spark, data_dir, "airport_non_stop_ranking")


def offer_route_distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's distance with the minimum and maximum for its route."""
    return _materialize_report(spark, data_dir, "offer_route_distance_range")


def monthly_route_max_fare_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes within each month by maximum fare."""
    return _materialize_report(spark, data_dir, "monthly_route_max_fare_ranking")


def offer_running_airport_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with the cumulative income of its starting airport."""
    return _materialize_report(spark, data_dir, "offer_running_airport_income")


def airport_monthly_cumulative_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starting airport's monthly income, with a running total."""
    return _materialize_report(spark, data_dir, "airport_monthly_cumulative_income")


def offer_airport_mean_fare_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers by the mean fare of their starting airport."""
    return _materialize_report(spark, data_dir, "offer_airport_mean_fare_rank")


def cheapest_legs_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three cheapest legs per route and flight date."""
    return shopping.find_cheapest_legs(tables.clean_offers(spark, data_dir))


def fare_duration_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto frontier of fare and travel duration per route and flight date."""
    return shopping.compute_fare_duration_frontier(tables.clean_offers(spark, data_dir))


def cheapest_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest round trip of 2 to 14 days per route and departure date."""
    return shopping.find_cheapest_round_trips(tables.clean_offers(spark, data_dir))


def hidden_city_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connecting tickets that are cheaper than the non-stop fare to their layover airport."""
    return shopping.find_hidden_city_fares(
        tables.clean_offers(spark, data_dir), tables.flight_segments(spark, data_dir)
    )


def fare_by_days_to_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's fares and remaining seats by weeks to departure."""
    return shopping.aggregate_fares_by_weeks_ahead(
        quotes(tables.raw_offers(spark, data_dir))
    )


def leg_fare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's fare history, with one row per period of unchanged fare."""
    return shopping.build_fare_history(quotes(tables.raw_offers(spark, data_dir)))


def route_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's like-for-like fare index by search week."""
    return trends.fare_index(quotes(tables.raw_offers(spark, data_dir)))


def route_seat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seats sold and sales income per route and flight month."""
    return trends.estimate_seat_sales(quotes(tables.raw_offers(spark, data_dir)))


def income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income and growth at route, airport and network level."""
    return income.rollup(tables.clean_offers(spark, data_dir))


def airline_route_income_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's income share and rank per route."""
    return income.compute_airline_shares(
        tables.clean_offers(spark, data_dir), tables.flight_segments(spark, data_dir)
    )


def approx_distinct_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct legs per airport, per month and overall from stored sketches."""
    sketches = estimates.leg_sketches(tables.clean_offers(spark, data_dir))
    return estimates.estimate_distinct_legs(
        replace_and_read(sketches, create_temp_store(spark).table("leg_sketches"))
    )


def approx_route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 fares per route."""
    return estimates.estimate_fare_quantiles(tables.clean_offers(spark, data_dir))


def layover_stats_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute layover durations and problem connection counts per connecting airport and month."""
    return flights.compute_layover_stats(tables.flight_segments(spark, data_dir))


def airplane_type_totals_both_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum flights, minutes and miles per airline and airplane type over both segments."""
    return flights.airplane_type_totals(tables.flight_segments(spark, data_dir))


def airline_peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent flight count per airline and day."""
    return flights.peak_airborne(tables.flight_segments(spark, data_dir))


def refresh_monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw offers into the stored monthly income. The merge is idempotent, so the replay is a no-op."""
    report = income.MonthlyIncomeReport(create_temp_store(spark))
    report.start_from(tables.clean_offers(spark, data_dir))
    new_offers = cleanse(tables.raw_offers(spark, data_dir))
    report.add(new_offers, "raw_offers")
    report.add(new_offers, "raw_offers")
    return report.read()


def _materialize_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return curated.store_report(
        name, tables.clean_offers(spark, data_dir), create_temp_store(spark)
    )
