"""Fit and score the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.models import distances, fares, flight_times, forecasts, markets
from skytally.sources import tables
from skytally.zones.cleansing import quotes, cleanse_with_search_dates


def predict_total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fare of each offer on the latest 28 flight dates."""
    return fares.predict_fares(
        cleanse_with_search_dates(tables.raw_offers(spark, data_dir))
    )


def predict_fare_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a leg's fare is higher at its next search."""
    return fares.predict_rise_probabilities(quotes(tables.raw_offers(spark, data_dir)))


def impute_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing travel distances and predict a holdout set of known ones for validation."""
    return distances.impute_distances(tables.raw_offers(spark, data_dir))


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five market types by fare, duration, distance and non-stop percentage."""
    return markets.cluster_routes(tables.clean_offers(spark, data_dir))


def forecast_airport_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's forecast and actual daily income for the latest two weeks."""
    return forecasts.airport_income_forecast(tables.clean_offers(spark, data_dir))


def fit_flight_time_by_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed overhead (intercept) and minutes per mile (slope) for each airplane type."""
    return flight_times.fit_flight_time_regressions(
        tables.flight_segments(spark, data_dir)
    )
