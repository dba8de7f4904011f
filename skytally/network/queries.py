"""Network analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.network import connections, journeys, structure
from skytally.sources import tables


def onward_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feasible onward connections and their destinations for each flight."""
    return connections.onward_connections(tables.flight_segments(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at each airport from the busiest airport, per departure date."""
    return journeys.earliest_arrivals(tables.flight_segments(spark, data_dir))


def cheapest_ticket_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest ticket chain for each airport pair and month."""
    return structure.find_cheapest_ticket_chains(tables.clean_offers(spark, data_dir))


def airport_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's hub score (PageRank) in the monthly route network."""
    return structure.compute_hub_scores(tables.clean_offers(spark, data_dir))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each airline's weekly route network."""
    return structure.find_airline_components(tables.flight_segments(spark, data_dir))
