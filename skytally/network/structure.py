"""Route network structure: cheapest ticket chains, hub scores, and connected components per airline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, trunc

from skytally.functions.exact import to_cents
from skytally.functions.times import month_label, month_start, utc_date
from skytally.network.timetable import unpivot_segments
from skytally.operators.graphs.components import connected_components
from skytally.operators.graphs.pagerank import pagerank
from skytally.operators.graphs.paths import find_shortest_paths
from skytally.storage import checkpoint_df


def find_cheapest_ticket_chains(offers: DataFrame) -> DataFrame:
    """Find the cheapest chain of separate tickets for each airport pair and month, along with the direct fare.

    Each route is weighted by its lowest positive fare of the month; flight dates and times are ignored.
    """
    edges = _build_monthly_route_edges(
        offers.filter(col("total_fare") > 0), to_cents(F.min("total_fare"))
    )
    chains = find_shortest_paths(edges, ["month"]).join(
        edges, ["month", "src", "dst"], "left"
    )
    return chains.select(
        "month",
        col("src").alias("starting_airport"),
        col("dst").alias("destination_airport"),
        (col("cost") / 100).cast("double").alias("cheapest_fare"),
        col("hops").alias("tickets"),
        (col("weight") / 100).cast("double").alias("direct_fare"),
    )


def compute_hub_scores(offers: DataFrame) -> DataFrame:
    """Compute each airport's monthly PageRank, weighting routes by their number of distinct legs."""
    scores = pagerank(
        _build_monthly_route_edges(offers, count_distinct("leg_id")), ["month"]
    )
    return scores.withColumnsRenamed({"node": "airport", "score": "hub_score"})


def find_airline_components(segments: DataFrame) -> DataFrame:
    """Find the connected components of each airline's weekly route network."""
    flights = unpivot_segments(segments).dropna(
        subset=["airline_name", "from_airport", "to_airport", "departure_time"]
    )
    edges = flights.select(
        "airline_name",
        trunc(utc_date("departure_time"), "week").alias("week_start"),
        least("from_airport", "to_airport").alias("src"),
        greatest("from_airport", "to_airport").alias("dst"),
    )
    components = connected_components(
        checkpoint_df(edges.distinct()), ["airline_name", "week_start"]
    )
    return components.withColumnRenamed("node", "airport")


def _build_monthly_route_edges(offers: DataFrame, weight: Column) -> DataFrame:
    """Build one edge per route and month, excluding self-loops. ``weight`` is an aggregate expression."""
    src = col("starting_airport")
    dst = col("destination_airport")
    month = month_start("flight_date").alias("month")
    routes = offers.filter(src != dst).groupBy(
        month, src.alias("src"), dst.alias("dst")
    )
    return checkpoint_df(
        routes.agg(weight.alias("weight")).withColumn("month", month_label("month"))
    )
