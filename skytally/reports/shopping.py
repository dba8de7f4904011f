"""Fare shopping reports: ticket comparisons, fares by booking lead time and fare history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    floor,
    inline,
    lag,
    lead,
    lit,
    rank,
    row_number,
    struct,
    unix_date,
    when,
)

from skytally.functions.exact import to_cents, fraction_sort_key, mean, safe_divide
from skytally.functions.parsing import null_if_missing
from skytally.network.timetable import get_latest_non_null
from skytally.operators.salting import is_hot_key
from skytally.schemas import ROUTE_COLUMNS
from skytally.zones.cleansing import get_daily_lowest_fares

_ROUTE_DAY_KEY = [*ROUTE_COLUMNS, "flight_date"]


def find_cheapest_legs(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Find the ``top_n`` cheapest legs per route and flight date, using each leg's cheapest, then fastest, offer."""
    best_offers = (
        offers.filter(col("total_fare") > 0)
        .groupBy("leg_id", *_ROUTE_DAY_KEY)
        .agg(F.min(struct("total_fare", "travel_duration")).alias("best"))
        .select(*_ROUTE_DAY_KEY, "leg_id", "best.*")
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows even for a hot key.
    price_rank = row_number().over(
        Window.partitionBy(*_ROUTE_DAY_KEY).orderBy(
            "total_fare", "travel_duration", "leg_id"
        )
    )
    ranked = best_offers.select(
        *_ROUTE_DAY_KEY,
        price_rank.alias("price_rank"),
        "leg_id",
        "total_fare",
        "travel_duration",
    )
    return ranked.filter(col("price_rank") <= top_n)


def compute_fare_duration_frontier(offers: DataFrame) -> DataFrame:
    """Compute the Pareto frontier of fare and travel duration per route and flight date."""
    point_keys = [*_ROUTE_DAY_KEY, "travel_duration", "total_fare"]
    agg_exprs = [count("*").alias("offers"), F.min("leg_id").alias("leg_id")]
    valid_offers = offers.filter(
        (col("total_fare") > 0) & (col("travel_duration") > 0)
    ).select(*point_keys, "leg_id")
    # Ranking would send all of a point's offers to one task, so hot keys use map-side aggregation instead.
    is_hot = is_hot_key(valid_offers, point_keys)
    hot_points = valid_offers.filter(is_hot).groupBy(*point_keys).agg(*agg_exprs)
    # Only the cheapest offers for each duration can be Pareto-optimal. Spark also applies this filter before the
    # shuffle, and the final window sees about one row per minute of duration.
    fare_rank = rank().over(
        Window.partitionBy(*_ROUTE_DAY_KEY, "travel_duration").orderBy("total_fare")
    )
    ranked = valid_offers.filter(~is_hot).withColumn("place", fare_rank)
    candidates = (
        ranked.filter(col("place") == 1)
        .groupBy(*point_keys)
        .agg(*agg_exprs)
        .union(hot_points)
    )

    duration_window = Window.partitionBy(*_ROUTE_DAY_KEY).orderBy(
        "travel_duration", "total_fare"
    )
    min_preceding_fare = col("to_beat")
    return (
        candidates.withColumn(
            "to_beat",
            F.min("total_fare").over(
                duration_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(min_preceding_fare.isNull() | (col("total_fare") < min_preceding_fare))
        .drop("to_beat")
    )


def find_cheapest_round_trips(
    offers: DataFrame, min_stay_days: int = 2, max_stay_days: int = 14
) -> DataFrame:
    """Find the cheapest round trip per route and departure date with a stay length in the given range.

    Each daily minimum fare is emitted twice: as an outbound fare for its own route and as a return fare for the
    reverse route. A range window over the route's dates then finds the cheapest return without a self-join.
    """
    origin = col("starting_airport")
    destination = col("destination_airport")
    daily_fares = (
        offers.filter((col("total_fare") > 0) & (origin != destination))
        .groupBy(*_ROUTE_DAY_KEY)
        .agg(F.min("total_fare").alias("fare"))
    )
    outbound = struct(origin, destination, lit(False).alias("is_return"))
    inbound = struct(
        destination.alias(ROUTE_COLUMNS[0]),
        origin.alias(ROUTE_COLUMNS[1]),
        lit(True).alias("is_return"),
    )
    bidirectional_fares = daily_fares.select(
        inline(array(outbound, inbound)),
        "flight_date",
        "fare",
        unix_date("flight_date").alias("day_no"),
    )
    stay_window = (
        Window.partitionBy(*ROUTE_COLUMNS)
        .orderBy("day_no")
        .rangeBetween(min_stay_days, max_stay_days)
    )
    return_option = when(col("is_return"), struct("fare", "flight_date"))
    return (
        bidirectional_fares.withColumns(
            {
                "best": F.min(return_option).over(stay_window),
                "options": count(return_option).over(stay_window),
            }
        )
        .filter(~col("is_return") & (col("options") > 0))
        .select(
            *_ROUTE_DAY_KEY,
            col("best.flight_date").alias("return_date"),
            col("fare").alias("outbound_fare"),
            col("best.fare").alias("return_fare"),
            (col("fare") + col("best.fare")).alias("round_trip_fare"),
            col("options").cast("int").alias("return_options"),
        )
    )


def find_hidden_city_fares(offers: DataFrame, segments: DataFrame) -> DataFrame:
    """Find routes and dates where a ticket connecting through the destination is cheaper than the non-stop fare.

    Returns the cheapest such ticket, with its final destination in ``ticketed_to``. A leg's layover airport comes
    from its latest revision that has a second segment.
    """
    connections = segments.filter(
        null_if_missing("second_segment_arrival_airport_code").isNotNull()
    )
    valid_offers = offers.filter(col("total_fare") > 0)
    leg_fares = (
        valid_offers.filter(~col("is_non_stop"))
        .groupBy("leg_id", *_ROUTE_DAY_KEY)
        .agg(F.min("total_fare").alias("fare"))
    )
    ticket = struct(
        col("fare").alias("through_fare"),
        "leg_id",
        col(ROUTE_COLUMNS[1]).alias("ticketed_to"),
    )
    through_fares = (
        leg_fares.join(
            get_latest_non_null(
                connections, "first_segment_arrival_airport_code", "stop"
            ),
            "leg_id",
        )
        .filter(col("stop") != col(ROUTE_COLUMNS[1]))
        .groupBy(ROUTE_COLUMNS[0], col("stop").alias(ROUTE_COLUMNS[1]), "flight_date")
        .agg(F.min(ticket).alias("ticket"))
    )
    non_stop_fares = (
        valid_offers.filter("is_non_stop")
        .groupBy(*_ROUTE_DAY_KEY)
        .agg(F.min("total_fare").alias("non_stop_fare"))
    )
    saving = (col("non_stop_fare") - col("ticket.through_fare")).alias("saving")
    comparison = non_stop_fares.join(through_fares, _ROUTE_DAY_KEY).select(
        *_ROUTE_DAY_KEY, "non_stop_fare", "ticket.*", saving
    )
    return comparison.filter(col("saving") > 0)


def aggregate_fares_by_weeks_ahead(quotes: DataFrame) -> DataFrame:
    """Aggregate fares and remaining seats by route and whole weeks to departure, flagging each route's cheapest week."""
    days_ahead = datediff("flight_date", "search_date")
    weekly_stats = (
        quotes.filter((col("total_fare") > 0) & (days_ahead >= 0))
        .groupBy(*ROUTE_COLUMNS, floor(days_ahead / 7).cast("int").alias("weeks_ahead"))
        .agg(
            count("*").alias("offers"),
            F.min("total_fare").alias("min_total_fare"),
            F.sum("total_fare").alias("income"),
            mean("seats_remaining").alias("avg_seats_remaining"),
        )
    )
    income = col("income")
    offer_count = col("offers")
    rank_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy(
        fraction_sort_key(to_cents(income), offer_count), "weeks_ahead"
    )
    return weekly_stats.select(
        *ROUTE_COLUMNS,
        "weeks_ahead",
        "offers",
        "min_total_fare",
        safe_divide(income, offer_count).alias("avg_total_fare"),
        "avg_seats_remaining",
        (row_number().over(rank_window) == 1).alias("is_best_week"),
    )


def build_fare_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 fare history per leg. ``valid_to`` is the next period's start, or null for the current one.

    The windows process one row per leg and search date, regardless of how often the leg was quoted.
    """
    leg_window = Window.partitionBy("leg_id").orderBy("search_date")
    unbounded_window = leg_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_fares = get_daily_lowest_fares(quotes).withColumns(
        {
            "previous_fare": lag("total_fare").over(leg_window),
            "day_no": row_number().over(leg_window),
            "day_count": count("*").over(unbounded_window),
        }
    )
    next_change_day_no = coalesce(lead("day_no").over(leg_window), col("day_count") + 1)
    return daily_fares.filter(
        ~col("total_fare").eqNullSafe(col("previous_fare"))
    ).select(
        "leg_id",
        col("search_date").alias("valid_from"),
        lead("search_date").over(leg_window).alias("valid_to"),
        "total_fare",
        "previous_fare",
        (next_change_day_no - col("day_no")).cast("int").alias("search_days"),
    )
