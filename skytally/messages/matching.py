"""Match flight data to ticket offers by leg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lit, when

from skytally.functions.parsing import null_if_missing
from skytally.functions.times import utc_date
from skytally.messages.codec import decode
from skytally.operators.as_of import join_as_of
from skytally.schemas import MESSAGE_KEY, ROUTE_COLUMNS
from skytally.zones.cleansing import get_daily_lowest_fares


def last_known_fares(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each message to its leg's fare on the last search date before it was sent, with the quote's age in days."""
    decoded = decode(messages, ["leg_id"], keep=[*MESSAGE_KEY, "sent_at"])
    message_legs = decoded.select(
        *MESSAGE_KEY, "leg_id", utc_date("sent_at").alias("sent_day")
    )
    with_fares = join_as_of(
        message_legs,
        get_daily_lowest_fares(quotes),
        "leg_id",
        "sent_day",
        "search_date",
    )
    quote_age = datediff("sent_day", "search_date")
    return with_fares.select(
        *MESSAGE_KEY,
        "leg_id",
        "search_date",
        "total_fare",
        quote_age.alias("quote_age_days")
    )


def reconcile_legs(offers: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each leg a reconciliation ``status``, flagging legs that the layover join would drop or misreport.

    The status is the first match among ``offers_only``, ``segments_only``, ``route_conflict``, ``stops_conflict``
    and ``consistent``. The tables are unioned and aggregated rather than joined, so duplicate keys can't fan out.
    """
    second_arrival = null_if_missing("second_segment_arrival_airport_code")
    segment_legs = segments.select(
        null_if_missing("leg_id").alias("leg_id"),
        null_if_missing("first_segment_departure_airport_code").alias(
            "starting_airport"
        ),
        coalesce(
            second_arrival, null_if_missing("first_segment_arrival_airport_code")
        ).alias("destination_airport"),
        second_arrival.isNull().alias("is_non_stop"),
        lit(False).alias("is_offer"),
    )
    offer_legs = offers.select(
        "leg_id", *ROUTE_COLUMNS, "is_non_stop", lit(True).alias("is_offer")
    )
    offer_rows = count_if("is_offer")
    segment_rows = count_if(~col("is_offer"))
    status = (
        when(segment_rows == 0, "offers_only")
        .when(offer_rows == 0, "segments_only")
        .when(
            _has_multiple_values("starting_airport")
            | _has_multiple_values("destination_airport"),
            "route_conflict",
        )
        .when(_has_multiple_values("is_non_stop"), "stops_conflict")
        .otherwise("consistent")
    )
    grouped_legs = offer_legs.unionByName(segment_legs.dropna(subset="leg_id")).groupBy(
        "leg_id"
    )
    return grouped_legs.agg(
        offer_rows.alias("offer_rows"),
        segment_rows.alias("segment_rows"),
        status.alias("status"),
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
