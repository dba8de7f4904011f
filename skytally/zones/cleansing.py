"""Cleanse raw strings into complete, typed offers. Requires no shuffle and also supports streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, trim

from skytally.functions import parsing
from skytally.operators.projection import select_once
from skytally.schemas import CLEAN_OFFERS_SCHEMA
from skytally.storage import check_no_overlap
from skytally.zones.formats import CleanZone, RawZone

# Parser for each raw column, applied after trimming. Unlisted columns are kept verbatim.
_PARSERS = {
    "search_date": parsing.read_date,
    "flight_date": parsing.read_date,
    "travel_duration": parsing.read_duration,
    "elapsed_days": parsing.read_truncated,
    "is_non_stop": parsing.read_boolean,
    "base_fare": parsing.read_money,
    "total_fare": parsing.read_money,
    "seats_remaining": parsing.read_truncated,
    "total_travel_distance": parsing.read_truncated,
}


def parse_column(name: str) -> Column:
    """Parse a raw column, returning null for missing or unparseable values."""
    if name in _PARSERS:
        return _PARSERS[name](trim(name))
    return nullif(col(name), lit(""))


def is_missing(name: str) -> Column:
    return col(name).isNull() | (col(name) == "")


def parse_offers(
    raw_offers: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse every raw row into the clean zone's schema, with nulls for missing or unparseable values."""
    return select_once(
        raw_offers,
        [],
        {name: parse_column(name) for name in CLEAN_OFFERS_SCHEMA.names}
        | dict(extra_columns or {}),
    )


def cleanse(raw_offers: DataFrame, strict_durations: bool = False) -> DataFrame:
    """Return typed offers whose eleven required values are all present and parseable. Duplicates are kept.

    With ``strict_durations``, a duration must specify both hours and minutes, so an offer with ``PT2H`` is dropped.
    """
    overrides = (
        {"travel_duration": parsing.read_strict_duration(trim("travel_duration"))}
        if strict_durations
        else {}
    )
    return parse_offers(raw_offers, overrides).dropna()


def cleanse_with_search_dates(raw_offers: DataFrame) -> DataFrame:
    """Return the cleansed offers with their ``search_date``, which is null if it can't be parsed."""
    return parse_offers(
        raw_offers, {"search_date": parse_column("search_date")}
    ).dropna(subset=CLEAN_OFFERS_SCHEMA.names)


def quotes(raw_offers: DataFrame) -> DataFrame:
    """Return the cleansed offers with a non-null ``search_date``."""
    return cleanse_with_search_dates(raw_offers).filter(col("search_date").isNotNull())


def get_daily_lowest_fares(quotes_df: DataFrame) -> DataFrame:
    """Return the lowest ``total_fare`` per leg and search date."""
    return quotes_df.groupBy("leg_id", "search_date").agg(
        F.min("total_fare").alias("total_fare")
    )


def cleanse_zone(
    raw_zone: RawZone, clean_zone: CleanZone, strict_durations: bool = False
) -> None:
    """Overwrite the clean zone with the valid offers from the raw zone."""
    check_no_overlap(raw_zone.spark, raw_zone.path, clean_zone.path)
    clean_zone.replace(cleanse(raw_zone.read(), strict_durations))
