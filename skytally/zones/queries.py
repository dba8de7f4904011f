"""Run the zone jobs on the tables in a data directory. Any output tables are written to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.sinks.folder import create_temp_store
from skytally.sinks.store import replace_and_read
from skytally.sources import tables
from skytally.storage import create_temp_dir, materialize
from skytally.zones import (
    cleansing,
    exports,
    itineraries,
    plausibility,
    quality,
    spellings,
)
from skytally.zones.latest_offers import LatestOffers
from skytally.zones.star_schema import OfferStarSchema


def parse_travel_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct duration string in the raw offers, both leniently and strictly."""
    return quality.profile_durations(tables.raw_offers(spark, data_dir))


def profile_raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values per raw column."""
    return quality.profile_columns(tables.raw_offers(spark, data_dir))


def implausible_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly count and total income of clean offers that violate each plausibility rule."""
    return plausibility.count_rule_violations(tables.clean_offers(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare drift between the raw offers and the clean zone, per airport and month."""
    delivered = cleansing.cleanse(tables.raw_offers(spark, data_dir))
    return plausibility.drift(tables.clean_offers(spark, data_dir), delivered)


def deduplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean zone's distinct offers with their occurrence counts."""
    distinct_offers = exports.compact_offers(tables.clean_offers(spark, data_dir))
    return replace_and_read(
        distinct_offers, create_temp_store(spark).table("compacted_offers")
    )


def export_sorted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean zone in browsing order, with row numbers."""
    sorted_offers = exports.in_browsing_order(tables.clean_offers(spark, data_dir))
    return replace_and_read(
        sorted_offers, create_temp_store(spark).table("sorted_offers")
    )


def sample_offers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample that covers every route."""
    return exports.sample_by_route(tables.clean_offers(spark, data_dir))


def upsert_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw offers into a table initialized from the clean offers, and return each leg's latest offer."""
    latest = LatestOffers(create_temp_store(spark))
    latest.start_from(tables.clean_offers(spark, data_dir))
    latest.merge(tables.raw_offers(spark, data_dir))
    return latest.read()


def load_offer_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean and then the raw offers into a star schema, and return each leg's keys, offers and income."""
    star_schema = OfferStarSchema(create_temp_store(spark))
    star_schema.load(tables.clean_offers(spark, data_dir), "clean_offers")
    star_schema.load(
        materialize(cleansing.cleanse(tables.raw_offers(spark, data_dir))), "raw_offers"
    )
    return star_schema.legs()


def split_offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each leg's flights and layovers from the segment time lists in the raw offers."""
    return itineraries.explode_leg_segments(tables.raw_offers(spark, data_dir))


def standardize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of an airport, airline or aircraft type to its canonical form."""
    return spellings.find_canonical_spellings(
        tables.clean_offers(spark, data_dir), tables.flight_segments(spark, data_dir)
    )
