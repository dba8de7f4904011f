"""A table of each leg's latest offer, updated incrementally with each delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date, when
from pyspark.sql.types import StructType

from skytally.schemas import MONEY_TYPE
from skytally.sinks.store import PartitionLayout, Store
from skytally.zones.cleansing import quotes

LATEST_OFFERS_SCHEMA = (
    StructType()
    .add("leg_id", "string")
    .add("search_date", "date")
    .add("total_fare", MONEY_TYPE)
    .add("seats_remaining", "integer")
    .add("merge_action", "string")
)

_NULL_DATE_AGE = 2**31 - 1


class LatestOffers:
    """The latest offer per leg. ``merge_action`` records whether merges ``inserted``, ``updated`` or ``kept`` the row.

    Offers are ranked by latest search date, then lowest fare, then fewest seats. This is a total order, so merges
    are idempotent, and late or split deliveries produce the same result.
    """

    def __init__(self, store: Store, name: str = "latest_offers"):
        self._table = store.keyed(name, ["leg_id"], PartitionLayout(is_large=True))

    def start_from(self, offers: DataFrame) -> None:
        """Initialize the table from clean offers. They have no search date, so any incoming quote takes precedence."""
        undated = offers.withColumn("search_date", lit(None).cast("date"))
        self._table.replace(
            _get_latest_per_leg(undated).withColumn("merge_action", lit("kept"))
        )

    def merge(self, raw_delivery: DataFrame) -> None:
        """Cleanse a delivery and upsert the legs that are new or whose incoming offer outranks the stored one."""
        stored = self.read().select(
            "leg_id",
            _build_precedence_key().alias("stored"),
            col("merge_action").alias("so_far"),
        )
        is_new = col("so_far").isNull()
        action = when(is_new | (col("so_far") == "inserted"), "inserted").otherwise(
            "updated"
        )
        self._table.upsert(
            _get_latest_per_leg(quotes(raw_delivery))
            .join(stored, "leg_id", "left")
            .filter(is_new | (_build_precedence_key() < col("stored")))
            .withColumn("merge_action", action)
            .select(*LATEST_OFFERS_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        return self._table.read(LATEST_OFFERS_SCHEMA)


def _build_precedence_key() -> Column:
    age = coalesce(-unix_date("search_date"), lit(_NULL_DATE_AGE))
    return struct(age.alias("age"), "total_fare", "seats_remaining", "search_date")


def _get_latest_per_leg(quotes_df: DataFrame) -> DataFrame:
    latest = quotes_df.groupBy("leg_id").agg(
        F.min(_build_precedence_key()).alias("best")
    )
    return latest.select(
        "leg_id", "best.search_date", "best.total_fare", "best.seats_remaining"
    )
