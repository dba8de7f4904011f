"""Star schema of offers: a fact table plus airport, route and leg dimensions with stable surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.types import StructType

from skytally.operators.lookup import join_lookup
from skytally.operators.ordered import with_global_row_number
from skytally.schemas import CLEAN_OFFERS_SCHEMA, ROUTE_COLUMNS
from skytally.sinks.store import Store
from skytally.storage import checkpoint_df

_LEG_NATURAL_KEY = ["leg_id", "flight_date", "route_key"]
_AIRPORT_KEYS = [f"{airport_col}_key" for airport_col in ROUTE_COLUMNS]
_MEASURES = [
    field
    for field in CLEAN_OFFERS_SCHEMA
    if field.name not in (*_LEG_NATURAL_KEY, *ROUTE_COLUMNS)
]

_TABLE_SCHEMAS = {
    "dim_airport": StructType().add("airport_key", "long").add("airport", "string"),
    "dim_route": StructType()
    .add("route_key", "long")
    .add(_AIRPORT_KEYS[0], "long")
    .add(_AIRPORT_KEYS[1], "long"),
    "dim_leg": StructType()
    .add("leg_key", "long")
    .add(_LEG_NATURAL_KEY[0], "string")
    .add(_LEG_NATURAL_KEY[1], "date")
    .add(_LEG_NATURAL_KEY[2], "long"),
    "fact_offer": StructType([*_MEASURES]).add("leg_key", "long"),
    "finished_loads": StructType().add("delivery", "string"),
}


@dataclass(frozen=True)
class OfferStarSchema:
    """Append-only star schema. Each load adds one batch, numbered from 1, to every table.

    A load is committed once it is recorded in ``finished_loads``. The next load overwrites any partial
    output of a failed one.
    """

    store: Store

    def load(self, offers: DataFrame, delivery: str) -> bool:
        """Append cleaned offers without deduplicating. Skip and return False if ``delivery`` is already loaded."""
        committed_loads = dict(self._table("finished_loads").collect())
        if delivery in committed_loads:
            return False
        batch_id = len(committed_loads) + 1

        routes = checkpoint_df(offers.select(*ROUTE_COLUMNS).distinct())
        airports = self._keyed(
            "dim_airport",
            routes.select(explode(array(*ROUTE_COLUMNS)).alias("airport")),
            batch_id,
        )
        for airport_col in ROUTE_COLUMNS:
            routes = join_lookup(
                routes, airports.toDF(f"{airport_col}_key", airport_col), [airport_col]
            )
        routes = routes.join(
            self._keyed("dim_route", routes.select(*_AIRPORT_KEYS), batch_id),
            _AIRPORT_KEYS,
        )
        keyed_offers = join_lookup(
            offers, routes.select(*ROUTE_COLUMNS, "route_key"), ROUTE_COLUMNS
        )
        facts = join_lookup(
            keyed_offers,
            self._keyed("dim_leg", keyed_offers.select(*_LEG_NATURAL_KEY), batch_id),
            _LEG_NATURAL_KEY,
        )

        self._append("fact_offer", facts, batch_id)
        self._append(
            "finished_loads",
            offers.sparkSession.range(1).withColumn("delivery", lit(delivery)),
            batch_id,
        )
        return True

    def legs(self) -> DataFrame:
        """Return each leg with its keys, the load that inserted it (``first_load``), offer count and total income."""
        last_batch_id = self._table("finished_loads").count()
        airports, routes, legs, facts = (
            self._table(name).filter(col("batch_id") <= last_batch_id)
            for name in _TABLE_SCHEMAS
            if name != "finished_loads"
        )
        totals = facts.groupBy("leg_key").agg(
            count("*").alias("offers"),
            F.sum("total_fare").cast("double").alias("total_income"),
        )
        for airport_col in ROUTE_COLUMNS:
            routes = join_lookup(
                routes,
                airports.drop("batch_id").toDF(f"{airport_col}_key", airport_col),
                [f"{airport_col}_key"],
            )
        enriched_legs = join_lookup(legs, routes.drop("batch_id"), ["route_key"]).join(
            totals, "leg_key"
        )
        key_cols = ["leg_key", "route_key", *_AIRPORT_KEYS]
        first_load = col("batch_id").cast("int").alias("first_load")
        return enriched_legs.select(
            "leg_id",
            "flight_date",
            *ROUTE_COLUMNS,
            *key_cols,
            first_load,
            "offers",
            "total_income",
        )

    def _keyed(self, dimension: str, members: DataFrame, batch_id: int) -> DataFrame:
        """Insert new members with the next available surrogate keys and return the full dimension."""
        surrogate_key = _TABLE_SCHEMAS[dimension].names[0]
        existing_members = self._table(dimension).filter(col("batch_id") < batch_id)
        new_members = with_global_row_number(
            _find_new_members(members, existing_members, members.columns),
            members.columns,
            surrogate_key,
        )
        self._append(
            dimension,
            new_members.withColumn(
                surrogate_key, col(surrogate_key) + existing_members.count()
            ),
            batch_id,
        )
        return self._table(dimension).drop("batch_id")

    def _table(self, name: str) -> DataFrame:
        return self.store.log(name).read(
            StructType([*_TABLE_SCHEMAS[name]]).add("batch_id", "long")
        )

    def _append(self, name: str, df: DataFrame, batch_id: int) -> None:
        self.store.log(name).append(df.select(*_TABLE_SCHEMAS[name].names), batch_id)


def _find_new_members(
    members: DataFrame, existing_members: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    return checkpoint_df(
        members.distinct().join(existing_members, list(natural_key), "anti")
    )
