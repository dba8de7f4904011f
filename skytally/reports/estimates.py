"""Approximate aggregations using sketches: bounded-size summaries that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from skytally.functions.times import month_label, month_start
from skytally.schemas import MONEY_TYPE, ROUTE_COLUMNS

# 2^13 registers: about 4 KB per sketch, with a standard error of 1.2%.
LEG_SKETCH_BITS = 13

# About 50 KB per sketch, with a rank error of 0.14% at 99% confidence; exact up to this many offers.
_FARE_SKETCH_SIZE = 2048

_FARE_QUANTILES = {
    "fare_p10": 0.10,
    "fare_p50": 0.50,
    "fare_p90": 0.90,
    "fare_p99": 0.99,
}


def leg_sketches(offers: DataFrame) -> DataFrame:
    """Return the offer count and a storable HyperLogLog sketch of leg IDs per starting airport and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = offers.groupBy(
        "starting_airport", month_start("flight_date").alias("month")
    ).agg(
        count("*").alias("offers"),
        hll_sketch_agg(xxhash64("leg_id"), LEG_SKETCH_BITS).alias("legs"),
    )
    return sketches.withColumn("month", month_label("month"))


def estimate_distinct_legs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct legs per airport and month from ``leg_sketches`` alone. Null keys mark rolled-up totals."""
    agg_exprs = [
        coalesce(F.sum("offers"), lit(0)).alias("offers"),
        hll_sketch_estimate(hll_union_agg("legs")).alias("approx_legs"),
    ]
    grouping_sets = [["starting_airport", "month"], ["starting_airport"], ["month"]]
    grand_total = sketches.agg(*agg_exprs)
    return (
        sketches.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*agg_exprs)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def estimate_fare_quantiles(offers: DataFrame) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 fares per route using a KLL sketch.

    The sketch holds integer cents, so every estimate is a fare that occurs on the route.
    """
    fare_in_cents = (col("total_fare") * 100).cast("long")
    sketch = kll_sketch_agg_bigint(fare_in_cents, _FARE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit(list(_FARE_QUANTILES.values()))
    )
    route_quantiles = offers.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("offers"), quantiles.alias("levels")
    )
    fare_columns = [
        (col("levels")[index].cast("decimal(20,0)") / 100).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(_FARE_QUANTILES)
    ]
    return route_quantiles.select(*ROUTE_COLUMNS, "offers", *fare_columns)
