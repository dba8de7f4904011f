"""Compare sketch estimates with exact results on edge-case rows and groups that far exceed the sketch size."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, date_add, lit

from skytally.reports import estimates
from skytally.schemas import CLEAN_OFFERS_SCHEMA, MONEY_TYPE, ROUTE_COLUMNS
from skytally.sources import tables
from tests.building import offer
from tests.comparing import collect_sorted_rows


@pytest.fixture
def offers(spark, odd_data):
    row_id = col("id")
    overrides = {
        "leg_id": (row_id % 40_001).cast("string"),
        "flight_date": date_add(
            lit("2023-01-01").cast("date"), (row_id % 80).cast("int")
        ),
        "total_fare": (row_id * row_id % 99_991 / 100).cast(MONEY_TYPE),
    }
    defaults = {
        name: lit(value).cast(CLEAN_OFFERS_SCHEMA[name].dataType)
        for name, value in offer().items()
    }
    hot_route_df = spark.range(100_000).withColumns(defaults | overrides).drop("id")
    return tables.clean_offers(spark, odd_data).unionByName(hot_route_df)


def test_distinct_leg_estimates_are_within_five_percent_at_every_grouping_level(offers):
    legs_by_group = defaultdict(list)
    for airport, flight_date, leg_id in collect_sorted_rows(
        offers.select("starting_airport", "flight_date", "leg_id")
    ):
        month = flight_date.isoformat()[:7]
        for group in ((airport, month), (airport, None), (None, month), (None, None)):
            legs_by_group[group].append(leg_id)

    estimate_rows = collect_sorted_rows(
        estimates.estimate_distinct_legs(estimates.leg_sketches(offers))
    )
    assert len(estimate_rows) == len(legs_by_group)
    for airport, month, count, estimate in estimate_rows:
        assert count == len(legs_by_group[airport, month])
        assert estimate == pytest.approx(
            len(set(legs_by_group[airport, month])), rel=0.05
        )


def test_fare_quantiles_are_observed_route_fares_within_rank_tolerance(offers):
    fares_by_route = defaultdict(list)
    for *route, fare in collect_sorted_rows(
        offers.select(*ROUTE_COLUMNS, "total_fare")
    ):
        fares_by_route[tuple(route)].append(fare)

    estimate_rows = collect_sorted_rows(estimates.estimate_fare_quantiles(offers))
    assert len(estimate_rows) == len(fares_by_route)
    for origin, destination, count, *quantiles in estimate_rows:
        sorted_fares = fares_by_route[origin, destination]
        rank_tolerance = 0.005 * count + 1
        assert count == len(sorted_fares)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.10, 0.50, 0.90, 0.99), quantiles):
            min_rank = bisect_left(sorted_fares, quantile) + 1
            max_rank = bisect_right(sorted_fares, quantile)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )
