"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from skytally.messages.codec import decode, encode
from skytally.network.connections import onward_connections
from skytally.reports import curated, shopping
from skytally.sources import tables
from skytally.zones.cleansing import cleanse
from tests.inspecting import get_query_plan

# The JVM does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def offers(spark, small_data):
    return tables.clean_offers(spark, small_data)


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", curated.REPORTS)
def test_report_scans_are_pruned_to_at_most_four_columns(offers, name):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(curated.REPORTS[name](offers))
    )
    assert read_schemas and all(schema.count(":") <= 4 for schema in read_schemas)


@pytest.mark.parametrize(
    "name",
    [
        "offer_fare_difference",
        "offer_route_distance_range",
        "offer_airport_mean_fare_rank",
    ],
)
def test_aggregates_are_joined_without_shuffling_offers(offers, name):
    assert not {"Exchange", "Window", "Sort"} & set(
        get_plan_operators(curated.REPORTS[name](offers))
    )


def test_running_income_shuffles_offers_once(offers):
    shuffles = re.findall(
        r"\) Exchange\nInput.*",
        get_query_plan(curated.offer_running_airport_income(offers)),
    )
    assert sum("leg_id" in shuffle for shuffle in shuffles) == 1


def test_cheapest_legs_pushes_down_filter_and_limits_before_shuffle(offers):
    plan = get_query_plan(shopping.find_cheapest_legs(offers))
    assert "GreaterThan(total_fare,0.00)" in plan
    assert "row_number(), 3, Partial" in plan


def test_frontier_prunes_higher_fares_before_first_of_two_shuffles(offers):
    frontier_df = shopping.compute_fare_duration_frontier(offers)
    assert "rank(total_fare), 1, Partial" in re.sub(
        r"#\d+", "", get_query_plan(frontier_df)
    )
    assert get_plan_operators(frontier_df).count("Exchange") == 2


def test_connections_and_round_trips_avoid_joins(spark, small_data, offers):
    for df in (
        onward_connections(tables.flight_segments(spark, small_data)),
        shopping.find_cheapest_round_trips(offers),
    ):
        assert not [
            operator
            for operator in get_plan_operators(df)
            if "Join" in operator or "Cartesian" in operator
        ]


def test_parsing_and_encoding_fit_jit_limit_and_avoid_shuffles(spark, small_data):
    for df in (
        cleanse(tables.raw_offers(spark, small_data)),
        decode(tables.flight_messages(spark, small_data).read()),
        encode(tables.flight_segments(spark, small_data)),
    ):
        assert set(get_plan_operators(df)) <= {
            "Scan",
            "ColumnarToRow",
            "Project",
            "Generate",
            "Filter",
        }
        (method_size,) = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert int(method_size) < MAX_JIT_METHOD_BYTES


def test_cleansing_parses_each_value_once(spark, small_data):
    assert (
        get_query_plan(cleanse(tables.raw_offers(spark, small_data))).count("RLIKE")
        == 8
    )
