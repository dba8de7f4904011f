"""Test the analytical reports against hand-computed results on small inputs."""

from skytally.reports import flights, shopping, trends
from skytally.schemas import CLEAN_OFFERS_SCHEMA, RAW_OFFERS_SCHEMA, SEGMENTS_SCHEMA
from skytally.zones.cleansing import quotes
from tests.building import at, day, flight, make_df, offer, raw_offer
from tests.comparing import assert_rows_equal
from tests.inspecting import get_query_plan


def test_fare_index_ignores_changes_in_leg_mix(spark):
    fares_by_week = {
        "02": {"a": "100", "b": "50"},
        "09": {"a": "400", "b": "50", "c": "9000"},
        "16": {"c": "4500"},
    }
    fares_by_week |= {"30": {"c": "1"}}
    raw_offers = [
        raw_offer(leg_id=leg_id, search_date=f"2023-01-{monday}", total_fare=fare)
        for monday, fares_by_leg in fares_by_week.items()
        for leg_id, fare in fares_by_leg.items()
    ]
    expected = [
        ("ATL", "LAX", day("2023-01-09"), 2, 2.0, 200.0),
        ("ATL", "LAX", day("2023-01-16"), 1, 0.5, 100.0),
    ]
    assert_rows_equal(
        trends.fare_index(quotes(make_df(spark, RAW_OFFERS_SCHEMA, raw_offers))),
        expected,
    )


def test_seat_sales_count_only_decreases_at_unchanged_fare(spark):
    observations = [
        ("100", "9"),
        ("100", "7"),
        ("120", "1"),
        ("120", "4"),
        ("120", "3"),
    ]
    raw_offers = [
        raw_offer(
            search_date=f"2023-01-0{search_day}", total_fare=fare, seats_remaining=seats
        )
        for search_day, (fare, seats) in enumerate(observations, start=1)
    ]
    assert_rows_equal(
        trends.estimate_seat_sales(
            quotes(make_df(spark, RAW_OFFERS_SCHEMA, raw_offers * 2))
        ),
        [("ATL", "LAX", "2023-01", 3, 3, 320.0)],
    )


def test_hidden_city_fare_uses_stop_from_latest_leg_revision(spark):
    revisions = [
        {"id": revision_id, "leg_id": "L1", "first_segment_arrival_airport_code": stop}
        | {"second_segment_arrival_airport_code": "LAX"}
        for revision_id, stop in enumerate(["BOS", "ORD"])
    ]
    nonstop_offers = [
        offer(route, 150, leg_id="direct", is_non_stop=True)
        for route in ("ATL-ORD", "ATL-BOS")
    ]
    offers_df = make_df(
        spark, CLEAN_OFFERS_SCHEMA, [offer(fare=100), offer(fare=120), *nonstop_offers]
    )
    result_df = shopping.find_hidden_city_fares(
        offers_df, make_df(spark, SEGMENTS_SCHEMA, revisions)
    )
    assert_rows_equal(
        result_df, [("ATL", "ORD", day("2023-01-10"), 150, 100, "L1", "LAX", 50)]
    )


def test_frontier_counts_tied_offers_and_groups_null_keys(spark):
    # Synthetic offers, some with deliberately null or invalid values.
    pareto_optimal = [offer(leg_id=leg_id) for leg_id in ("b", "a", "a", None)] + [
        offer(fare=150, travel_duration=200)
    ]
    dominated = [offer(fare=101, leg_id="A"), offer(travel_duration=301)]
    invalid = [
        offer(fare=0),
        offer(total_fare=None),
        offer(travel_duration=0),
        offer(travel_duration=None),
    ]
    null_key_offers = [
        offer(fare=fare, starting_airport=None, flight_date=None, leg_id=None)
        for fare in (500, 500, 600)
    ]
    expected = [
        ("ATL", "LAX", day("2023-01-10"), 200, 150, 1, "L1"),
        ("ATL", "LAX", day("2023-01-10"), 300, 100, 4, "a"),
        (None, "LAX", None, 300, 500, 2, None),
    ]
    offers_df = make_df(
        spark,
        CLEAN_OFFERS_SCHEMA,
        pareto_optimal + dominated + invalid + null_key_offers,
    )
    assert_rows_equal(shopping.compute_fare_duration_frontier(offers_df), expected)


def test_frequent_offers_are_aggregated_separately_and_remain_frontier_candidates(
    spark,
):
    frequent = [offer(), offer(fare=90, travel_duration=400)] * 5_000
    rare = [
        offer(leg_id="A"),
        offer(fare=101),
        offer(fare=89, travel_duration=400),
        offer(travel_duration=350),
    ]
    frontier_df = shopping.compute_fare_duration_frontier(
        make_df(spark, CLEAN_OFFERS_SCHEMA, frequent + rare)
    )
    assert "Union" in get_query_plan(frontier_df)
    route_day = ("ATL", "LAX", day("2023-01-10"))
    assert_rows_equal(
        frontier_df,
        [(*route_day, 300, 100, 5_001, "A"), (*route_day, 400, 89, 1, "L1")],
    )


def test_round_trip_returns_after_two_to_fourteen_days(spark):
    return_offers = [
        offer("LAX-ATL", fare, f"2023-01-{return_day}")
        for return_day, fare in {11: 1, 12: 50, 24: 50, 25: 1}.items()
    ]
    trips_df = shopping.find_cheapest_round_trips(
        make_df(spark, CLEAN_OFFERS_SCHEMA, [offer(), *return_offers])
    )
    assert_rows_equal(
        trips_df,
        [("ATL", "LAX", day("2023-01-10"), day("2023-01-12"), 100, 50, 150, 2)],
    )


def test_peak_airborne_counts_overnight_flights_on_both_days_and_excludes_arrival_time(
    spark,
):
    intervals = [
        ("10 20:00", "10 22:05"),
        ("10 22:05", "11 00:00"),
        ("10 22:10", "11 01:00"),
        ("11 01:00", "11 02:00"),
    ]
    segments = [
        flight("A-B", *interval) | {"first_segment_airline_name": "Delta"}
        for interval in intervals
    ]
    expected = [
        ("Delta", day("2023-01-10"), 3, 2, at("2023-01-10 22:10")),
        ("Delta", day("2023-01-11"), 2, 1, at("2023-01-11 00:00")),
    ]
    assert_rows_equal(
        flights.peak_airborne(make_df(spark, SEGMENTS_SCHEMA, segments * 2)), expected
    )
