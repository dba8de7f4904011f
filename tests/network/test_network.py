from collections import defaultdict

import pytest

from skytally.network.connections import onward_connections
from skytally.network.journeys import earliest_arrivals
from skytally.network.structure import compute_hub_scores
from skytally.schemas import ROUTE_COLUMNS, SEGMENTS_SCHEMA
from skytally.sources import tables
from tests.building import at, day, flight, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.inspecting import largest_task_share


def test_onward_connections_include_layover_bounds_and_exclude_return_flights(spark):
    departures = {
        "10:44": "B",
        "10:45": "A",
        "10:46": "B",
        "12:00": "B",
        "14:00": "C",
        "14:01": "D",
    }
    flights = [
        flight(f"HUB-{dest}", f"10 {time}", "10 23:00")
        for time, dest in departures.items()
    ]
    connections_df = onward_connections(
        make_df(
            spark,
            SEGMENTS_SCHEMA,
            [flight("A-HUB", "10 08:00", "10 10:00"), *flights * 2],
        )
    )
    hub_arrivals_df = connections_df.filter("to_airport = 'HUB'").select(
        "onward_flights", "onward_destinations", "next_departure"
    )
    assert_rows_equal(hub_arrivals_df, [(3, 2, at("2023-01-10 10:46"))])


def test_onward_connections_distribute_peak_hub_hour_across_tasks(spark):
    seconds = [
        f"{minute:02}:{second:02}" for minute in range(60) for second in range(60)
    ]
    arrivals = [flight("A-HUB", "10 06:00", f"10 10:{second}") for second in seconds]
    departures = [flight("HUB-B", f"10 11:{second}", "10 20:00") for second in seconds]
    connections_df = onward_connections(
        make_df(spark, SEGMENTS_SCHEMA, arrivals + departures), shortest_minutes=60
    )
    hub_arrivals_df = connections_df.filter("to_airport = 'HUB'")
    assert_rows_equal(
        hub_arrivals_df.select("onward_flights", "onward_destinations"),
        [(count, 1) for count in range(1, 3601)],
    )
    assert largest_task_share(hub_arrivals_df) < 0.5


def test_earliest_arrivals_prefer_earlier_arrival_over_fewer_flights(spark):
    flights = [
        flight("A-B", "10 06:00", "10 07:00"),
        flight("B-C", "10 07:44", "10 08:00"),
        flight("B-C", "10 07:45", "10 09:00"),
        flight("A-C", "10 20:00", "10 22:00"),
        flight("C-D", "12 22:00", "12 23:59"),
        flight("C-E", "12 22:00", "13 00:00"),
    ]
    arrivals_df = earliest_arrivals(
        make_df(spark, SEGMENTS_SCHEMA, flights), origin="A"
    )
    expected = [("B", "10 07:00", 1), ("C", "10 09:00", 1), ("D", "12 23:59", 2)]
    assert_rows_equal(
        arrivals_df,
        [
            (day("2023-01-10"), dest, "A", at(f"2023-01-{time}"), count)
            for dest, time, count in expected
        ],
    )


def test_hub_scores_satisfy_the_pagerank_equation_in_every_month(spark, odd_data):
    offers_df = tables.clean_offers(spark, odd_data)
    legs = defaultdict(lambda: defaultdict(set))
    for origin, destination, flight_date, leg_id in collect_sorted_rows(
        offers_df.select(*ROUTE_COLUMNS, "flight_date", "leg_id")
    ):
        if origin != destination:
            legs[flight_date.isoformat()[:7], origin][destination].add(leg_id)
    scores = {
        (month, airport): score
        for month, airport, score in collect_sorted_rows(compute_hub_scores(offers_df))
    }
    assert set(scores) == {
        (month, airport)
        for (month, origin), destinations in legs.items()
        for airport in (origin, *destinations)
    }

    for (month, airport), score in scores.items():
        nodes = [node for node in scores if node[0] == month]
        transition_probs = [
            (
                len(legs[node][airport]) / sum(map(len, legs[node].values()))
                if node in legs
                else 1 / len(nodes)
            )
            for node in nodes
        ]
        incoming_score = sum(
            scores[node] * prob for node, prob in zip(nodes, transition_probs)
        )
        assert score == pytest.approx(
            0.15 / len(nodes) + 0.85 * incoming_score, rel=1e-9
        )
