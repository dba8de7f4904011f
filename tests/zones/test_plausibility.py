from skytally.schemas import CLEAN_OFFERS_SCHEMA
from skytally.zones.plausibility import drift, count_rule_violations
from tests.building import make_df, offer
from tests.comparing import assert_rows_equal


def test_offer_is_counted_for_every_rule_it_violates(spark):
    offers_df = make_df(
        spark,
        CLEAN_OFFERS_SCHEMA,
        [offer(), offer(), offer(fare=-5), offer(travel_duration=161)],
    )
    expected_violations = [
        ("fare_not_positive", -5.0),
        ("base_above_total", -5.0),
        ("too_fast", 100.0),
    ]
    assert_rows_equal(
        count_rule_violations(offers_df),
        [("2023-01", rule, 1, 25.0, income) for rule, income in expected_violations],
    )


def test_drift_distinguishes_unit_change_from_single_outlier(spark):
    def make_offers_df(**fares):
        return make_df(
            spark,
            CLEAN_OFFERS_SCHEMA,
            [
                offer(f"{airport}-X", fare)
                for airport in fares
                for fare in fares[airport]
            ],
        )

    baseline_fares = [100, 200, 300, 400]
    stored_df = make_offers_df(
        SAME=baseline_fares,
        TYPO=baseline_fares,
        CENTS=baseline_fares,
        GONE=baseline_fares,
    )
    delivery_df = make_offers_df(
        SAME=baseline_fares * 2,
        TYPO=[100, 200, 300, 99_400],
        CENTS=[100 * fare for fare in baseline_fares],
    )
    drift_df = drift(stored_df, delivery_df).select(
        "starting_airport", "delivered_avg_fare", "fare_distance"
    )
    assert_rows_equal(
        drift_df,
        [
            ("SAME", 250.0, 0.0),
            ("TYPO", 25e3, 0.25),
            ("CENTS", 25e3, 1.0),
            ("GONE", None, None),
        ],
    )
