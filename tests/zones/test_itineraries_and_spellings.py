"""Tests for itinerary parsing and spelling normalization, using synthetic rows, some deliberately malformed."""

from skytally.schemas import CLEAN_OFFERS_SCHEMA, RAW_OFFERS_SCHEMA, SEGMENTS_SCHEMA
from skytally.zones.itineraries import explode_leg_segments
from skytally.zones.spellings import find_canonical_spellings
from tests.building import make_df, offer, raw_offer
from tests.comparing import assert_rows_equal


def test_selects_most_frequent_valid_itinerary_per_leg(spark):
    segment_times = (
        [("0||600||1200", "300||900||1230")] * 2
        + [("0", "60")]
        + [("0||6", "3"), (" 0", "6"), ("0||", "3||")] * 3
    )
    offers = [
        raw_offer(
            segments_departure_time_epoch_seconds=departures,
            segments_arrival_time_epoch_seconds=arrivals,
        )
        for departures, arrivals in segment_times
    ]
    segments_df = explode_leg_segments(
        make_df(spark, RAW_OFFERS_SCHEMA, [*offers, raw_offer(leg_id="")])
    )
    expected = [(1, 3, 5.0, None), (2, 3, 5.0, 5.0), (3, 3, 0.5, 5.0)]
    assert_rows_equal(
        segments_df.select(
            "segment_no", "segments", "flight_minutes", "layover_minutes"
        ),
        expected,
    )


def test_spelling_groups_ignore_case_and_surrounding_spaces_but_not_accents(spark):
    offers_df = make_df(
        spark,
        CLEAN_OFFERS_SCHEMA,
        [offer("ÅLI-åli "), offer("ÅLI-ALI"), offer("NULL- "), offer("İ-i̇")],
    )
    spellings_df = find_canonical_spellings(
        offers_df, make_df(spark, SEGMENTS_SCHEMA, [])
    )
    expected = [
        ("ÅLI", "ÅLI", 3),
        ("åli ", "ÅLI", 3),
        ("ALI", "ALI", 1),
        ("İ", "i̇", 2),
        ("i̇", "i̇", 2),
    ]
    assert_rows_equal(
        spellings_df.select("spelling", "standard_spelling", "group_occurrences"),
        expected,
    )
