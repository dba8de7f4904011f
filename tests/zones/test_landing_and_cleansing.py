import pytest

from skytally.schemas import RAW_OFFERS_SCHEMA
from skytally.zones.cleansing import cleanse
from tests.building import day, make_df, raw_offer
from tests.comparing import assert_rows_equal


def test_drops_offers_only_for_invalid_values_in_retained_columns(spark):
    valid_offers = [
        raw_offer(leg_id=" a ", total_fare=" 7 "),
        raw_offer(leg_id="b", id=None, search_date="never"),
    ]
    invalid_offers = [
        raw_offer(leg_id=""),
        raw_offer(total_fare="$5"),
        raw_offer(total_travel_distance=None),
    ]
    cleansed_df = cleanse(
        make_df(spark, RAW_OFFERS_SCHEMA, valid_offers + invalid_offers)
    )
    assert_rows_equal(
        cleansed_df.select("leg_id", "total_fare"), [(" a ", 7), ("b", 100)]
    )


def test_strict_cleansing_drops_durations_without_minutes(spark):
    raw_df = make_df(
        spark,
        RAW_OFFERS_SCHEMA,
        [raw_offer(travel_duration=text) for text in ("PT2H", "PT2H1M")],
    )
    assert_rows_equal(cleanse(raw_df).select("travel_duration"), [(120,), (121,)])
    assert_rows_equal(
        cleanse(raw_df, strict_durations=True).select("travel_duration"), [(121,)]
    )
