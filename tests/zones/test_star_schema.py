import pytest

from skytally.schemas import CLEAN_OFFERS_SCHEMA
from skytally.zones.queries import load_offer_star_schema
from skytally.zones.star_schema import OfferStarSchema
from tests.building import make_df, offer
from tests.comparing import assert_rows_equal, collect_sorted_rows

SURROGATE_KEYS = [
    "leg_key",
    "route_key",
    "starting_airport_key",
    "destination_airport_key",
]


def test_retry_after_failed_load_is_idempotent_and_preserves_surrogate_keys(
    spark, runner, monkeypatch
):
    star_schema = OfferStarSchema(runner.store)
    original_append = OfferStarSchema._append
    star_schema.load(make_df(spark, CLEAN_OFFERS_SCHEMA, [offer("M-N")]), "first")
    legs_before = collect_sorted_rows(star_schema.legs())

    def fail_on_commit(self, table_name, *args):
        if table_name == "finished_loads":
            raise OSError("made-up failure")
        original_append(self, table_name, *args)

    delivery_df = make_df(spark, CLEAN_OFFERS_SCHEMA, [offer("A-M"), offer("M-N")])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(OfferStarSchema, "_append", fail_on_commit)
        star_schema.load(delivery_df, "second")
    assert collect_sorted_rows(star_schema.legs()) == legs_before
    assert [star_schema.load(delivery_df, "second") for _ in range(2)] == [True, False]
    assert_rows_equal(
        star_schema.legs().select(*SURROGATE_KEYS, "first_load", "offers"),
        [(1, 1, 1, 2, 1, 2), (2, 2, 3, 1, 2, 1)],
    )
