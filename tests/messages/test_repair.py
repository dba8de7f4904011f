"""Round-trip repair tests: a repaired unquoted message must match its decoded, properly quoted equivalent."""

from itertools import product

from skytally.messages.codec import decode
from skytally.messages.repair import repair_shifted
from skytally.schemas import MESSAGE_KEY, SEGMENTS_SCHEMA
from skytally.sources import tables
from tests.building import make_messages_df, payload
from tests.comparing import assert_rows_equal, assert_tables_equal

AIRLINES = ["Delta", "Cape Air, Inc.", "Aero, Líneas, S.A.", "NULL", ""]
AIRPLANES = ["Boeing 737", "Boeing 737, winglets", "Dash 8, Q400", "NULL"]
NAME_FIELDS = [
    "airline",
    "second_segment_airline_name",
    "airplane",
    "second_segment_equipment_description",
]


def test_repairs_unquoted_commas_in_any_name_field(spark):
    name_combinations = [
        dict(zip(NAME_FIELDS, names))
        for names in product(AIRLINES, AIRLINES, AIRPLANES, AIRPLANES)
    ]
    unquoted = [payload(**names) for names in name_combinations]
    quoted = [
        payload(**{field: f'"{name}"' for field, name in names.items()})
        for names in name_combinations
    ]

    repaired_table = repair_shifted(make_messages_df(spark, unquoted)).toArrow()
    assert_tables_equal(
        repaired_table.drop_columns("repair_status"),
        decode(make_messages_df(spark, quoted), keep=MESSAGE_KEY),
    )
    expected_statuses = [
        (offset, "repaired" if text.count(",") > 20 else "unchanged")
        for offset, text in enumerate(unquoted)
    ]
    assert_rows_equal(
        repaired_table.select(["msg_offset", "repair_status"]), expected_statuses
    )


def test_resolves_ambiguous_comma_using_names_from_other_messages(spark):
    payloads = [
        payload(),
        payload(airline="Cape,Air"),
        payload(second_segment_airline_name="Cape,Air"),
    ]
    airlines_df = repair_shifted(make_messages_df(spark, payloads)).select(
        "first_segment_airline_name", NAME_FIELDS[1]
    )
    assert_rows_equal(
        airlines_df,
        [("Delta", "United"), ("Cape,Air", "United"), ("Delta", "Cape,Air")],
    )


def test_repairs_non_stop_leg_with_null_second_segment(spark):
    non_stop_fields = {
        name: "NULL"
        for name in SEGMENTS_SCHEMA.names
        if name.startswith("second_segment")
    }
    names = list(
        product(
            ["Cape Air, Inc.", "Cape,Air", "Delta"],
            ["Dash 8, Q400", "Dash,Q400", "NULL"],
        )
    )
    repaired_df = repair_shifted(
        make_messages_df(
            spark, [payload(airline=a, airplane=b, **non_stop_fields) for a, b in names]
        )
    )
    columns = [
        "airline_name",
        "equipment_description",
        "duration_in_seconds",
        "distance",
        "cabin_code",
    ]
    first_segments_df = repaired_df.select(
        *[f"first_segment_{column}" for column in columns]
    )
    assert_rows_equal(
        first_segments_df, [(*pair, 7200, 600, "coach") for pair in names]
    )


def test_does_not_repair_ambiguous_or_invalid_messages(spark):
    payloads = [
        payload(airline="Xxxx,Yyyy", second_segment_airline_name="Zzzz"),
        "junk," * 30,
        payload() + ",surplus",
    ]
    statuses_df = repair_shifted(make_messages_df(spark, payloads)).select(
        "msg_offset", "repair_status"
    )
    assert_rows_equal(
        statuses_df, [(0, "unrepairable"), (1, "unrepairable"), (2, "unchanged")]
    )


def test_messages_without_shifted_fields_are_decoded_unchanged(spark, odd_data):
    messages = tables.flight_messages(spark, odd_data).read()
    assert_tables_equal(
        repair_shifted(messages).drop("repair_status"),
        decode(messages, keep=MESSAGE_KEY),
    )
