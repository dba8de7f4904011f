"""Tests for message encoding, decoding and validation. The malformed messages are synthetic."""

from skytally.messages.codec import decode, encode
from skytally.messages.publishing import read_segment_file
from skytally.messages.screening import ERROR_COLUMNS, validate_messages
from skytally.schemas import SEGMENTS_SCHEMA
from tests.building import at, make_df, make_messages_df, payload
from tests.comparing import assert_rows_equal, assert_tables_equal


def test_encodes_message_as_csv_with_utc_microsecond_timestamps(spark):
    segment = {
        "id": -(2**63),
        "leg_id": ' a,"b" ',
        "first_segment_departure_time_raw": at("2022-12-10 02:50:00.000001"),
        "first_segment_cabin_code": "",
    }
    expected = (
        '-9223372036854775808," a,""b"" ",2022-12-10T02:50:00.000001Z,' + "NULL," * 17
    )
    assert_rows_equal(
        encode(make_df(spark, SEGMENTS_SCHEMA, [segment])), [(expected.encode(),)]
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    payloads = [
        payload(id="12.0"),
        payload(leg="NULL", departure="NULL"),
        '4,"a,b"',
        payload() + ",more",
        "",
        None,
    ]
    columns = [
        "id",
        "leg_id",
        "first_segment_departure_time_raw",
        "first_segment_cabin_code",
    ]
    expected = [
        (None, "L1", at("2023-01-10 08:00"), "coach"),
        (1, "NULL", None, "coach"),
        (4, "a,b", None, None),
        (1, "L1", at("2023-01-10 08:00"), "coach"),
        *[(None, None, None, None)] * 2,
    ]
    assert_rows_equal(decode(make_messages_df(spark, payloads), columns), expected)


def test_validation_reports_first_applicable_error(spark):
    expected_errors = {
        None: ("empty", None, None),
        b"\xff" + payload().encode(): ("bad_text", None, None),
        payload(airline='Del"ta'): ("bad_text", None, None),
        "x,y": ("too_few_fields", 2, None),
        payload(airline="Delta, Inc."): ("too_many_fields", 22, None),
        ",".join(SEGMENTS_SCHEMA.names): ("bad_value", 21, "id"),
        payload(arrival="null", second_segment_distance="?"): (
            "bad_value",
            21,
            "first_segment_arrival_time_raw",
        ),
        payload(airline='"Delta, Inc."', onward="NULL", id=""): (None, 21, None),
    }
    validated_df = validate_messages(make_messages_df(spark, expected_errors)).select(
        "msg_offset", *ERROR_COLUMNS
    )
    assert_rows_equal(
        validated_df,
        [(offset, *error) for offset, error in enumerate(expected_errors.values())],
    )


def test_csv_segment_file_matches_decoded_messages(spark, tmp_path):
    lines = [
        payload(),
        payload(
            airline='"Delta, ""Inc."""',
            onward="NULL",
            departure="2023-01-10T02:00:00.000-06:00",
        ),
    ]
    (tmp_path / "segments.csv").write_text(
        "\n".join([",".join(SEGMENTS_SCHEMA.names), *lines])
    )
    assert_tables_equal(
        read_segment_file(spark, str(tmp_path / "segments.csv"), "csv"),
        decode(make_messages_df(spark, lines)),
    )
