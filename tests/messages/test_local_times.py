from skytally.messages.local_times import local_departure_hours
from skytally.schemas import SEGMENTS_SCHEMA
from tests.building import flight, make_df, make_messages_df, payload
from tests.comparing import assert_rows_equal


def test_uses_utc_offset_as_of_departure_with_fallback_to_earliest(spark):
    local_timestamps = [
        "2023-01-10T07:00:00-05:00",
        "2023-01-12T08:00:00-04:00",
        "2023-01-12T17:30:00+05:30",
    ]
    messages = make_messages_df(
        spark, [payload(departure=time) for time in local_timestamps]
    )
    departures = [
        ("ATL", time) for time in ("09 03:00", "12 11:59", "12 12:00", "14 12:00")
    ] + [("BOS", "10 12:00")]
    segments = make_df(
        spark,
        SEGMENTS_SCHEMA,
        [flight(f"{airport}-X", time, time) for airport, time in departures],
    )
    expected = [
        ("ATL", 7, 22, 1),
        ("ATL", 4, 6, 1),
        ("ATL", 4, 8, 1),
        ("ATL", 6, 8, 1),
        ("BOS", None, None, 1),
    ]
    assert_rows_equal(local_departure_hours(messages, segments), expected)
