"""Canonical schemas for all input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(18, 2)

# Routes are directional: ATL to LAX is distinct from LAX to ATL.
ROUTE_COLUMNS = ["starting_airport", "destination_airport"]

# Sentinel for missing values in segment files and messages.
NULL_MARKER = "NULL"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RAW_OFFERS_SCHEMA = _build_schema(
    id=StringType(),
    leg_id=StringType(),
    search_date=StringType(),
    flight_date=StringType(),
    starting_airport=StringType(),
    destination_airport=StringType(),
    travel_duration=StringType(),
    elapsed_days=StringType(),
    is_non_stop=StringType(),
    base_fare=StringType(),
    total_fare=StringType(),
    seats_remaining=StringType(),
    total_travel_distance=StringType(),
    segments_departure_time_epoch_seconds=StringType(),
    segments_arrival_time_epoch_seconds=StringType(),
)

CLEAN_OFFERS_SCHEMA = _build_schema(
    leg_id=StringType(),
    flight_date=DateType(),
    starting_airport=StringType(),
    destination_airport=StringType(),
    travel_duration=IntegerType(),
    elapsed_days=IntegerType(),
    is_non_stop=BooleanType(),
    base_fare=MONEY_TYPE,
    total_fare=MONEY_TYPE,
    seats_remaining=IntegerType(),
    total_travel_distance=IntegerType(),
)

# Also defines the message payload fields, in serialization order.
SEGMENTS_SCHEMA = _build_schema(
    id=LongType(),
    leg_id=StringType(),
    first_segment_departure_time_raw=TimestampType(),
    second_segment_departure_time_raw=TimestampType(),
    first_segment_arrival_time_raw=TimestampType(),
    second_segment_arrival_time_raw=TimestampType(),
    first_segment_arrival_airport_code=StringType(),
    second_segment_arrival_airport_code=StringType(),
    first_segment_departure_airport_code=StringType(),
    second_segment_departure_airport_code=StringType(),
    first_segment_airline_name=StringType(),
    second_segment_airline_name=StringType(),
    first_segment_airline_code=StringType(),
    second_segment_airline_code=StringType(),
    first_segment_equipment_description=StringType(),
    second_segment_equipment_description=StringType(),
    first_segment_duration_in_seconds=IntegerType(),
    second_segment_duration_in_seconds=IntegerType(),
    first_segment_distance=IntegerType(),
    second_segment_distance=IntegerType(),
    first_segment_cabin_code=StringType(),
)

MESSAGES_SCHEMA = _build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    sent_at=TimestampType(),
    payload=BinaryType(),
)

# Partition and offset uniquely identify a message within the topic.
MESSAGE_KEY = ["msg_partition", "msg_offset"]
