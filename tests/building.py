"""Test data builders. Rows have default values, so a test only specifies the fields it cares about."""

import os
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schemas import MESSAGES_SCHEMA, SEGMENTS_SCHEMA
from skytally.sources.topic import FolderTopic


def at(text: str) -> datetime:
    """Parse a naive UTC datetime, matching the timestamps returned by ``collect_sorted_rows``."""
    return datetime.fromisoformat(text)


def utc(text: str) -> datetime:
    return at(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def offer(
    route: str = "ATL-LAX", fare: str | int = "100", on: str = "2023-01-10", **values
) -> dict:
    origin, destination = route.split("-")
    return {
        "leg_id": "L1",
        "flight_date": day(on),
        "starting_airport": origin,
        "destination_airport": destination,
        "travel_duration": 300,
        "elapsed_days": 0,
        "is_non_stop": False,
        "base_fare": Decimal("80"),
        "total_fare": Decimal(fare),
        "seats_remaining": 5,
        "total_travel_distance": 1943,
    } | values


def raw_offer(**values) -> dict:
    return {
        "id": "1",
        "leg_id": "L1",
        "search_date": "2023-01-01",
        "flight_date": "2023-01-10",
        "starting_airport": "ATL",
        "destination_airport": "LAX",
        "travel_duration": "PT5H0M",
        "elapsed_days": "0",
        "is_non_stop": "False",
        "base_fare": "80",
        "total_fare": "100",
        "seats_remaining": "5",
        "total_travel_distance": "1943.0",
        "segments_departure_time_epoch_seconds": "1673337600||1673353800",
        "segments_arrival_time_epoch_seconds": "1673344800||1673361000",
    } | values


def flight(route: str, departure: str, arrival: str) -> dict:
    """Build a segment row for one flight in January 2023. Times are ``DD HH:MM``, e.g. ``10 08:00``."""
    origin, destination = route.split("-")
    return {
        "first_segment_departure_airport_code": origin,
        "first_segment_arrival_airport_code": destination,
        "first_segment_departure_time_raw": at(f"2023-01-{departure}"),
        "first_segment_arrival_time_raw": at(f"2023-01-{arrival}"),
    }


def payload(
    leg: str = "L1",
    departure: str = "2023-01-10 08:00:00",
    arrival: str = "2023-01-10 10:00:00",
    onward: str = "2023-01-10 12:30:00",
    airline: str = "Delta",
    airplane: str = "Boeing 737",
    **fields: str,
) -> str:
    """Build a CSV message payload. Fields are not quoted, so a comma in a value shifts the later fields."""
    defaults = [
        "1",
        leg,
        departure,
        onward,
        arrival,
        "2023-01-10 14:30:00",
        "ORD",
        "LAX",
        "ATL",
        "ORD",
    ]
    defaults += [
        airline,
        "United",
        "DL",
        "UA",
        airplane,
        "Airbus A320",
        "7200",
        "7200",
        "600",
        "1343",
        "coach",
    ]
    return ",".join(
        (dict(zip(SEGMENTS_SCHEMA.names, defaults, strict=True)) | fields).values()
    )


def message(
    text: str | bytes | None,
    offset: int = 0,
    sent: str = "2023-01-10 07:00",
    partition: int = 0,
) -> dict:
    payload_bytes = text.encode() if isinstance(text, str) else text
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "sent_at": at(sent),
        "payload": payload_bytes,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[str | bytes | None]
) -> DataFrame:
    return make_df(
        spark,
        MESSAGES_SCHEMA,
        [message(text, offset) for offset, text in enumerate(payloads)],
    )


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task raises an error."""
    error_cols = [
        raise_error("made-up failure").cast(field.dataType) for field in df.schema
    ]
    return df.union(df.sparkSession.range(1).select(*error_cols))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Force a stream to replay its last micro-batch, simulating a crash between the write and the commit."""
    last_commit = max((checkpoint_dir / "commits").glob("[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class FakeTopic:
    """File-backed topic for tests. Each ``send`` call produces one micro-batch for the streams that read it."""

    def __init__(self, spark: SparkSession, topic_dir: Path):
        topic_dir.mkdir()
        self.topic = FolderTopic(spark, str(topic_dir), files_per_batch=1)
        self.files: list[Path] = []

    def send(self, *messages: dict) -> None:
        file_index = len(self.files)
        staging_path = Path(self.topic.path) / "_arriving"
        pq.write_table(make_arrow_table(MESSAGES_SCHEMA, messages), staging_path)
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        self.files.append(
            staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))
        )
