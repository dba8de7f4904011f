"""Small synthetic test tables with ties, duplicates, hot keys, extreme values and corrupted text.

Values are drawn from narrow ranges so that key matches, ties and exact boundary values occur often.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from skytally.schemas import (
    CLEAN_OFFERS_SCHEMA,
    MESSAGES_SCHEMA,
    RAW_OFFERS_SCHEMA,
    SEGMENTS_SCHEMA,
)
from tests.building import make_arrow_table

SCHEMAS = {
    "offer_file_lines": StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_text", "string"),
    "raw_offers": RAW_OFFERS_SCHEMA,
    "clean_offers": CLEAN_OFFERS_SCHEMA,
    "flight_segments": SEGMENTS_SCHEMA,
    "flight_messages": MESSAGES_SCHEMA,
}

EDGE_CASE_TEXTS = [
    *["", " ", "NULL", "null", "atl", "ATL ", " ATL", "#1", "a\\b", "a\tb", "x" * 5000],
    *["a,b", 'say "hi"', '"', '""', ",", "two\nlines", "two\r\nlines", "end\r"],
    *["ÅRE", "ÅRE", "ｚ", "\U0001d49c", "﻿A"],
]

_EDGE_CASE_FARES = ["0", "-0.01", "-250", "0.01", "99999.99", "9999999999999.99"]
_EDGE_CASE_INTS = [0, -1, -(2**31), 2**31 - 1]
_EDGE_CASE_DATES = [
    date(1, 1, 9),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(9999, 12, 1),
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 3, 12, 5, 45),
]

_CORRUPT_VALUES = [
    *[
        None,
        "",
        " ",
        "NULL",
        "NaN",
        "Infinity",
        "$5",
        "1,200.00",
        "1e3",
        ".5",
        "5.",
        "+7",
        "-0",
        " 12 ",
    ],
    *[
        "\t12",
        "12\n",
        "١٢",
        "0.005",
        "-0.005",
        "947.6",
        "2147483648",
        "-2147483648.9",
        "9" * 45,
        "0" * 45 + "7",
    ],
    *[
        "TRUE",
        "y",
        "No",
        "0",
        "2",
        "tru",
        "2023-02-30",
        "2023-1-5",
        "03/14/2023",
        "2023",
        "0000-01-01",
        " 2023-01-15",
    ],
    *[
        "P",
        "PT",
        "P1DT",
        "P1D",
        "PT2H",
        "PT135M",
        "P10DT1H5M",
        "pt2h",
        "PT1H2M3S",
        "PT-1H",
    ],
    *["PT2147483648M", "P9999999D"],
]
_CORRUPT_FIELDS = [
    *[
        "",
        "NULL",
        "null",
        " 1",
        "12.0",
        "+5",
        "-0",
        "2147483648",
        "9" * 20,
        "١",
        "2023-01-01",
        "2023-01-01 10:00",
    ],
    *[
        "2023-02-30 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "2023-01-01T10:00:00.1234567Z",
    ],
    *[
        "2023-01-01T10:00:00.5+05:45",
        "2023-01-01T10:00:00+0100",
        "2023-01-01t10:00:00",
        "2023-01-01 10:00:00 ",
    ],
]


def generate(seed: int = 0, size: int = 600) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    return {
        "clean_offers": rng.with_repeats([rng.clean_offer() for _ in range(size)]),
        "raw_offers": rng.with_repeats([rng.raw_offer() for _ in range(2 * size)]),
        "flight_segments": rng.with_repeats(
            [rng.segment() for _ in range(size)] + [{}]
        ),
        "offer_file_lines": [
            {
                "line_id": index,
                "file_name": rng.choice(["a.csv", "b c.csv", "_d/e=f"]),
                "line_text": rng.line(),
            }
            for index in range(size)
        ],
        "flight_messages": [
            message
            | {"msg_offset": index * 20_011, "msg_partition": rng.choice([0, 0, 1, 7])}
            for index, message in enumerate(
                rng.with_repeats([rng.message() for _ in range(size)])
            )
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class _RandomRowGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.05):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def leg(self) -> str:
        return self.mostly(f"L{self.randrange(60)}", EDGE_CASE_TEXTS, 0.1)

    def airport(self) -> str:
        return self.mostly(
            self.choice(["ATL", "ATL", "LAX", "ORD", "BOS"]), EDGE_CASE_TEXTS
        )

    def day(self) -> date:
        return self.mostly(
            date(2022, 12, 24) + timedelta(self.choice([*range(16), 45, 100])),
            _EDGE_CASE_DATES,
            0.02,
        )

    def time(self, base_time: datetime, quarter_hours: int) -> datetime:
        jitter = timedelta(microseconds=self.mostly(0, [1, -1, 999_999], 0.1))
        return self.mostly(
            base_time
            + timedelta(minutes=15 * self.randint(-1, quarter_hours))
            + jitter,
            _EDGE_CASE_TIMESTAMPS,
            0.01,
        )

    def clean_offer(self) -> dict:
        return {
            "leg_id": self.leg(),
            "flight_date": self.day(),
            "starting_airport": self.airport(),
            "destination_airport": self.airport(),
            "travel_duration": self.mostly(30 * self.randint(1, 6), _EDGE_CASE_INTS),
            "elapsed_days": self.mostly(0, _EDGE_CASE_INTS),
            "is_non_stop": self.random() < 0.4,
            "base_fare": Decimal(
                self.mostly(f"{self.randint(80, 85)}.10", _EDGE_CASE_FARES)
            ),
            "total_fare": Decimal(
                self.mostly(f"{self.randint(10, 16)}0.25", _EDGE_CASE_FARES)
            ),
            "seats_remaining": self.mostly(self.randint(1, 3), _EDGE_CASE_INTS),
            "total_travel_distance": self.mostly(
                self.randint(900, 905), _EDGE_CASE_INTS
            ),
        }

    def raw_offer(self) -> dict:
        values = self.clean_offer() | {
            "id": self.randrange(500),
            "search_date": self.day() - timedelta(3),
        }
        values["travel_duration"] = "PT{}H{}M".format(
            *divmod(values["travel_duration"], 60)
        )
        return {
            name: self.mostly(str(values.get(name, "1||2")), _CORRUPT_VALUES, 0.06)
            for name in RAW_OFFERS_SCHEMA.names
        }

    def line(self) -> str:
        fields = [
            (text or "").replace("\r", "").replace("\n", "")
            for text in self.raw_offer().values()
        ]
        return self.mostly(
            self.csv(fields),
            ["", "  ", "\t", ",", "# junk", ",".join(RAW_OFFERS_SCHEMA.names)],
        )

    def csv(self, fields: list[str]) -> str:
        fields = self.mostly(
            fields,
            [fields[:1], fields[:12], fields[:-1], [*fields, ""], [*fields, "x", "y"]],
        )
        quote_flags = [
            any(char in text for char in ',"\r\n') or self.random() < 0.02
            for text in fields
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if quote else text
            for text, quote in zip(fields, quote_flags)
        )

    def segment(self) -> dict:
        values = {
            "id": self.mostly(self.randrange(200), [-(2**63), 2**63 - 1]),
            "leg_id": self.leg(),
        }
        departure = self.time(datetime(2022, 12, 29), 6 * 96)
        for prefix in ("first_segment", "second_segment"):
            arrival = self.time(departure, self.mostly(12, [100, 200]))
            values |= {
                f"{prefix}_departure_time_raw": departure,
                f"{prefix}_arrival_time_raw": arrival,
                f"{prefix}_departure_airport_code": self.airport(),
                f"{prefix}_arrival_airport_code": self.airport(),
                f"{prefix}_airline_name": self.mostly(
                    self.choice(["Delta", "United"]), EDGE_CASE_TEXTS
                ),
                f"{prefix}_airline_code": "DL",
                f"{prefix}_equipment_description": self.mostly(
                    self.choice(["B737", "A320"]), EDGE_CASE_TEXTS, 0.1
                ),
                f"{prefix}_duration_in_seconds": self.mostly(
                    self.choice([3600, 5401]), _EDGE_CASE_INTS
                ),
                f"{prefix}_distance": self.mostly(
                    self.choice([300, 600]), _EDGE_CASE_INTS
                ),
            }
            departure = self.time(arrival, 8)
        return {
            name: self.mostly(values.get(name, "coach"), [None], 0.04)
            for name in SEGMENTS_SCHEMA.names
        }

    def field(self, value) -> str:
        if isinstance(value, str):
            return value
        if isinstance(value, datetime):
            value = self.choice(
                [
                    value,
                    f"{value.isoformat()}Z",
                    f"{(value - timedelta(hours=6)).isoformat()}-06:00",
                ]
            )
        return self.mostly(
            "NULL" if value is None else str(value), _CORRUPT_FIELDS, 0.03
        )

    def message(self) -> dict:
        segment = self.segment()
        text = self.csv([self.field(value) for value in segment.values()])
        malformed_payloads = [
            None,
            b"",
            b" ",
            b"," * 30_000,
            ",".join(SEGMENTS_SCHEMA.names).encode(),
        ]
        departure = segment["first_segment_departure_time_raw"] or datetime(2023, 1, 1)
        sent_at = self.time(
            min(departure, datetime(2023, 1, 3)), self.mostly(4, [300], 0.2)
        )
        return {
            "sent_at": min(sent_at, datetime(2023, 1, 4)),
            "payload": self.mostly(text.encode(), malformed_payloads, 0.03),
        }
