"""Fuzz the Spark parsers with thousands of random typos, using Python's numeric and datetime types as the reference."""

import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from skytally.functions import parsing
from tests.building import make_df
from tests.comparing import assert_rows_equal

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def money(text):
    amount = Decimal(re.fullmatch(NUMBER_PATTERN, text)[0]).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return amount if abs(amount) < 10**16 else None


def truncated(text):
    number = int(Decimal(re.fullmatch(NUMBER_PATTERN, text)[0]))
    return number if -(2**31) <= number < 2**31 else None


def duration(text):
    days, hours, minutes = re.fullmatch(
        r"P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?(?<![PT])", text
    ).groups(0)
    return truncated(str(int(days) * 1440 + int(hours) * 60 + int(minutes)))


def calendar_date(text):
    return date.fromisoformat(re.fullmatch(r"....-..-..", text)[0])


def timestamp(text):
    pattern = r"....-..-..[T ]([01].|2[0-3]):..:\d\d(\.\d{1,6})?(Z|[+-]((0.|1[0-7]):[0-5]\d|18:00))?"
    parsed = datetime.fromisoformat(re.fullmatch(pattern, text, re.ASCII)[0])
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def generate_typos(examples: list[str]) -> set[str]:
    rng, texts = random.Random(0), set()
    for _ in range(6_000):
        text = rng.choice(examples)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*"0123456789-+.:, \nPTDHMZe٣", ""])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


@pytest.mark.parametrize(
    ("read", "expect", "examples"),
    [
        (parsing.read_money, money, ["248.605", "-0.994", "9999999999999999.99", "7"]),
        (
            parsing.read_truncated,
            truncated,
            ["947.0", "-2147483648", "2147483647.9", "0"],
        ),
        (
            parsing.read_duration,
            duration,
            ["PT2H26M", "P1DT2H", "P12D", "PT45M", "P1491308DT2H7M"],
        ),
        (parsing.read_date, calendar_date, ["2023-02-28", "2000-12-31", "1900-02-29"]),
        (
            parsing.read_timestamp,
            timestamp,
            ["2022-12-09T20:50:00.000-06:00", "2020-02-29 23:59:59Z"],
        ),
    ],
    ids=["money", "count", "duration", "date", "timestamp"],
)
def test_spark_parser_matches_python_reference(spark, read, expect, examples):
    def parse_expected(text):
        try:
            return expect(text)
        except (AttributeError, TypeError, ValueError):
            return None

    texts = generate_typos(examples)
    parsed_df = make_df(spark, "text string", [(text,) for text in texts]).withColumn(
        "value", read(col("text"))
    )
    assert_rows_equal(parsed_df, [(text, parse_expected(text)) for text in texts])
