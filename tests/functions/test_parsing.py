from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from skytally.functions import csv_line, parsing
from tests.building import at, day, make_df
from tests.comparing import assert_rows_equal


@pytest.fixture
def assert_reads(spark):
    def check(parser, valid: dict, invalid: list[str]) -> None:
        expected = valid | dict.fromkeys([*invalid, "", None])
        df = make_df(spark, "text string", [(text,) for text in expected])
        assert_rows_equal(df.withColumn("value", parser(col("text"))), expected.items())

    return check


def test_missing_duration_components_default_to_zero(assert_reads):
    valid = {
        "PT2H26M": 146,
        "P1DT2H26M": 1586,
        "PT2H": 120,
        "PT45M": 45,
        "P1D": 1440,
        "P10DT1H5M": 14465,
    }
    invalid = [
        "P",
        "PT",
        "P1DT",
        "pt2h",
        "PT1H2M3S",
        "PT-1H",
        "PT5M1H",
        "P1M",
        "PT2H\n",
        "junk",
    ]
    assert_reads(parsing.read_duration, valid | {"P1DT5M": 1445}, invalid)


def test_duration_is_null_on_int_overflow(assert_reads):
    assert_reads(
        parsing.read_duration,
        {"PT2147483647M": 2**31 - 1},
        ["PT1H2147483647M", f"P{'9' * 30}D"],
    )


def test_strict_duration_requires_hours_and_minutes(assert_reads):
    assert_reads(
        parsing.read_strict_duration,
        {"PT2H26M": 146, "P1DT0H0M": 1440},
        ["PT2H", "PT45M", "P1D"],
    )


def test_money_rounds_half_away_from_zero(assert_reads):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049": "1.00",
        "+7": "7",
        "0" * 50 + "7": "7",
    }
    valid |= {"0." + "9" * 60: "1", "9" * 16 + ".994": "9" * 16 + ".99"}
    invalid = ["NaN", "$5", "1,200.00", "1e3", ".5", "5.", "9" * 16 + ".995", "١٢"]
    assert_reads(
        parsing.read_money,
        {text: Decimal(value) for text, value in valid.items()},
        invalid,
    )


def test_counts_are_truncated_toward_zero(assert_reads):
    valid = {"947.0": 947, "947.6": 947, "-0.9": 0, "+1": 1, "-2147483648.9": -(2**31)}
    assert_reads(parsing.read_truncated, valid, ["2147483648", "9+", "947 mi", "None"])


def test_integer_rejects_decimal_points_and_whitespace(assert_reads):
    assert_reads(
        lambda text: parsing.parse_integer(text, IntegerType()),
        {"+5": 5, "-007": -7},
        ["12.0", " 1", "NULL"],
    )


def test_boolean_parsing_is_case_insensitive(assert_reads):
    valid = dict.fromkeys(["True", "t", "YES", "y", "1"], True) | dict.fromkeys(
        ["false", "F", "No", "0"], False
    )
    assert_reads(parsing.read_boolean, valid, ["2", "tru", "unknown", "\ttrue", "yeſ"])


def test_date_must_be_valid_and_complete(assert_reads):
    invalid = [
        "2023-02-29",
        "2023-1-5",
        "2023",
        "03/14/2023",
        "2023-01-05T10:00",
        "0000-01-01",
    ]
    assert_reads(parsing.read_date, {"2024-02-29": day("2024-02-29")}, invalid)


def test_timestamp_without_offset_defaults_to_utc(assert_reads):
    same_instant = [
        "2022-12-09T20:50:00.000-06:00",
        "2022-12-10 02:50:00",
        "2022-12-10T02:50:00Z",
    ]
    valid = dict.fromkeys(same_instant, at("2022-12-10 02:50")) | {
        "2022-12-10 00:00:00.5": at("20221210T000000.5")
    }
    invalid = [
        "2022-12-10",
        "2022-12-10 24:00:00",
        "2022-02-30 10:00:00",
        "2022-12-10 02:50:00.1234567",
        "NULL",
    ]
    assert_reads(parsing.read_timestamp, valid, invalid)


def test_csv_split_unquotes_fields_and_preserves_embedded_commas(spark):
    expected = [
        ("a, b ,c,surplus", "a", " b ", "c"),
        ('"a,b","say ""hi""",""', "a,b", 'say "hi"', None),
        ('"""",,"two\nlines"', '"', None, "two\nlines"),
        ("alone", "alone", None, None),
    ]
    fields = csv_line.split_fields(col("line"))
    lines = make_df(spark, "line string", [row[:1] for row in expected])
    assert_rows_equal(
        lines.withColumns(
            {f"field_{n}": csv_line.field_at(fields, n) for n in range(3)}
        ),
        expected,
    )


def test_detects_malformed_quoting_in_short_and_long_lines(spark):
    long_field = '"' + 'a""' * 100_000
    valid = ["a,b", '"a","",b', f'{long_field}"', '"a",' * 100_000]
    malformed = ['a"b', '"a"b', '"a', ' "a"', long_field]
    lines = make_df(spark, "line string", [(line,) for line in valid + malformed])
    result = lines.withColumn("is_sound", csv_line.has_valid_quoting(col("line")))
    assert_rows_equal(result, [(line, line in valid) for line in valid + malformed])
