"""Tests for parsing external file formats, using synthetic data with some deliberately malformed values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from skytally.functions.parsing import (
    read_money,
    read_truncated,
    expand_scientific_notation,
)
from tests.building import day, make_df
from tests.comparing import assert_rows_equal


def test_expands_scientific_notation_without_rounding(spark):
    expected = [
        ("9.476E2", 947, "947.60"),
        ("-1005e-3", -1, "-1.01"),
        ("0.00012E+5", 12, "12"),
        ("9.99999999999999999999E0", 9, "10"),
        ("0E999999999999", 0, "0"),
        ("5E-999999999999", 0, "0"),
        ("1E16", None, None),
        ("1.E2", None, None),
        ("12.5", 12, "12.50"),
    ]
    expanded_col = expand_scientific_notation(col("text"))
    input_df = make_df(spark, "text string", [row[:1] for row in expected])
    parsed_df = input_df.select(
        "text",
        read_truncated(expanded_col).alias("whole"),
        read_money(expanded_col).alias("money"),
    )
    assert_rows_equal(
        parsed_df,
        [(text, whole, money and Decimal(money)) for text, whole, money in expected],
    )
