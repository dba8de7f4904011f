"""Parse typed values from untrusted strings. Malformed values become null and never fail a job.

Spark's casts are too permissive (accepting ``2023`` as a date or ``1e3`` as a fare), so each is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    least,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    repeat,
    rpad,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from skytally.schemas import NULL_MARKER, MONEY_TYPE

# Accepted formats. Year 0000 is rejected because it is not a valid calendar year.
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]+)?"
_SCIENTIFIC = r"([+-]?)([0-9]+)(?:\.([0-9]+))?[Ee]([+-]?[0-9]+)"
_BOOLEAN = r"(?i:true|t|yes|y|1|false|f|no|n|0)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_DURATION = r"P(?=.)(?:[0-9]+D)?(?:T(?=.)(?:[0-9]+H)?(?:[0-9]+M)?)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_missing(text: Column | str) -> Column:
    """Replace ``NULL_MARKER`` with null, leaving other values unchanged."""
    return nullif(text, lit(NULL_MARKER))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse a signed integer that fits in ``data_type``. Decimals such as ``12.0`` are rejected."""
    return when(matches(text, _INTEGER), text.try_cast(data_type))


def read_truncated(text: Column) -> Column:
    """Parse a number as an int, truncating toward zero: ``947.6`` becomes 947."""
    return when(matches(text, _NUMBER), substring_index(text, ".", 1).try_cast("int"))


def read_money(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to the nearest cent."""
    return when(matches(text, _NUMBER), text.try_cast(MONEY_TYPE))


def expand_scientific_notation(text: Column) -> Column:
    """Convert scientific notation such as ``1.2E7`` to plain decimal notation, leaving other strings unchanged.

    The decimal point is shifted within the string, so no rounding occurs.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    point_pos = length(digits) - length(fraction) + exponent.try_cast("double")
    # Clamp to 40 places; beyond that, the value overflows every target type or rounds to 0.
    point_pos = least(greatest(point_pos, lit(-40)), lit(40))
    int_length = greatest(point_pos, lit(0)).cast("int")
    leading_zeros = repeat(lit("0"), (-point_pos).cast("int"))
    int_digits = rpad(digits, int_length, "0")
    frac_digits = concat(leading_zeros, substr(digits, int_length + 1))
    return when(
        matches(text, _SCIENTIFIC),
        format_string("%s0%s.%s0", sign, int_digits, frac_digits),
    ).otherwise(text)


def read_boolean(text: Column) -> Column:
    return when(matches(text, _BOOLEAN), text.try_cast("boolean"))


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(matches(text, _DATE), text.try_cast("date"))


def read_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with up to six fractional digits and an offset of up to 18 hours (default UTC)."""
    with_offset = when(matches(text, _TIMESTAMP + _ZONE), text)
    return with_offset.when(matches(text, _TIMESTAMP), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )


def read_duration(text: Column) -> Column:
    """Parse an ISO 8601 duration ``P[nD][T[nH][nM]]`` into minutes. Missing components default to 0."""

    def extract_component(unit: str, delimiters: str) -> Column:
        digits = substring_index(text, unit, 1)
        for delimiter in delimiters:
            digits = substring_index(digits, delimiter, -1)
        return when(text.contains(unit), digits.try_cast("int").cast("long")).otherwise(
            0
        )

    minutes = (
        extract_component("D", delimiters="P") * 1440
        + extract_component("H", delimiters="T") * 60
        + extract_component("M", delimiters="TH")
    )
    return when(matches(text, _DURATION), minutes.try_cast("int"))


def read_strict_duration(text: Column) -> Column:
    """Parse a duration like ``read_duration``, but require both hours and minutes: ``PT2H`` becomes null."""
    return when(text.contains("H") & text.contains("M"), read_duration(text))
