"""Message codec: one UTF-8 CSV line with the 21 fields of ``SEGMENTS_SCHEMA``, using ``NULL`` for missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, struct, to_csv
from pyspark.sql.types import StringType, TimestampType

from skytally.functions.csv_line import field_at, split_fields
from skytally.functions.parsing import null_if_missing, parse_integer, read_timestamp
from skytally.operators.projection import select_once
from skytally.schemas import NULL_MARKER, SEGMENTS_SCHEMA

_ALL_COLUMNS = tuple(SEGMENTS_SCHEMA.names)

# Preserve leading and trailing whitespace, empty strings and microsecond precision.
_MESSAGE_CSV_OPTIONS = {
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def encode(segments: DataFrame) -> DataFrame:
    """Serialise each segment row to a CSV ``payload``, quoting strings so embedded commas don't shift fields."""
    return segments.select(
        to_csv(struct(*_ALL_COLUMNS), _MESSAGE_CSV_OPTIONS)
        .cast("binary")
        .alias("payload")
    )


def decode(
    messages: DataFrame, columns: Sequence[str] = _ALL_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns of each message, followed by the typed ``columns`` parsed from its payload.

    Parsing is permissive and never drops a message: empty, missing or unparseable fields become null, and extra
    fields are ignored. Strings are kept verbatim, including the literal ``NULL``. Supports batch and streaming.
    """
    required_field_count = 1 + max(map(_ALL_COLUMNS.index, columns))
    return parse_fields(
        split_payload(messages, keep, required_field_count), keep, columns
    )


def split_payload(
    messages: DataFrame, keep: Sequence[str], required_field_count: int | None = None
) -> DataFrame:
    """Return the ``keep`` columns and the payload split into a ``fields`` array."""
    return select_once(
        messages,
        keep,
        {"fields": split_fields(col("payload").cast("string"), required_field_count)},
    )


def parse_fields(
    split_df: DataFrame, keep: Sequence[str], columns: Sequence[str] = _ALL_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns and the requested ``columns`` parsed from the ``fields`` array."""
    # Use two projections: with one, the generated method would approach the JVM's size limit for JIT compilation.
    raw_df = split_df.select(*keep, *[field_text(name).alias(name) for name in columns])
    return select_once(
        raw_df, keep, {name: parse_value(name, col(name)) for name in columns}
    )


def field_text(name: str) -> Column:
    """Extract the named field from ``fields`` as a string. Null markers in numeric and timestamp fields become null."""
    if isinstance(SEGMENTS_SCHEMA[name].dataType, StringType):
        return field_at(col("fields"), _ALL_COLUMNS.index(name))
    return null_if_missing(get("fields", _ALL_COLUMNS.index(name)))


def parse_value(name: str, text: Column) -> Column:
    """Parse ``text`` as the data type of the named segment column, returning null if it is invalid."""
    data_type = SEGMENTS_SCHEMA[name].dataType
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        return read_timestamp(text)
    return parse_integer(text, data_type)
