"""Validate messages and flag malformed ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StringType

from skytally.functions.csv_line import has_valid_quoting
from skytally.messages.codec import field_text, parse_fields, split_payload
from skytally.schemas import MESSAGES_SCHEMA, SEGMENTS_SCHEMA

ERROR_COLUMNS = ["reason", "field_count", "bad_column"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each message and add the first validation failure as ``reason``, or null if the message is valid.

    The reasons are ``empty``, ``bad_text`` (invalid UTF-8 or quoting), ``too_few_fields``,
    ``too_many_fields`` and ``bad_value``, for which ``bad_column`` names the first unparseable field.
    ``field_count`` is null if the payload can't be split.
    """
    return validate_fields(split_payload(messages, MESSAGES_SCHEMA.names)).drop(
        "fields"
    )


def validate_fields(split_df: DataFrame) -> DataFrame:
    """Apply the ``validate_messages`` checks to messages already split into (possibly repaired) ``fields``."""
    decoded = parse_fields(split_df, split_df.columns)

    line = col("payload").cast("string")
    is_empty = coalesce(octet_length("payload"), lit(0)) == 0
    is_valid_text = ~is_empty & is_valid_utf8(line) & has_valid_quoting(line)
    unparseable_columns = [
        when(col(field.name).isNull() & (field_text(field.name) != ""), field.name)
        for field in SEGMENTS_SCHEMA
        if not isinstance(field.dataType, StringType)
    ]
    diagnostics = {
        "field_count": when(is_valid_text, array_size("fields")),
        "unreadable": coalesce(*unparseable_columns),
    }
    with_diagnostics = decoded.withColumns(diagnostics)

    field_count = col("field_count")
    reason = (
        when(is_empty, "empty")
        .when(field_count.isNull(), "bad_text")
        .when(field_count < len(SEGMENTS_SCHEMA), "too_few_fields")
        .when(field_count > len(SEGMENTS_SCHEMA), "too_many_fields")
        .when(col("unreadable").isNotNull(), "bad_value")
    )
    bad_column = when(field_count == len(SEGMENTS_SCHEMA), col("unreadable"))
    return with_diagnostics.withColumns(
        {"reason": reason, "bad_column": bad_column}
    ).drop("unreadable")
