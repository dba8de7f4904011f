"""Profile raw data quality and quarantine the rows that cleansing rejects."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from skytally.functions.parsing import read_duration, read_strict_duration
from skytally.operators.projection import select_once
from skytally.schemas import CLEAN_OFFERS_SCHEMA, RAW_OFFERS_SCHEMA
from skytally.sinks.store import Table
from skytally.zones.cleansing import cleanse_zone, is_missing, parse_column
from skytally.zones.formats import CleanZone, RawZone

QUARANTINED_OFFERS_SCHEMA = (
    StructType([*RAW_OFFERS_SCHEMA])
    .add("missing_columns", "string")
    .add("unreadable_columns", "string")
)

# A row's errors are encoded as a bitmask with one bit per raw column.
_COLUMN_BITS = {
    name: 1 << position for position, name in enumerate(RAW_OFFERS_SCHEMA.names)
}
_REQUIRED_COLUMNS_MASK = sum(_COLUMN_BITS[name] for name in CLEAN_OFFERS_SCHEMA.names)


def profile_durations(raw_offers: DataFrame) -> DataFrame:
    """Count the ``offers`` per distinct duration string, and parse it into ``minutes`` and ``strict_minutes``.

    Strict cleansing would reject the strings that have ``minutes`` but null ``strict_minutes``.
    """
    text = trim("travel_duration")
    duration_counts = raw_offers.groupBy("travel_duration").agg(
        count("*").alias("offers")
    )
    return duration_counts.withColumns(
        {"minutes": read_duration(text), "strict_minutes": read_strict_duration(text)}
    )


def rejected_offers(raw_offers: DataFrame) -> DataFrame:
    """Return the raw rows that cleansing rejects, unchanged, with the names of their missing and unparseable columns."""

    def concat_matching_names(condition: Callable[[str], Column]) -> Column:
        return concat_ws(
            ",", *[when(condition(name), name) for name in CLEAN_OFFERS_SCHEMA.names]
        )

    return (
        _with_error_mask(raw_offers)
        .filter(_fatal_error_mask() != 0)
        .select(
            *RAW_OFFERS_SCHEMA.names,
            concat_matching_names(is_missing).alias("missing_columns"),
            concat_matching_names(_is_unparseable).alias("unreadable_columns"),
        )
    )


def cleanse_with_quarantine(
    raw_zone: RawZone, clean_zone: CleanZone, quarantine: Table
) -> None:
    """Cleanse the raw zone and quarantine the rejected rows so they can be corrected and reloaded."""
    quarantine.replace(rejected_offers(raw_zone.read()))
    cleanse_zone(raw_zone, clean_zone)


def profile_columns(raw_offers: DataFrame) -> DataFrame:
    """Return one row per raw column with its missing, unparseable and distinct value counts and maximum length.

    ``sole_fault_count`` is the number of rows rejected only because of this column, which fixing it would recover.
    """
    metrics = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing(name)).alias("missing_count"),
            count_if(_is_unparseable(name)).alias("unreadable_count"),
            count_if(_fatal_error_mask() == _COLUMN_BITS[name]).alias(
                "sole_fault_count"
            ),
            F.max(length(name)).alias("max_length"),
        )
        for name in RAW_OFFERS_SCHEMA.names
    ]
    counts = (
        _with_error_mask(raw_offers)
        .agg(array(*metrics).alias("columns"))
        .select(inline("columns"))
    )
    distinct_values = raw_offers.unpivot(
        [], RAW_OFFERS_SCHEMA.names, "column_name", "value"
    ).distinct()
    distinct_counts = distinct_values.groupBy("column_name").agg(
        count("value").alias("distinct_count")
    )
    return counts.join(distinct_counts, "column_name", "left").select(
        *counts.columns[:-1],
        coalesce("distinct_count", lit(0)).alias("distinct_count"),
        "max_length",
    )


def _with_error_mask(raw_offers: DataFrame) -> DataFrame:
    error_mask = sum(
        when(parse_column(name).isNull(), bit).otherwise(0)
        for name, bit in _COLUMN_BITS.items()
    )
    return select_once(raw_offers, RAW_OFFERS_SCHEMA.names, {"faults": error_mask})


def _fatal_error_mask() -> Column:
    return col("faults").bitwiseAND(_REQUIRED_COLUMNS_MASK)


def _is_unparseable(name: str) -> Column:
    return (col("faults").bitwiseAND(_COLUMN_BITS[name]) != 0) & ~is_missing(name)
