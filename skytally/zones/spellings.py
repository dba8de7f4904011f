"""Find canonical airport, airline and aircraft type spellings. Case and whitespace variants split groups in reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    lower,
    replace,
    struct,
    translate,
    trim,
)

from skytally.schemas import NULL_MARKER, ROUTE_COLUMNS, SEGMENTS_SCHEMA

_KIND_BY_SUFFIX = {
    "airport_code": "airport",
    "airline_name": "airline",
    "equipment_description": "equipment",
}


def find_canonical_spellings(offers: DataFrame, segments: DataFrame) -> DataFrame:
    """Map each ``spelling`` of each ``kind`` to its most frequent variant, ignoring case and surrounding spaces.

    Ties are broken lexicographically. Values are aggregated first, so the window processes one row per distinct spelling.
    """
    segment_kinds = {
        name: kind
        for name in SEGMENTS_SCHEMA.names
        for suffix, kind in _KIND_BY_SUFFIX.items()
        if name.endswith(suffix)
    }
    unpivoted = _unpivot_spellings(
        offers, dict.fromkeys(ROUTE_COLUMNS, "airport")
    ).union(_unpivot_spellings(segments, segment_kinds))
    spelling = col("spelling")
    occurrences = col("occurrences")
    spelling_counts = (
        unpivoted.filter((spelling != NULL_MARKER) & (trim(spelling) != ""))
        .groupBy("kind", "spelling")
        .agg(count("*").alias("occurrences"))
    )
    variant_window = Window.partitionBy("kind", _lower_case(trim(spelling)))
    return spelling_counts.select(
        "*",
        F.min(struct(-occurrences, spelling))
        .over(variant_window)["spelling"]
        .alias("standard_spelling"),
        F.sum(occurrences).over(variant_window).alias("group_occurrences"),
    )


def _unpivot_spellings(df: DataFrame, kind_by_column: dict[str, str]) -> DataFrame:
    structs = [
        struct(lit(kind).alias("kind"), col(name).alias("spelling"))
        for name, kind in kind_by_column.items()
    ]
    return df.select(inline(array(*structs)))


def _lower_case(text: Column) -> Column:
    """Lowercase by Unicode's default rules, first mapping the letters that Turkish and Lithuanian locales treat differently."""
    return lower(replace(translate(text, "IJÌÍĨĮ", "ijìíĩį"), lit("İ"), lit("i\u0307")))
