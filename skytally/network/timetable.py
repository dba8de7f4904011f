"""Extract individual flights and the latest values per leg from the segment table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)

from skytally.functions.parsing import null_if_missing

FLIGHT_KEY = ["from_airport", "to_airport", "departure_time", "arrival_time"]

# Minimum time a passenger needs to change planes.
MIN_CONNECTION_MINUTES = 45


def unpivot_segments(segments: DataFrame) -> DataFrame:
    """Unpivot each leg into two rows, one per segment, replacing the missing-value sentinel with null."""
    return segments.select(inline(array(_segment("first"), _segment("second"))))


def build_timetable(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct flights that arrive after departure and have non-null airports, times and ``extra_cols``."""
    flights = unpivot_segments(segments).select(*FLIGHT_KEY, *extra_cols).dropna()
    return flights.filter(col("arrival_time") > col("departure_time")).distinct()


def get_latest_non_null(
    segments: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Return the latest non-missing value of a string column for each ``leg_id``, as ``output_col``.

    The latest revision has the highest id; ties are broken by the smallest value. Spark also applies the row number
    limit before the shuffle, so a leg with many revisions shuffles only one row per task.
    """
    latest_first = Window.partitionBy("leg_id").orderBy(
        desc_nulls_last("id"), output_col
    )
    return (
        segments.select("leg_id", "id", null_if_missing(input_col).alias(output_col))
        .dropna(subset=["leg_id", output_col])
        .withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .select("leg_id", output_col)
    )


def _segment(ordinal: str) -> Column:
    prefix = f"{ordinal}_segment"
    return struct(
        lit(ordinal == "second").alias("is_second"),
        null_if_missing(f"{prefix}_airline_name").alias("airline_name"),
        null_if_missing(f"{prefix}_equipment_description").alias(
            "equipment_description"
        ),
        null_if_missing(f"{prefix}_departure_airport_code").alias("from_airport"),
        null_if_missing(f"{prefix}_arrival_airport_code").alias("to_airport"),
        col(f"{prefix}_departure_time_raw").alias("departure_time"),
        col(f"{prefix}_arrival_time_raw").alias("arrival_time"),
        col(f"{prefix}_duration_in_seconds").alias("seconds"),
        col(f"{prefix}_distance").alias("distance"),
    )
