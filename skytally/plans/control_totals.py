"""Row counts and control totals over stored results, used to reconcile one run against another."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import DateType, StringType, StructField

# SQL expression summed to produce each stage's control total.
_CONTROL_EXPRESSIONS = {
    "land_raw_offers": "length(leg_id)",
    "cleanse_offers": "travel_duration",
    "route_avg_base_fare": "avg_base_fare",
    "route_duration_stats": "avg_travel_duration",
    "offer_fare_difference": "abs(fare_difference)",
    "route_daily_cumulative_income": "cum_total_fare",
    "airport_non_stop_ranking": "airport_rank",
    "offer_route_distance_range": "max_travel_distance",
    "monthly_route_max_fare_ranking": "max_total_fare",
    "offer_running_airport_income": "cumulative_income",
    "airport_monthly_cumulative_income": "cumulative_income",
    "offer_airport_mean_fare_rank": "airport_rank",
    "stream_airplane_type_totals": "num_of_flights",
    "stream_layovers": "diff_in_minutes",
    "stream_daily_airline_flights": "flights_count",
}


def compute_control_totals(stage_outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per pipeline stage with its ``stage_no``, ``row_count`` and ``control_total``.

    The totals are sums of doubles, so compare them to about twelve significant digits.
    """
    stage_totals = [
        df.agg(
            lit(stage).alias("stage"),
            lit(stage_no).alias("stage_no"),
            count("*").alias("row_count"),
            coalesce(
                F.sum(expr(_CONTROL_EXPRESSIONS[stage]).cast("double")), lit(0.0)
            ).alias("control_total"),
        )
        for stage_no, (stage, df) in enumerate(stage_outputs.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, stage_totals)


def compute_column_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``report`` and ``column_name`` with its ``row_count`` and ``control_total``.

    Sums absolute values for numbers, lengths for strings and days since the epoch for dates, in one pass per table.
    """

    def build_totals_struct(field: StructField) -> Column:
        total = coalesce(F.sum(_magnitude(field).cast("double")), lit(0.0)).alias(
            "control_total"
        )
        return struct(
            lit(field.name.lower()).alias("column_name"),
            count("*").alias("row_count"),
            total,
        )

    report_totals = [
        df.agg(
            lit(report).alias("report"),
            array(*map(build_totals_struct, df.schema)).alias("columns"),
        )
        for report, df in reports.items()
    ]
    return reduce(DataFrame.union, report_totals).select("report", inline("columns"))


def _magnitude(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return length(field.name)
    if isinstance(field.dataType, DateType):
        return unix_date(field.name)
    return F.abs(col(field.name).cast("double"))
