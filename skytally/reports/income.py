"""Income rollups, airline income shares and the incrementally updated monthly income report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    from_json,
    grouping,
    lag,
    lit,
    rank,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructType

from skytally.functions.exact import safe_divide
from skytally.functions.times import month_label, month_start
from skytally.network.timetable import get_latest_non_null
from skytally.reports.curated import airport_monthly_income, with_cumulative_income
from skytally.schemas import ROUTE_COLUMNS
from skytally.sinks.store import Store

_AIRPORT_MONTH_KEY = ["starting_airport", "month"]
_AMOUNT_COLUMNS = ["total_income", "cumulative_income"]

# Amounts are stored as decimals, since a double would lose cents from one refresh to the next.
_STORED_INCOME_SCHEMA = (
    StructType()
    .add("starting_airport", StringType())
    .add("month", StringType())
    .add("total_income", DecimalType(38, 2))
    .add("cumulative_income", DecimalType(38, 2))
    .add("merge_action", StringType())
    .add("deliveries", StringType())
)


def rollup(offers: DataFrame) -> DataFrame:
    """Roll up monthly income at route, airport and network level, with month-over-month growth.

    Growth is null where the previous calendar month has no positive income.
    """
    # Pre-aggregate by route so that the grouping sets don't expand every offer into three rows.
    route_totals = offers.groupBy(
        month_start("flight_date").alias("first_day"), *ROUTE_COLUMNS
    ).agg(count("*").alias("offers"), F.sum("total_fare").alias("income"))
    grouping_sets = [
        ["first_day", *ROUTE_COLUMNS],
        ["first_day", "starting_airport"],
        ["first_day"],
    ]
    report_level = (
        when(grouping("starting_airport") == 1, "network")
        .when(grouping("destination_airport") == 1, "airport")
        .otherwise("route")
    )
    totals = route_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        report_level.alias("report_level"),
        F.sum("offers").alias("offers"),
        F.sum("income").alias("income"),
    )
    month_window = Window.partitionBy("report_level", *ROUTE_COLUMNS).orderBy(
        "first_day"
    )
    previous = lag(struct("first_day", "income")).over(month_window)
    previous_income = col("previous.income")
    is_comparable = (add_months("previous.first_day", 1) == col("first_day")) & (
        previous_income > 0
    )
    return totals.withColumn("previous", previous).select(
        "report_level",
        month_label("first_day").alias("month"),
        *ROUTE_COLUMNS,
        "offers",
        col("income").cast("double").alias("total_income"),
        when(
            is_comparable,
            100 * safe_divide(col("income") - previous_income, previous_income),
        ).alias("growth_percentage"),
    )


def compute_airline_shares(offers: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each airline's income share and rank per route. Legs with an unknown airline are grouped under null.

    A leg's airline is the first-segment airline in its latest revision. Both sides are aggregated by leg before
    the join, so a leg with many quotes or revisions neither skews the join nor double-counts income.
    """
    leg_airlines = get_latest_non_null(
        segments, "first_segment_airline_name", "airline_name"
    )
    leg_totals = (
        offers.filter(col("total_fare") > 0)
        .groupBy("leg_id", *ROUTE_COLUMNS)
        .agg(count("*").alias("offers"), F.sum("total_fare").alias("income"))
    )
    airline_totals = (
        leg_totals.join(leg_airlines, "leg_id", "left")
        .groupBy(*ROUTE_COLUMNS, "airline_name")
        .agg(F.sum("offers").alias("offers"), F.sum("income").alias("income"))
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    return airline_totals.select(
        *ROUTE_COLUMNS,
        "airline_name",
        "offers",
        col("income").cast("double").alias("total_income"),
        (100 * safe_divide(col("income"), F.sum("income").over(route_window))).alias(
            "income_percentage"
        ),
        rank().over(route_window.orderBy(desc("income"))).alias("airline_rank"),
    )


class MonthlyIncomeReport:
    """Stored monthly and cumulative income per airport, updated incrementally one delivery at a time.

    ``merge_action`` records whether a row was ``inserted``, ``updated`` or ``kept``. Each row lists the IDs of
    the deliveries applied to it, so amounts and merge metadata change in a single write and stay consistent.
    """

    def __init__(self, store: Store, name: str = "monthly_income"):
        self._table = store.keyed(name, _AIRPORT_MONTH_KEY)

    def start_from(self, offers: DataFrame) -> None:
        report = with_cumulative_income(airport_monthly_income(offers))
        self._table.replace(
            _cast_to_stored_schema(
                report.withColumns(
                    {"merge_action": lit("kept"), "deliveries": lit("[]")}
                )
            )
        )

    def add(self, offers: DataFrame, delivery_id: str) -> bool:
        """Idempotently merge in the income of cleansed offers. Return False if ``delivery_id`` was already applied."""
        stored = self._table.read(_STORED_INCOME_SCHEMA)
        applied_ids = from_json(
            coalesce("deliveries", lit("[]")), ArrayType(StringType())
        )
        if not stored.filter(array_contains(applied_ids, delivery_id)).isEmpty():
            return False

        new_income = airport_monthly_income(offers).withColumnRenamed(
            "total_income", "delivered"
        )
        has_new_income = col("delivered").isNotNull()
        joined = stored.withColumn("before", struct(*_AMOUNT_COLUMNS)).join(
            new_income, _AIRPORT_MONTH_KEY, "full"
        )
        total = coalesce(
            col("total_income") + col("delivered"), "total_income", "delivered"
        )
        refreshed = with_cumulative_income(joined.withColumn("total_income", total))

        has_changed = ~struct(*_AMOUNT_COLUMNS).eqNullSafe(col("before"))
        current_action = coalesce("merge_action", lit("inserted"))
        merge_metadata = {
            "merge_action": when(
                has_changed & (current_action == "kept"), "updated"
            ).otherwise(current_action),
            "deliveries": to_json(
                when(has_new_income, array_append(applied_ids, delivery_id)).otherwise(
                    applied_ids
                )
            ),
        }
        self._table.upsert(
            _cast_to_stored_schema(
                refreshed.filter(has_changed | has_new_income).withColumns(
                    merge_metadata
                )
            )
        )
        return True

    def read(self) -> DataFrame:
        stored = self._table.read(_STORED_INCOME_SCHEMA)
        return stored.select(
            *_AIRPORT_MONTH_KEY,
            *[col(name).cast("double") for name in _AMOUNT_COLUMNS],
            "merge_action",
        )


def _cast_to_stored_schema(report: DataFrame) -> DataFrame:
    return report.select(
        *[col(field.name).cast(field.dataType) for field in _STORED_INCOME_SCHEMA]
    )
