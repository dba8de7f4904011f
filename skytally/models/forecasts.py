"""Forecast each airport's daily income."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    median,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from skytally.storage import checkpoint_df


def airport_income_forecast(
    offers: DataFrame, test_days: int = 14, lookback_days: int = 56
) -> DataFrame:
    """Return each airport's actual and forecast income for the last ``test_days`` days, training on earlier days.

    The forecast is the airport's level times the network-wide weekday seasonality. The level is the median
    deseasonalised income over the last ``lookback_days`` training days, which is robust to outliers such as
    holidays and erroneous fares. Days without offers count as 0.
    """
    daily_income = checkpoint_df(
        offers.groupBy("starting_airport", unix_date("flight_date").alias("day")).agg(
            F.sum("total_fare").cast("double").alias("income")
        )
    )
    first_day, last_day = daily_income.agg(F.min("day"), F.max("day")).fillna(0).first()
    first_test_day = last_day - test_days + 1
    training_period = range(
        max(first_day, first_test_day - lookback_days), first_test_day
    )
    seasonality = lit(_weekday_seasonality(daily_income, training_period))

    def get_seasonal_factor(day: Column) -> Column:
        return seasonality[pmod(day, 7)]

    def get_income(day: Column) -> Column:
        return coalesce(try_element_at("incomes", day), lit(0.0))

    # Each airport's map holds at most lookback_days + test_days entries.
    recent_entry = when(
        col("day") >= first_test_day - lookback_days, struct("day", "income")
    )
    airports = (
        daily_income.groupBy("starting_airport")
        .agg(
            map_from_entries(collect_list(recent_entry)).alias("incomes"),
            F.min("day").alias("since"),
        )
        .filter(col("since") < first_test_day)
    )
    deseasonalised = transform(
        _int_array_literal(training_period),
        lambda day: try_divide(get_income(day), get_seasonal_factor(day)),
    )
    sorted_values = sort_array(array_compact(deseasonalised))
    level = greatest(
        get(sorted_values, ((array_size(sorted_values) - 1) / 2).cast("int")), lit(0.0)
    )

    day = col("day")
    test_period = explode(_int_array_literal(range(first_test_day, last_day + 1)))
    return (
        airports.withColumn("level", level)
        .withColumn("day", test_period)
        .select(
            "starting_airport",
            date_from_unix_date(day).alias("flight_date"),
            get_income(day).alias("actual_income"),
            F.round(col("level") * get_seasonal_factor(day), 2).alias(
                "forecast_income"
            ),
        )
    )


def _weekday_seasonality(daily_income: DataFrame, days: range) -> list[float]:
    """Return the median network income per weekday (epoch day modulo 7), or equal weights for fewer than 7 days."""
    if len(days) < 7:
        return [1.0] * 7
    network_income = (
        daily_income.filter(col("day").between(days[0], days[-1]))
        .groupBy("day")
        .agg(F.sum("income").alias("income"))
    )
    medians = dict(
        network_income.groupBy(pmod("day", 7))
        .agg(F.round(median("income"), 2))
        .collect()
    )
    return [max(medians.get(weekday, 0.0), 0.0) for weekday in range(7)]


def _int_array_literal(values: range) -> Column:
    return lit(list(values)).cast("array<int>")
