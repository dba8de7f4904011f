"""Predict offer fares and the probability that a leg's fare will rise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    dayofmonth,
    desc,
    exp,
    lag,
    lead,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from skytally.models.linear import clip, fit_logistic_regression, fit_linear_regression
from skytally.operators.lookup import join_lookup
from skytally.schemas import ROUTE_COLUMNS
from skytally.storage import materialize

# Number of offers at which a route's mean residual is given 50% weight.
_SHRINKAGE_PRIOR_COUNT = 20


def predict_fares(offers: DataFrame, test_days: int = 28) -> DataFrame:
    """Compute a ``predicted_fare`` for offers on the latest ``test_days`` flight dates, training on earlier dates.

    ``offers`` must be cleansed and have a nullable ``search_date``. The log fare is regressed on trip attributes,
    timing and seats remaining, then adjusted by each route's mean residual, shrunk towards zero.
    """
    priced_offers = materialize(
        offers.filter(col("total_fare") > 0).drop("base_fare", "elapsed_days")
    )
    is_test = col("flight_date") >= _test_start_date(priced_offers, test_days)
    train_df = priced_offers.filter(~is_test)

    log_fare = log("total_fare")
    predicted_log_fare = fit_linear_regression(train_df, log_fare, _fare_features())
    residual_sum = F.sum(clip(log_fare - predicted_log_fare, -0.5, 0.5))
    route_effects = train_df.groupBy(*ROUTE_COLUMNS).agg(
        (residual_sum / (count("*") + _SHRINKAGE_PRIOR_COUNT)).alias("level")
    )

    predicted_fare = clip(
        exp(predicted_log_fare + coalesce("level", lit(0.0))), 0.01, 1e16
    )
    return join_lookup(
        priced_offers.filter(is_test), route_effects, ROUTE_COLUMNS, "left"
    ).select(
        "leg_id",
        *ROUTE_COLUMNS,
        "flight_date",
        "total_fare",
        F.round(predicted_fare, 2).alias("predicted_fare"),
    )


def predict_rise_probabilities(quotes: DataFrame) -> DataFrame:
    """Return the probability and actual outcome of a fare rise at the next search, per test leg and search date.

    A leg is in the test set if the day of month of its earliest flight date is divisible by 5; the rest are used
    for training. Features use only data known on the search date: seats, days to departure and last fare change.
    """
    cheapest_offer = F.min(struct("total_fare", "seats_remaining")).alias("offer")
    daily_quotes = quotes.groupBy("leg_id", "search_date").agg(
        cheapest_offer, F.min("flight_date").alias("flight_date")
    )
    leg_window = Window.partitionBy("leg_id").orderBy("search_date")
    unbounded_window = leg_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fare = col("offer.total_fare")
    observations = materialize(
        daily_quotes.select(
            "leg_id",
            "search_date",
            "flight_date",
            "offer.*",
            lag(fare).over(leg_window).alias("previous_fare"),
            (lead(fare).over(leg_window) > fare).alias("fare_rose"),
            (dayofmonth(F.min("flight_date").over(unbounded_window)) % 5 == 0).alias(
                "is_test"
            ),
        )
    )
    train_df = observations.filter(~col("is_test") & col("fare_rose").isNotNull())
    probability = fit_logistic_regression(train_df, col("fare_rose"), _rise_features())
    return observations.filter("is_test").select(
        "leg_id",
        "search_date",
        "total_fare",
        "fare_rose",
        F.round(probability, 6).alias("rise_probability"),
    )


def _test_start_date(offers: DataFrame, test_days: int) -> Column:
    test_dates = (
        offers.select("flight_date")
        .distinct()
        .orderBy(desc("flight_date"))
        .limit(test_days)
    )
    epoch_day = test_dates.agg(unix_date(F.min("flight_date"))).first()[0]
    return date_from_unix_date(lit(epoch_day).cast("int"))


def _days_ahead() -> Column:
    return clip(datediff("flight_date", "search_date"), 0, 120)


def _seats_remaining() -> Column:
    return clip("seats_remaining", 0, 10)


def _fare_features() -> list[Column]:
    miles = clip("total_travel_distance", 50, 12_000)
    return [
        log(miles),
        sqrt(miles),
        log(clip("travel_duration", 20, 3_000)),
        col("is_non_stop"),
        _seats_remaining(),
        log1p(_days_ahead()),
        col("search_date").isNull(),
        *[F.weekday("flight_date") == weekday for weekday in range(1, 7)],
    ]


def _rise_features() -> list[Column]:
    relative_change = (
        try_divide(col("total_fare").cast("double"), col("previous_fare")) - 1
    )
    return [
        _seats_remaining(),
        (_seats_remaining() - 5) ** 2,
        log1p(_days_ahead()),
        clip(coalesce(relative_change, lit(0.0)), -0.3, 0.3),
    ]
