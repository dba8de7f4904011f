"""Each model is evaluated on held-out rows and must avoid target leakage and handle edge-case rows."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, when

from skytally.models.distances import impute_distances
from skytally.models.fares import predict_fares, predict_rise_probabilities
from skytally.models.forecasts import airport_income_forecast
from skytally.schemas import CLEAN_OFFERS_SCHEMA, RAW_OFFERS_SCHEMA
from skytally.sources import tables
from skytally.statements import load_sql
from skytally.zones.cleansing import quotes, parse_column, cleanse_with_search_dates
from tests.building import day, make_df, offer, raw_offer
from tests.comparing import assert_matches_sql, assert_rows_equal, assert_tables_equal


def to_pandas(df: DataFrame) -> pd.DataFrame:
    decimal_casts = {
        name: col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


def mean_absolute_error(actual: pd.Series, predicted) -> float:
    return (actual - predicted).abs().mean()


def is_finite(values: pd.Series) -> bool:
    return np.isfinite(values).all()


def generate_market_data() -> list[dict]:
    """Generate offers whose fares scale with distance and tend to rise when few seats remain, plus a few outliers."""
    rng, rows = random.Random(0), []
    for leg_id in range(400):
        miles = 300 * rng.randint(1, 8)
        flight_date = day("2023-01-01") + timedelta(rng.randrange(90))
        fare = 40 + miles / 8
        for days_ahead in (30, 20, 10, 5):
            seats = rng.randint(1, 9)
            values = {
                "leg_id": leg_id,
                "flight_date": flight_date,
                "search_date": flight_date - timedelta(days_ahead),
            }
            values |= {
                "destination_airport": miles,
                "total_travel_distance": miles + rng.randint(0, 20),
            }
            values |= {"seats_remaining": seats, "total_fare": round(fare, 2)}
            rows.append(
                raw_offer(**{name: str(value) for name, value in values.items()})
            )
            fare *= 1.1 if rng.random() > seats / 9 else 1
    outliers = [
        {"total_fare": "9" * 12},
        {"total_travel_distance": "9" * 9},
        {"seats_remaining": "-99999"},
    ]
    return rows + [raw_offer(flight_date="2023-01-09", **values) for values in outliers]


@pytest.fixture(params=["built", "sample"])
def market(request, spark, medium_data) -> DataFrame:
    if request.param == "built":
        return make_df(spark, RAW_OFFERS_SCHEMA, generate_market_data())
    return tables.raw_offers(spark, medium_data)


def test_fare_predictions_beat_median_baseline(market):
    offers = cleanse_with_search_dates(market)
    predictions = to_pandas(predict_fares(offers))
    priced_offers = to_pandas(offers.where("total_fare > 0"))
    median = priced_offers[
        priced_offers.flight_date < predictions.flight_date.min()
    ].total_fare.median()
    assert mean_absolute_error(
        predictions.total_fare, predictions.predicted_fare
    ) < 0.8 * mean_absolute_error(predictions.total_fare, median)


def test_fare_rise_predictions_exceed_auc_threshold(market):
    predictions = to_pandas(predict_rise_probabilities(quotes(market))).dropna()
    fare_rose = predictions.fare_rose.astype(bool)
    roc_auc = (
        predictions.rise_probability.rank()[fare_rose].mean()
        - (fare_rose.sum() + 1) / 2
    ) / (~fare_rose).sum()
    assert roc_auc > 0.66


def test_predicts_fare_rise_for_each_search_date_without_lookahead(spark, odd_data):
    flight_dates = {"a": "2023-01-10", "b": "2023-01-15"}
    extra_offers = [
        raw_offer(
            leg_id=leg_id,
            flight_date=flight_dates[leg_id],
            search_date=f"2023-01-0{n}",
            total_fare=str(90 + n % 3),
        )
        for leg_id in flight_dates
        for n in range(1, 8)
    ]
    raw_df = tables.raw_offers(spark, odd_data)
    quotes_df = quotes(raw_df.union(make_df(spark, RAW_OFFERS_SCHEMA, extra_offers)))
    is_extra = col("leg_id").isin(*flight_dates)
    predictions_df = predict_rise_probabilities(quotes_df)
    expected_sql = f"""
        SELECT
            leg_id, search_date, min(total_fare) AS total_fare,
            lead(min(total_fare)) OVER (PARTITION BY leg_id ORDER BY search_date) > min(total_fare) AS fare_rose
        FROM ({load_sql("quotes")})
        GROUP BY leg_id, search_date
        QUALIFY day(min(min(flight_date)) OVER (PARTITION BY leg_id)) % 5 = 0
    """
    assert_matches_sql(
        predictions_df.where(~is_extra).drop("rise_probability"), expected_sql, odd_data
    )
    assert to_pandas(predictions_df).rise_probability.between(0, 1).all()

    is_observed = ~is_extra | (col("search_date") < "2023-01-04")
    cutoff_predictions_df = predict_rise_probabilities(quotes_df.where(is_observed))
    assert_tables_equal(
        cutoff_predictions_df.drop("fare_rose"),
        predictions_df.where(is_observed).drop("fare_rose"),
    )


def test_imputed_distances_beat_median_baseline(market):
    imputed = to_pandas(impute_distances(market)).dropna()
    actual = imputed.total_travel_distance
    assert mean_absolute_error(
        actual, imputed.predicted_distance
    ) < 0.5 * mean_absolute_error(actual, actual.median())


def test_imputes_distances_for_edge_cases_without_target_leakage(spark, odd_data):
    raw_df = tables.raw_offers(spark, odd_data)
    distance_col = "total_travel_distance"
    imputed_df = impute_distances(raw_df)
    expected_sql = f"""
        SELECT
            leg_id, starting_airport, destination_airport, flight_date,
            if({distance_col} IS NULL, 'missing', 'held_out') AS row_kind, {distance_col}
        FROM ({load_sql("typed_raw_offers")})
        WHERE COLUMNS(* EXCLUDE (raw, search_date, {distance_col})) IS NOT NULL
            AND ({distance_col} IS NULL OR day(flight_date) % 5 = 0)
    """
    assert_matches_sql(imputed_df.drop("predicted_distance"), expected_sql, odd_data)
    predicted = to_pandas(imputed_df).predicted_distance
    assert is_finite(predicted) and (predicted >= 0).all()

    is_held_out = (dayofmonth(parse_column("flight_date")) % 5 == 0) & parse_column(
        distance_col
    ).isNotNull()
    perturbed_df = raw_df.withColumn(
        distance_col, when(is_held_out, "7").otherwise(col(distance_col))
    )
    assert_tables_equal(
        impute_distances(perturbed_df).drop(distance_col), imputed_df.drop(distance_col)
    )


@pytest.mark.parametrize("training_rows", [0, 2])
def test_models_predict_with_little_or_no_training_data(spark, training_rows):
    training_offers = [
        raw_offer(leg_id="a", flight_date="2023-01-09", search_date=f"2023-01-0{n}")
        for n in (1, 2)
    ]
    raw_df = make_df(
        spark,
        RAW_OFFERS_SCHEMA,
        [raw_offer(starting_airport="NEW"), *training_offers[:training_rows]],
    )
    assert (
        to_pandas(predict_fares(cleanse_with_search_dates(raw_df), test_days=1))
        .predicted_fare.between(0.01, 101)
        .item()
    )
    assert (
        to_pandas(predict_rise_probabilities(quotes(raw_df)))
        .rise_probability.between(0, 0.5)
        .item()
    )
    assert (
        to_pandas(impute_distances(raw_df)).predicted_distance.between(0, 1944).item()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    offers = tables.clean_offers(spark, medium_data)
    forecast = to_pandas(airport_income_forecast(offers))
    daily_income = (
        to_pandas(offers).groupby(["starting_airport", "flight_date"]).total_fare.sum()
    )
    forecast_start = forecast.flight_date.min()
    baseline = [
        daily_income.get(
            (
                airport,
                forecast_start + timedelta((flight_date - forecast_start).days % 7 - 7),
            ),
            0.0,
        )
        for airport, flight_date in zip(forecast.starting_airport, forecast.flight_date)
    ]
    assert mean_absolute_error(
        forecast.actual_income, forecast.forecast_income
    ) < mean_absolute_error(forecast.actual_income, baseline)


def test_forecast_follows_weekly_seasonality_regardless_of_test_period_values(spark):
    dates = [day("2023-01-02") + timedelta(n) for n in range(49)]
    regular_offers = [
        offer(fare=100 + 10 * flight_date.weekday(), flight_date=flight_date)
        for flight_date in dates[:35]
    ]
    outliers = [
        offer(fare=99_999, flight_date=dates[30]),
        offer("NEG-X", -5, flight_date=dates[3]),
    ]
    held_out_offers = [
        offer(fare=7, flight_date=dates[-1]),
        offer("NEW-X", flight_date=dates[-1]),
    ]
    forecast_df = airport_income_forecast(
        make_df(spark, CLEAN_OFFERS_SCHEMA, regular_offers + outliers + held_out_offers)
    )
    expected_atl = [
        (
            "ATL",
            flight_date,
            7.0 * (flight_date == dates[-1]),
            100.0 + 10 * flight_date.weekday(),
        )
        for flight_date in dates[35:]
    ]
    assert_rows_equal(
        forecast_df,
        expected_atl + [("NEG", flight_date, 0.0, 0.0) for flight_date in dates[35:]],
    )
