"""Impute missing travel distances, the most common reason an offer is dropped during cleansing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    expm1,
    greatest,
    least,
    log,
    log1p,
    when,
)

from skytally.models.linear import clip, fit_linear_regression
from skytally.operators.lookup import join_lookup
from skytally.operators.quantiles import MEDIAN, quantile, with_ranks
from skytally.schemas import CLEAN_OFFERS_SCHEMA, ROUTE_COLUMNS
from skytally.storage import materialize
from skytally.zones.cleansing import parse_offers

_DISTANCE_COLUMN = "total_travel_distance"
_TRIP_KEYS = ["one_end", "other_end", "is_non_stop"]


def impute_distances(raw_offers: DataFrame) -> DataFrame:
    """Compute a ``predicted_distance`` for offers missing only their distance, and for a holdout set.

    ``row_kind`` is ``missing``, or ``held_out`` for flights on a day of month divisible by 5. The prediction is the
    median distance of training offers with the same airport pair (in either direction) and non-stop flag. If
    there are none, it falls back to a regression on travel duration, fare and the non-stop flag.
    """
    row_kind = (
        when(col(_DISTANCE_COLUMN).isNull(), "missing")
        .when(dayofmonth("flight_date") % 5 == 0, "held_out")
        .otherwise("training")
    )
    usable_offers = parse_offers(raw_offers).dropna(
        subset=[name for name in CLEAN_OFFERS_SCHEMA.names if name != _DISTANCE_COLUMN]
    )
    offers = materialize(
        usable_offers.drop("base_fare", "elapsed_days", "seats_remaining")
    ).withColumns(
        {
            "row_kind": row_kind,
            "one_end": least(*ROUTE_COLUMNS),
            "other_end": greatest(*ROUTE_COLUMNS),
        }
    )
    is_training = col("row_kind") == "training"
    train_df = offers.filter(is_training & (col(_DISTANCE_COLUMN) >= 0))

    ranked_counts = with_ranks(
        train_df.groupBy(*_TRIP_KEYS, _DISTANCE_COLUMN).count(),
        _TRIP_KEYS,
        _DISTANCE_COLUMN,
        "count",
    )
    medians = ranked_counts.groupBy(*_TRIP_KEYS).agg(
        quantile(_DISTANCE_COLUMN, MEDIAN).cast("double").alias("median")
    )
    regression_estimate = F.round(
        clip(
            expm1(
                fit_linear_regression(
                    train_df, log1p(_DISTANCE_COLUMN), _distance_features()
                )
            ),
            0,
            2**31,
        ),
        1,
    )
    return join_lookup(offers.filter(~is_training), medians, _TRIP_KEYS, "left").select(
        "leg_id",
        *ROUTE_COLUMNS,
        "flight_date",
        "row_kind",
        _DISTANCE_COLUMN,
        coalesce("median", regression_estimate).alias("predicted_distance"),
    )


def _distance_features() -> list[Column]:
    log_minutes = log(clip("travel_duration", 20, 3_000))
    non_stop = col("is_non_stop").cast("double")
    return [
        log_minutes,
        non_stop,
        log_minutes * non_stop,
        log(clip("total_fare", 20, 5_000)),
    ]
