from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skytally.functions import exact, times
from tests.building import at, day, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows


def test_decimal_mean_is_not_rounded(spark):
    fares = make_df(
        spark, "fare decimal(18,2)", [(Decimal(fare),) for fare in ("0.01", "0", "0")]
    )
    assert collect_sorted_rows(fares.agg(exact.mean("fare").alias("mean"))) == [
        (0.01 / 3,)
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large = 10**17
    pairs = [
        (1, 3),
        (2, 6),
        (large, 3 * large + 1),
        (large, 3 * large - 1),
        (-1, 3),
        (-large, 3 * large + 1),
        (0, 5),
        (-7, 2),
    ]
    rank = F.rank().over(Window.orderBy(exact.fraction_sort_key(col("a"), col("b"))))
    expected = [
        (*pair, 1 + sum(Fraction(*other) < Fraction(*pair) for other in pairs))
        for pair in pairs
    ]
    assert_rows_equal(
        make_df(spark, "a long, b long", pairs).withColumn("rank", rank), expected
    )


def test_comoment_is_exact_beyond_double_precision(spark):
    int_max = 2**31 - 1
    points = make_df(
        spark,
        "x int, y int",
        [(int_max, int_max), (int_max - 1, int_max), (int_max - 1, int_max - 1)],
    )
    assert collect_sorted_rows(
        points.agg(exact.comoment(col("x"), col("y")).alias("comoment"))
    ) == [(1.0,)]


def test_dates_and_month_labels_use_utc(spark):
    expected = [
        (at("2023-01-01 00:00"), day("2023-01-01"), "2023-01"),
        (at("2022-12-31 23:59:59.999999"), day("2022-12-31"), "2022-12"),
        (at("1969-12-31 23:59:59.5"), day("1969-12-31"), "1969-12"),
    ]
    dates = make_df(
        spark, "instant timestamp", [row[:1] for row in expected]
    ).withColumn("day", times.utc_date("instant"))
    assert_rows_equal(dates.withColumn("month", times.month_label("day")), expected)


def test_minutes_between_truncates_timestamps_to_seconds(spark):
    intervals = make_df(
        spark,
        "a timestamp, b timestamp",
        [(at("2023-01-01 10:00:00.9"), at("2023-01-01 10:00:30.1"))],
    )
    assert collect_sorted_rows(
        intervals.select(times.minutes_between("a", "b").alias("minutes"))
    ) == [(0.5,)]
