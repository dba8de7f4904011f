import math
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, when

from skytally.operators.ordered import with_global_row_number, with_running_total
from skytally.operators.quantiles import (
    quantile,
    compute_bucketed_quantiles,
    with_ranks,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.inspecting import largest_task_share


@pytest.fixture
def rows(spark):
    """Return skewed data: group 0 holds two thirds of the rows, half of them identical. Some groups and steps are null."""
    row_id = col("id")
    return spark.range(30_000, numPartitions=8).select(
        when(row_id % 3 != 0, 0).otherwise(nullif(row_id % 50, lit(7))).alias("group"),
        when(row_id % 3 == 1, 500)
        .otherwise(nullif(row_id % 997, lit(5)))
        .alias("step"),
        when(row_id % 3 == 1, 1).otherwise(row_id % 11 - 4).alias("amount"),
    )


@pytest.mark.parametrize("slices", [1, 2, 7, 40])
def test_running_total_matches_window_sum(rows, slices):
    window_sum = F.sum("amount").over(Window.partitionBy("group").orderBy("step"))
    totals_df = with_running_total(rows, ["group"], ["step"], "amount", "total", slices)
    assert_tables_equal(totals_df, rows.withColumn("total", window_sum))


def test_running_total_handles_fewer_rows_than_partitions(spark):
    df = make_df(spark, "group string, step int", [("a", 2), ("a", 1), ("b", 5)])
    totals_df = with_running_total(df, ["group"], ["step"], "step", "total", slices=9)
    assert_rows_equal(totals_df, [("a", 1, 1), ("a", 2, 3), ("b", 5, 5)])


def test_running_total_distributes_skewed_group_and_ties_across_tasks(rows):
    assert (
        largest_task_share(
            with_running_total(rows, ["group"], ["step"], "amount", "total", 8)
        )
        < 0.22
    )


def test_global_row_number_follows_sort_order_without_gaps(rows):
    order_by = ["group", desc("step"), "amount"]
    numbered = with_global_row_number(rows, order_by, "position", slices=7).toArrow()
    assert numbered["position"].to_pylist() == list(range(1, 30_001))
    assert (
        numbered.drop_columns("position").to_pylist()
        == rows.orderBy(*order_by).toArrow().to_pylist()
    )


def test_global_row_number_distributes_duplicates_across_tasks(rows):
    assert (
        largest_task_share(
            with_global_row_number(rows, rows.columns, "position", slices=8)
        )
        < 0.22
    )


@pytest.mark.parametrize("share", [Fraction(1, 4), Fraction(1, 2), Fraction(9, 10)])
def test_quantiles_use_nearest_rank(spark, share):
    groups = {
        size: sorted(n * n % 13 - 4 for n in range(size)) for size in range(1, 22)
    }
    values_df = make_df(
        spark,
        "size int, value int",
        [(size, value) for size in groups for value in groups[size]],
    )
    ranked_df = with_ranks(
        values_df.groupBy("size", "value").count(), ["size"], "value", "count"
    )
    expected = [
        (size, sorted_values[math.ceil(share * size) - 1])
        for size, sorted_values in groups.items()
    ]
    assert_rows_equal(
        ranked_df.groupBy("size").agg(quantile("value", share).alias("quantile")),
        expected,
    )
    assert_rows_equal(
        compute_bucketed_quantiles(
            values_df, ["size"], "value", {"quantile": share}, band_width=4
        ),
        expected,
    )
