from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, struct, when

from skytally.operators.as_of import join_as_of
from skytally.operators.copies import DuplicateAwareLookup, count_duplicates
from skytally.operators.lookup import Lookup, join_lookup
from skytally.operators.salting import salted_join
from skytally.session import temporary_settings
from tests.building import day, make_df
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.inspecting import largest_task_share, get_query_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows are identical and some keys are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 101 != 0, row_id % 499)
    return spark.range(40_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        col("id").alias("key"), repeat(lit("x"), 20).alias("text")
    )


def test_small_lookup_is_broadcast_without_shuffle(rows, table):
    joined_df = join_lookup(rows, table, ["key"])
    assert "hashpartitioning" not in get_query_plan(joined_df)
    assert_tables_equal(joined_df, rows.join(table, "key"))


def test_lookup_size_is_measured_in_bytes_not_rows(spark, table):
    wide_row_df = spark.range(1).select(
        col("id").alias("key"), struct(repeat(lit("x"), 70_000)).alias("text")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert Lookup(table, ["key"]).is_small
        assert not Lookup(wide_row_df, ["key"]).is_small


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_matches_plain_join(no_broadcasts, rows, table, how):
    joined_df = join_lookup(rows, table, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_tables_equal(joined_df, rows.join(table, "key", how))


def test_join_lookup_distributes_hot_key_across_tasks(no_broadcasts, rows, table):
    assert largest_task_share(rows.join(table, "key")) > 0.5
    assert largest_task_share(join_lookup(rows, table, ["key"])) < 0.25


def test_salted_join_handles_right_side_skew(rows, table):
    joined_df = salted_join(table, rows, ["key"])
    assert largest_task_share(joined_df) < 0.25
    assert_tables_equal(joined_df, table.join(rows, "key"))


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left_df, right_df = [
        spark.range(3_000).select((col("id") < 5).alias("key"), col("id").alias(name))
        for name in "ab"
    ]
    totals_df = (
        salted_join(left_df, right_df, ["key"])
        .groupBy("key")
        .agg(count("*"), F.sum(col("a") * col("b")))
    )
    assert_rows_equal(
        totals_df, [(True, 25, 10**2), (False, 2_995**2, sum(range(5, 3_000)) ** 2)]
    )


def test_rejects_join_types_incompatible_with_salting(rows, table):
    with pytest.raises(ValueError, match="full"):
        join_lookup(rows, table, ["key"], "full")


def test_small_batch_pushes_keys_down_to_large_lookup_without_shuffle(spark, table):
    batch_df = make_df(spark, "key long", [(3,), (3,), (999,)])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = Lookup(table, ["key"]).join_batch(batch_df)
        assert "hashpartitioning" not in get_query_plan(joined_df)
        assert "PushedFilters: [In(key, [3,999])" in get_query_plan(joined_df)
        assert_tables_equal(joined_df, batch_df.join(table, "key"))


def test_small_batch_hot_key_is_distributed_across_tasks(spark):
    batch_df = spark.range(16_000).select(lit(7).cast("long").alias("id"))
    lookup_df = spark.range(50_000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        assert largest_task_share(Lookup(lookup_df, ["id"]).join_batch(batch_df)) < 0.2


@pytest.mark.parametrize("limit", ["1k", "64m"], ids=["large_table", "small_table"])
def test_small_batch_with_high_fanout_is_distributed_across_tasks(spark, limit):
    batch_df = spark.range(4, numPartitions=1).select(lit(7).alias("key"))
    lookup_df = spark.range(50_000, numPartitions=1).withColumn("key", lit(7))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            largest_task_share(
                Lookup(lookup_df, ["key"], is_stored=True).join_batch(batch_df)
            )
            < 0.2
        )


def test_batch_with_too_many_keys_for_pushdown_joins_full_table(spark):
    batch_df = spark.range(0, 18_000, 3)
    lookup_df = spark.range(15_000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert_tables_equal(
            Lookup(lookup_df, ["id"]).join_batch(batch_df), spark.range(0, 15_000, 3)
        )


def test_duplicate_matches_are_expanded_across_tasks(spark):
    lookup_df = spark.range(400_003).select((col("id") < 2).cast("long").alias("key"))
    left_df = make_df(spark, "key long", [(0,), (1,), (1,), (2,)])
    joined_df = DuplicateAwareLookup(count_duplicates(lookup_df), ["key"]).join(left_df)
    assert_rows_equal(joined_df.groupBy("key").count(), [(0, 400_001), (1, 4)])
    assert largest_task_share(joined_df) < 0.3


def test_as_of_join_finds_latest_strictly_earlier_entry(spark):
    days = [day("2023-01-01") + timedelta(n) for n in range(8)]
    history = [
        ("a", days[1], 10),
        ("a", days[2], None),
        ("a", days[5], 30),
        ("b", days[7], 40),
    ]
    left_rows = [
        (key, as_of_date) for key in ("a", "a", "b", "c", None) for as_of_date in days
    ]

    def get_latest_entry(key, as_of_date):
        return max(
            (
                entry[1:]
                for entry in history
                if entry[0] == key and entry[1] < as_of_date
            ),
            default=(None, None),
        )

    left_df = make_df(spark, "key string, asked_on date", left_rows)
    joined_df = join_as_of(
        left_df,
        make_df(spark, "key string, day date, fare int", history),
        "key",
        "asked_on",
        "day",
    )
    assert_rows_equal(joined_df, [(*row, *get_latest_entry(*row)) for row in left_rows])
