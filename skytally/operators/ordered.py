"""Running totals and row numbers for data too large to sort in a single task.

A window function shuffles each group, or the whole table, to one task. These operators range-partition the rows into
buckets of roughly equal size, process the buckets in parallel, and add an offset for the preceding buckets.
The bucket count scales with the row count unless ``slices`` sets it explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    ntile,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from skytally.operators.projection import select_once
from skytally.storage import checkpoint_df

_ROWS_PER_BUCKET = 4_000_000

# Spark numbers output files with five digits; with more files, filename order would no longer match row order.
_MAX_BUCKETS = 99_999

_SAMPLED_KEYS_PER_BUCKET = 50
_MIN_SAMPLED_KEYS = 5_000

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    slices: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``sum(value_col) over (partition by group_cols order by order_cols)``; tied rows get the same total.

    The input is counted unless ``row_count`` is given, then scanned three times, shuffled once and never materialized.
    ``value_col`` must not contain nulls.
    """
    bucketed, slices = assign_range_buckets(
        df, [*group_cols, *order_cols], slices, row_count
    )
    on_boundary = col("_on_cut")
    group_key = struct(*group_cols)

    # Only a bucket's first group can start in an earlier bucket, and only its last can lie on the boundary, so
    # at most two rows per bucket are broadcast, regardless of the number of groups.
    preceding_buckets = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_totals = (
        bucketed.groupBy(group_key.alias("_group"), "_slice")
        .agg(
            F.sum(value_col).alias("_whole_slice"),
            bool_or(on_boundary).alias("_reaches_cut"),
        )
        .withColumn("_before", F.sum("_whole_slice").over(preceding_buckets))
        .filter(col("_reaches_cut") | col("_before").isNotNull())
    )

    # Boundary rows sort last in their bucket, so their total is known without the window. Every large group of ties
    # lies on a boundary, and can therefore stay distributed by its input partition.
    partition_id = when(on_boundary, spark_partition_id() % slices).otherwise(
        col("_slice")
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_task", "_on_cut").orderBy(*order_cols)
    )
    summed = (
        bucketed.withColumn("_task", partition_id)
        .repartitionById(slices, "_task")
        .withColumn("_so_far", local_sum)
    )

    total = coalesce("_before", lit(0)) + when(
        on_boundary, col("_whole_slice")
    ).otherwise(col("_so_far"))
    joined = summed.withColumn("_group", group_key).join(
        broadcast(boundary_totals), ["_group", "_slice"], "left"
    )
    return joined.select(*df.columns, total.alias(output_col))


def with_global_row_number(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Sort globally and add a 1-based row number. Output partitions and the rows within them follow that order."""
    # The source partition ID is the last sort key, so a large group of ties can span several buckets. The
    # checkpoint pins the sampled range bounds, so rows are counted and numbered in the same buckets.
    sorted_df = checkpoint_df(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(
            slices or _choose_bucket_count(df.sparkSession, df.count()),
            *order_cols,
            "_source",
        )
        .sortWithinPartitions(*order_cols)
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    )
    bucketed = sorted_df.withColumn("_slice", shiftright("_id", _ROW_INDEX_BITS))
    first_row_number = F.sum("count").over(Window.orderBy("_slice")) - col("count") + 1
    bucket_offsets = (
        bucketed.groupBy("_slice")
        .count()
        .select("_slice", first_row_number.alias("_first"))
    )
    row_number = col("_first") + col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return bucketed.join(broadcast(bucket_offsets), "_slice").select(
        row_number.alias(output_col), *df.columns
    )


def assign_range_buckets(
    df: DataFrame,
    order_cols: Sequence[str],
    slices: int | None = None,
    row_count: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with each row's range bucket in ``_slice``, and the bucket count. The rows are not shuffled.

    A row's bucket is the number of bounds below its key, found by binary search. ``_on_cut`` flags keys on a bound.
    """
    row_count = row_count or df.count()
    sort_key = struct(*order_cols)
    slices = slices or _choose_bucket_count(df.sparkSession, row_count)
    bounds = _sample_range_bounds(df, sort_key, row_count, slices)
    bucketed = df.withColumns({"_key": sort_key, "_slice": lit(0)})
    for bit in reversed(range((slices - 1).bit_length())):
        candidate = col("_slice") + 2**bit
        exceeds_bound = get(bounds, candidate - 1) < col("_key")
        bucketed = bucketed.withColumn(
            "_slice", when(exceeds_bound, candidate).otherwise(col("_slice"))
        )
    bucket_cols = {
        "_slice": col("_slice"),
        "_on_cut": get(bounds, "_slice").eqNullSafe(col("_key")),
    }
    return select_once(bucketed, df.columns, bucket_cols), slices


def _choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    return min(
        max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_BUCKET),
        _MAX_BUCKETS,
    )


def _sample_range_bounds(
    df: DataFrame, sort_key: Column, row_count: int, slices: int
) -> Column:
    """Return a sorted array of bounds that split a small sample evenly. The choice of bounds never affects totals.

    Unlike the bounds of ``repartitionByRange``, these are stable across scans, so the input need not be materialized.
    """
    sample_size = max(slices * _SAMPLED_KEYS_PER_BUCKET, _MIN_SAMPLED_KEYS)
    sampled = df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0).select(
        sort_key.alias("key")
    )
    tiles = sampled.withColumn("tile", ntile(slices).over(Window.orderBy("key")))
    upper_bounds = (
        tiles.filter(col("tile") < slices)
        .groupBy("tile")
        .agg(F.max("key").alias("key"))
    )
    return checkpoint_df(upper_bounds.agg(sort_array(collect_list("key")))).scalar()
