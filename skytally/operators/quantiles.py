"""Exact quantiles computed from value counts.

Pre-aggregating leaves one row per distinct value (a fare in cents, a number of minutes), so the window size
scales with the cardinality of the values rather than the number of rows in a group.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from skytally.operators.copies import count_duplicates
from skytally.operators.lookup import join_lookup

MEDIAN = Fraction(1, 2)


def with_ranks(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: Column | str,
) -> DataFrame:
    """Add the cumulative count and group size that ``quantile`` needs. Expects one row per group and value."""
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_rank": F.sum(count_col).over(running_window),
            "_size": F.sum(count_col).over(group_window),
        }
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ``with_ranks`` output to the value at rank ``ceil(probability * n)`` of n, or null if n is 0."""
    return F.min(
        when(
            (col("_size") > 0) & _reaches_quantile(col("_rank"), probability),
            col(value_col),
        )
    )


def compute_bucketed_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    band_width: int,
) -> DataFrame:
    """Compute exact per-group quantiles of a high-cardinality column, named by the keys of ``probabilities``.

    The first pass counts rows per bucket of width ``band_width`` to find the bucket containing each quantile. The
    second counts individual values in those buckets only. Group keys and values must not be null.
    """
    bucket_keys = [*group_cols, "_band"]
    bucketed = df.select(
        *group_cols,
        value_col,
        floor(col(value_col).cast("double") / band_width).alias("_band")
    )
    offset = col("_rank") - col("count")
    has_quantile = reduce(
        or_,
        [
            _reaches_quantile(col("_rank"), p) & ~_reaches_quantile(offset, p)
            for p in probabilities.values()
        ],
    )
    buckets = with_ranks(
        bucketed.groupBy(*bucket_keys).count(), group_cols, "_band", "count"
    ).filter(has_quantile)

    counts = count_duplicates(
        join_lookup(
            bucketed,
            buckets.select(*bucket_keys, "_size", offset.alias("_below")),
            bucket_keys,
        )
    )
    rank = col("_below") + F.sum("copies").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    quantile_exprs = [
        quantile(value_col, p).alias(name) for name, p in probabilities.items()
    ]
    return counts.withColumn("_rank", rank).groupBy(*group_cols).agg(*quantile_exprs)


def _reaches_quantile(rank: Column, probability: Fraction) -> Column:
    return rank * probability.denominator >= col("_size") * probability.numerator
