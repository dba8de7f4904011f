"""A projection that is evaluated once per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_once(
    df: DataFrame, keep_cols: Sequence[str], computed_cols: Mapping[str, Column]
) -> DataFrame:
    """Select ``keep_cols`` and ``computed_cols``, preventing downstream filters from re-evaluating the expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a string that is
    parsed and then filtered gets parsed two or three times. A generator blocks this predicate pushdown.
    """
    projected = df.select(
        *keep_cols, *[column.alias(name) for name, column in computed_cols.items()]
    )
    return projected.select(*keep_cols, inline(array(struct(*computed_cols))))
