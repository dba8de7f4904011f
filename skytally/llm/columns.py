"""Helpers for adding operator output columns to DataFrames with arbitrary column names."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, sha2, struct, unhex

from skytally.operators.lookup import Lookup
from skytally.storage import materialize_and_clean_shuffle


def other_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the backtick-quoted names of columns not in ``exclude``. Matching is case-insensitive, as in Spark."""
    excluded_names = {name.lower() for name in exclude}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns. The ``inline`` generator keeps downstream filters from re-evaluating it."""
    fields = inline(array(struct_column))
    return df.select(*other_columns(df, df.select(fields).columns), fields)


def with_lookup_columns(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    new_columns: Mapping[str, Column],
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_keys`` and add ``new_columns``, which are expressions over its columns."""
    passthrough = struct(*other_columns(df, new_columns)).alias("passed")
    keyed_df = df.select(
        passthrough, *[column.alias(name) for name, column in join_keys.items()]
    )
    joined_df = materialize_lookup(lookup_df, *join_keys).join(keyed_df, "left")
    return joined_df.select(
        "passed.*", *[column.alias(name) for name, column in new_columns.items()]
    )


def materialize_lookup(df: DataFrame, *join_keys: str) -> Lookup:
    """Materialize a DataFrame as a lookup table for joins on potentially skewed keys."""
    return Lookup(materialize_and_clean_shuffle(df), join_keys, is_stored=True)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (cast to long) and ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )


def text_digest() -> Column:
    """Return the binary SHA-256 hash of ``text``, aliased as ``digest``."""
    return unhex(sha2("text", 256)).alias("digest")
