"""As-of join that matches each row to the latest prior record in a history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from skytally.operators.lookup import join_lookup


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, date_col: str, history_date_col: str
) -> DataFrame:
    """Left join each row to the latest history record with the same key and a strictly earlier date.

    ``history`` must have one row per key and date. Each distinct key and date in ``df`` is resolved once, in a
    single date-ordered window pass, so no row is compared with more than one history record.
    """
    value_cols = [column for column in history.columns if column != key]
    entries = history.select(
        key, col(history_date_col).alias(date_col), struct(*value_cols).alias("_entry")
    )
    lookup_keys = df.select(key, date_col).dropna().distinct()
    is_entry = col("_entry").isNotNull()
    window = Window.partitionBy(key).orderBy(date_col, is_entry)
    latest_entries = (
        entries.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_latest", last("_entry", ignorenulls=True).over(window))
        .filter(~is_entry & col("_latest").isNotNull())
        .select(key, date_col, "_latest.*")
    )
    return join_lookup(df, latest_entries, [key, date_col], "left")
