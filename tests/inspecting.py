"""Inspect a DataFrame's query plan and partition skew."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from skytally.session import temporary_settings


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, with AQE disabled to prevent coalescing."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )
