"""Extract each graph's distinct nodes from an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def get_nodes(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.select(
        *group_cols, explode(array("src", "dst")).alias("node")
    ).distinct()
