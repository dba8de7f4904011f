"""Weighted all-pairs shortest paths."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skytally.operators.lookup import Lookup
from skytally.storage import checkpoint_df

_COST_TYPE = "decimal(38,0)"


def find_shortest_paths(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the minimum ``cost``, and the fewest ``hops`` at that cost, per graph and reachable pair of distinct nodes.

    Weights must be positive integers, with at most one edge per ordered node pair. Uses Bellman-Ford: each
    iteration extends by one edge only the paths found or improved in the previous iteration.
    """
    out_edges = edges.select(*group_cols, col("src").alias("via"), "dst", "weight")
    edge_lookup = Lookup(out_edges, [*group_cols, "via"])
    paths = edges.select(
        *group_cols,
        "src",
        "dst",
        col("weight").cast(_COST_TYPE).alias("cost"),
        lit(1).alias("hops")
    )
    for hops in count(1):
        frontier = paths.filter(col("hops") == hops)
        if frontier.isEmpty():
            break
        candidates = edge_lookup.join(frontier.withColumnRenamed("dst", "via")).select(
            *group_cols,
            "src",
            "dst",
            (col("cost") + col("weight")).alias("cost"),
            lit(hops + 1).alias("hops")
        )
        paths_by_pair = paths.unionByName(candidates).groupBy(*group_cols, "src", "dst")
        best_paths = paths_by_pair.agg(F.min(struct("cost", "hops")).alias("best"))
        paths = checkpoint_df(best_paths.select(*group_cols, "src", "dst", "best.*"))
    return paths.filter(col("src") != col("dst"))
