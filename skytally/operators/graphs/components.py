"""Connected components, treating edges as undirected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from skytally.operators.graphs.nodes import get_nodes
from skytally.operators.lookup import Lookup, join_lookup
from skytally.storage import checkpoint_df, materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its ``component`` (identified by its smallest node) and ``component_size``."""
    labeled = get_nodes(edges, group_cols).join(
        find_min_reachable_nodes(edges, group_cols), [*group_cols, "node"], "left"
    )
    members = checkpoint_df(
        labeled.withColumn("component", coalesce("component", "node"))
    )
    sizes = members.groupBy(*group_cols, "component").agg(
        count("*").cast("int").alias("component_size")
    )
    return join_lookup(members, sizes, [*group_cols, "component"]).select(
        *members.columns, "component_size"
    )


def find_min_reachable_nodes(
    edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` that can reach a smaller node, with the smallest reachable node as its ``component``.

    Each iteration sets every node's parent to its smallest lower neighbour and replaces edge endpoints with their
    parents. Paths shrink by a constant factor until each component is a star rooted at its smallest node. See
    Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    """
    current_edges = _deduplicate_edges(edges, group_cols)
    while not _is_star_forest(current_edges, group_cols):
        min_neighbours = current_edges.groupBy(
            *group_cols, col("high").alias("node")
        ).agg(F.min("low").alias("parent"))
        parents = Lookup(
            materialize(min_neighbours), [*group_cols, "node"], is_stored=True
        )
        with_high_parent = parents.join(current_edges.withColumnRenamed("high", "node"))
        # The edge from a node to its own parent would be lost, so replace only its lower endpoint.
        src = when(col("parent") == col("low"), col("node")).otherwise(col("parent"))
        with_low_parent = parents.join(
            with_high_parent.select(
                *group_cols, src.alias("src"), col("low").alias("node")
            ),
            "left",
        )
        current_edges = _deduplicate_edges(
            with_low_parent.withColumn("dst", coalesce("parent", "node")), group_cols
        )
    return current_edges.toDF(*group_cols, "node", "component")


def _deduplicate_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    endpoints = [greatest("src", "dst").alias("high"), least("src", "dst").alias("low")]
    return materialize(
        edges.filter(col("src") != col("dst"))
        .select(*group_cols, *endpoints)
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        *group_cols, posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*group_cols, "node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
