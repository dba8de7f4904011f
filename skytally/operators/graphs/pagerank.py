"""Weighted PageRank.

Teleportation and the rank of dangling nodes are both distributed uniformly, so together they only scale the result.
Each node therefore starts at 1 and repeatedly propagates a damped share of its latest incoming contributions, and the
totals are normalized to sum to 1. Contributions soon decay geometrically, so the series tail is summed in closed form.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from skytally.operators.graphs.nodes import get_nodes
from skytally.operators.lookup import join_lookup
from skytally.storage import checkpoint_df, materialize

_ITERATIONS_PER_CHECKPOINT = 6

# A hub's outgoing edges are salted into buckets of about this size so that separate tasks can join them.
_LINKS_PER_PART = 100_000


def pagerank(
    edges: DataFrame,
    group_cols: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in each graph. Weights must be positive.

    Iteration stops when no score changes by more than the relative ``tolerance`` between checkpoints.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1.")
    transitions = _build_transition_edges(edges, group_cols, damping)
    initial_values = dict.fromkeys(
        ["received", "total", "gained", "estimate", "change"], lit(1.0)
    )
    state = transitions.filter(col("own_parts").isNotNull()).select(
        *group_cols, "node", col("own_parts").alias("parts")
    )
    state = state.withColumns(initial_values)
    while not state.filter(col("change") > tolerance).isEmpty():
        state = checkpoint_df(_run_iterations(state, transitions, group_cols, damping))

    totals = state.groupBy(*group_cols).agg(F.sum("estimate").alias("whole"))
    return join_lookup(state, totals, group_cols).select(
        *group_cols, "node", (col("estimate") / col("whole")).alias("score")
    )


def _build_transition_edges(
    edges: DataFrame, group_cols: Sequence[str], damping: float
) -> DataFrame:
    """Return edges with their damped transition probability (``share``), plus a self-loop per node to carry state."""
    num_salts = ceil(count("*") / _LINKS_PER_PART).cast("int")
    source_stats = edges.groupBy(*group_cols, "src").agg(
        F.sum("weight").alias("outgoing"), num_salts.alias("parts")
    )
    out_edges = join_lookup(edges, source_stats, [*group_cols, "src"]).select(
        *group_cols,
        col("src").alias("node"),
        pmod(F.hash("dst"), col("parts")).alias("part"),
        "dst",
        (col("weight") / col("outgoing") * damping).cast("double").alias("share"),
    )
    nodes = get_nodes(edges, group_cols).join(
        source_stats.withColumnRenamed("src", "node"), [*group_cols, "node"], "left"
    )
    salts_per_node = coalesce("parts", lit(1)).alias("own_parts")
    self_loops = nodes.select(
        *group_cols,
        "node",
        lit(0).alias("part"),
        col("node").alias("dst"),
        salts_per_node,
    )
    return materialize(
        out_edges.unionByName(
            self_loops.withColumn("share", lit(0.0)), allowMissingColumns=True
        )
    )


def _run_iterations(
    state: DataFrame, transitions: DataFrame, group_cols: Sequence[str], damping: float
) -> DataFrame:
    """Advance the state by one checkpoint interval, using one join and one aggregation per iteration."""
    incoming = F.sum(col("received") * col("share"))
    prev_gain = F.sum(when(col("own_parts").isNotNull(), col("gain")))
    contribs = state.select(
        *group_cols, "node", "parts", "received", lit(0.0).alias("gain")
    )
    for _ in range(_ITERATIONS_PER_CHECKPOINT):
        contribs = (
            contribs.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .join(transitions, [*group_cols, "node", "part"])
            .groupBy(*group_cols, col("dst").alias("node"))
            .agg(
                F.max("own_parts").alias("parts"),
                incoming.alias("received"),
                (prev_gain + incoming).alias("gain"),
            )
        )
    gain = col("gain")
    decay = least(try_divide(gain, "gained"), lit(damping**_ITERATIONS_PER_CHECKPOINT))
    estimate = col("total") + gain / (1 - decay)
    return contribs.join(state.drop("parts", "received"), [*group_cols, "node"]).select(
        *group_cols,
        "node",
        "parts",
        "received",
        (col("total") + gain).alias("total"),
        gain.alias("gained"),
        estimate.alias("estimate"),
        F.abs(estimate / col("estimate") - 1).alias("change"),
    )
