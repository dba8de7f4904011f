"""Graph algorithms that process many graphs at once, such as one route network per month.

Edges are DataFrame rows with the ``group_cols`` that identify the graph, ``src``, ``dst`` and, for weighted
algorithms, ``weight``. All must be non-null. Each algorithm iterates joins and aggregations until convergence,
checkpointing intermediate state to the shared directory. No task ever holds an entire graph.
"""
