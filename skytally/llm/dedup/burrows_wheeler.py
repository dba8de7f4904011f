"""Find suffixes with a common prefix using a text's suffix array and Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward extension of suffix array
intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform", 2013). Both the sort and the search stop at a given depth, so a long repeat costs no more
than a short one. The text is an array of small unsigned integers and is treated as cyclic.
"""

import numpy as np

from skytally.llm.arrays import is_run_start, concat_ranges


def prefix_classes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return an equivalence class ID per position. IDs are equal if and only if the first ``depth`` symbols match."""
    suffixes = suffix_array(text, depth)
    class_ids = np.empty(len(text), np.int64)
    class_ids[suffixes] = np.cumsum(lcp_array(text[suffixes - 1], depth) < depth) - 1
    return class_ids


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols.

    Each pass packs as many ranks from the previous pass as fit into a 63-bit sort key, multiplying the sorted depth.
    """
    ranks, sorted_depth = text.astype(np.int64), 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // bits_per_rank, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= bits_per_rank
            keys |= np.roll(ranks, -i * sorted_depth)
        suffixes = keys.argsort()
        if (sorted_depth := sorted_depth * ranks_per_key) >= depth:
            return suffixes
        ranks[suffixes] = np.cumsum(is_run_start(keys[suffixes]))


def lcp_array(bwt: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``depth``.

    Suffixes with a common prefix form an interval. Intervals for prefixes of length k + 1 are derived from those for
    length k. When an interval is the first to end at a position, the next suffix has an LCP of exactly k. Only these
    intervals are extended further, so their total number is less than the number of suffixes.
    """
    size = len(bwt)
    symbol_order = bwt.argsort(kind="stable")
    is_first = is_run_start(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(is_first, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_first, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, depth, np.min_scalar_type(depth))
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(depth):
        # A symbol's first and last occurrence within an interval map to the bounds of the extended interval.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(widths))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_new = lcp.take(ends) == depth
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:-1]
