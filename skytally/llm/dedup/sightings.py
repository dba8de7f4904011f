"""Per-task cache of the most frequent values, used to avoid shuffling the same hot value repeatedly."""

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import min_per_group

_MAX_CACHE_ENTRIES = 2**14


class OccurrenceCache:
    """LFU cache. Evicted values count as unseen, so counts are safe lower bounds and minimum ids safe upper bounds."""

    def __init__(self, value_type: pa.DataType):
        self._values = pa.array([], value_type)
        self._counts = self._doc_ids = np.empty(0, np.int64)

    def add(
        self, values: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the values and return each one's count before this call and minimum document id including this call."""
        encoded = pa.concat_arrays([self._values, values]).dictionary_encode()
        num_cached = len(self._values)
        group_ids = encoded.indices.to_numpy()
        previous_counts = np.pad(
            self._counts, (0, len(encoded.dictionary) - num_cached)
        )
        counts = previous_counts + np.bincount(
            group_ids[num_cached:], minlength=len(previous_counts)
        )
        min_doc_ids = min_per_group(group_ids, np.concatenate([self._doc_ids, doc_ids]))

        top_indices = counts.argsort(kind="stable")[-_MAX_CACHE_ENTRIES:]
        self._values, self._counts, self._doc_ids = (
            encoded.dictionary.take(top_indices),
            counts[top_indices],
            min_doc_ids[top_indices],
        )
        return (
            previous_counts[group_ids[num_cached:]],
            min_doc_ids[group_ids[num_cached:]],
        )
