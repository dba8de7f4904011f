"""Pack many small records into one row of arrays per key, which is much cheaper for Spark to shuffle."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import is_run_start
from skytally.llm.tasks import Columns


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket based on its lower 32 bits."""
    return (hashes.astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_records(
    keys: Mapping[str, np.ndarray], fields: Mapping[str, np.ndarray | pa.Array]
) -> Columns:
    """Group records by ``keys`` and collect their ``fields`` into arrays, returning one row per group."""
    order = np.lexsort(list(keys.values()))
    group_starts = np.flatnonzero(is_run_start(*[key[order] for key in keys.values()]))
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in fields.items()
    }
    return {name: key[order[group_starts]] for name, key in keys.items()} | list_columns


def unpack_records(batch: pa.Table | pa.RecordBatch, *fields: str) -> list[np.ndarray]:
    """Flatten the numeric list columns named in ``fields`` into one NumPy array each."""
    return [
        pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False) for name in fields
    ]
