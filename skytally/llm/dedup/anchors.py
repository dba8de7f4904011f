"""Split texts into excerpts so that identical byte windows can be shuffled to the same partition.

A window's *anchor* is its minimizer: the minimum hash over its substrings of about half the window size. Identical
windows have the same anchor, and adjacent windows usually do too. An *excerpt* is a run of consecutive windows that
share an anchor, represented by its start offset and window count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sliding_uint64,
    is_run_start,
    concat_ranges,
)
from skytally.llm.hashing import extend_hashes, mix64

# Hash in chunks of this size so the working set fits in the CPU cache.
_CHUNK_BYTES = 2**15


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``size`` bytes."""

    size: int

    def __post_init__(self):
        if self.size < 2:
            raise ValueError("A window must have at least two bytes.")

    @property
    def most_per_excerpt(self) -> int:
        return self.size - self._anchor_bytes + 1

    def excerpts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchors, start offsets and window counts of excerpts covering each text's windows exactly once."""
        tail_lengths = np.minimum(np.diff(offsets), self.size - 1)
        is_valid_start = np.ones(len(data), bool)
        is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        chunk_results = [
            (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        for chunk_start in range(0, len(data) - self.size + 1, _CHUNK_BYTES):
            minima = self._minima(
                data[chunk_start : chunk_start + _CHUNK_BYTES + self.size - 1]
            )
            valid_mask = is_valid_start[chunk_start : chunk_start + len(minima)]
            starts = np.flatnonzero(is_run_start(minima, valid_mask))
            counts = np.diff(starts, append=len(minima))[valid_mask[starts]]
            starts = starts[valid_mask[starts]]
            chunk_results.append((minima[starts], starts + chunk_start, counts))
        minima, starts, counts = map(np.concatenate, zip(*chunk_results))
        source_indices, starts, counts = split(starts, counts, self.most_per_excerpt)
        return mix64(minima[source_indices]), starts, counts

    def anchors_at(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._of_windows(data, starts, self._minima)

    def hashes_at(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the full window at each start offset, to distinguish windows that share an anchor."""
        return self._of_windows(
            data, starts, lambda chunk: _substring_hashes(chunk, self.size)
        )

    def contents(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Return the bytes of each excerpt."""
        max_length = self.size + self.most_per_excerpt - 1
        lengths = counts + self.size - 1
        rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
        return to_binary_array(
            rows[np.arange(max_length) < lengths[:, None]], sizes_to_offsets(lengths)
        )

    @property
    def _anchor_bytes(self) -> int:
        return max(self.size // 2 - 1, 1)

    def _minima(self, data: np.ndarray) -> np.ndarray:
        minima = _substring_hashes(data, self._anchor_bytes)
        width = 1
        while step := min(width, self.most_per_excerpt - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima

    def _of_windows(self, data: np.ndarray, starts: np.ndarray, hash_fn) -> np.ndarray:
        hashes = np.empty(len(starts), np.uint64)
        batch_size = max(_CHUNK_BYTES // self.size, 1)
        for batch_start in range(0, len(starts), batch_size):
            flat_windows = sliding_window_view(data, self.size)[
                starts[batch_start : batch_start + batch_size]
            ].ravel()
            hashes[batch_start : batch_start + batch_size] = hash_fn(flat_windows)[
                :: self.size
            ]
        return mix64(hashes)


def anchor_shuffle_key(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's upper 32 bits as its shuffle key. Collisions only cause unnecessary searches."""
    return (anchors >> 32).astype(np.int32)


def split(
    starts: np.ndarray, counts: np.ndarray, max_windows: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split excerpts into parts of at most ``max_windows``. Return each part's source index, start and window count."""
    num_parts = -(-counts // max_windows)
    source_indices = np.repeat(np.arange(len(starts)), num_parts)
    max_windows = np.broadcast_to(max_windows, len(starts))[source_indices]
    offsets = concat_ranges(0, num_parts) * max_windows
    return (
        source_indices,
        starts[source_indices] + offsets,
        np.minimum(counts[source_indices] - offsets, max_windows),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    count = len(data) - length + 1
    blocks = sliding_uint64(data) & np.uint64(256 ** min(length, 8) - 1)
    hashes = np.ones(1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes = extend_hashes(hashes, blocks[offset : offset + count])
    return hashes
