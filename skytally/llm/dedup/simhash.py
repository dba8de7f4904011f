"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

from skytally.llm.arrays import sizes_to_offsets, concat_ranges

_BITS = 64
_BLOCKS = 4
_BLOCK_VALUES = 2**16


class SlidingFingerprints:
    """Prefix sums of weighted word hash bits, used to compute any window's fingerprint with one subtraction.

    The per-bit counters are 16 bits wide, so the weights within a window must sum to less than 65,536.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        weighted_bits = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
            * weights.astype(np.uint8)[:, None]
        )
        # Pack four counters into each 64-bit integer. Carries between them cancel when prefix sums are subtracted.
        self._votes = np.zeros((len(hashes) + 1, _BITS // 4), np.uint64)
        np.cumsum(
            weighted_bits.astype(np.uint16).view(np.uint64), axis=0, out=self._votes[1:]
        )
        self._weights = sizes_to_offsets(weights)

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``size`` words, setting each bit by weighted majority."""
        bit_weights = (self._votes[size:] - self._votes[:-size]).view(np.uint16)
        thresholds = ((self._weights[size:] - self._weights[:-size]) >> 1).astype(
            np.uint16
        )
        return np.packbits(bit_weights > thresholds[:, None]).view(np.uint64)


class HammingIndex:
    """Multi-index hash table for finding fingerprints within a Hamming distance of ``radius``.

    Any match differs by at most ``radius // 4`` bits in at least one of four blocks. Each fingerprint is indexed under
    every value within that distance of each of its blocks, so four probes are guaranteed to find it.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._listed = (keys.argsort() // (_BLOCKS * len(flip_masks))).astype(np.int32)
        self._bounds = sizes_to_offsets(
            np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)
        self._is_used = np.diff(self._bounds) > 0

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all pairs within the radius, once per matching block."""
        keys = _block_keys(queries)
        probes = np.flatnonzero(self._is_used.take(keys))
        starts = self._bounds.take(keys.take(probes))
        counts = self._bounds.take(keys.take(probes) + 1) - starts
        query_indices = (probes // _BLOCKS).repeat(counts)
        candidate_indices = self._listed.take(concat_ranges(starts, counts))
        is_within_radius = (
            np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(candidate_indices)
            )
            <= self._radius
        )
        return query_indices[is_within_radius], candidate_indices[is_within_radius]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return four keys per fingerprint: each block's value, offset into a separate key range per block."""
    return fingerprints.view(np.uint16) + np.tile(
        np.arange(_BLOCKS) * _BLOCK_VALUES, len(fingerprints)
    )
