"""Word shingling and one-permutation MinHash signatures with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from skytally.llm.arrays import is_run_start
from skytally.llm.hashing import hash_ngrams, mix64, hash_words


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over ``shingle_words``-word shingles, with a minimum Jaccard similarity of ``percent`` percent.

    Two texts with similarity J collide in no band with probability ``(1 - J**band_size) ** bands``. With the defaults,
    this false negative rate is 1 in 80,000 at 0.8, and 1 in 100 million at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 7

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles and bands must not be empty, and the similarity must be 1 to 100 percent."
            )

    def shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles. Too few words produce one shorter shingle, and empty input produces none."""
        return set(
            zip(
                *[words[start:] for start in range(min(self.shingle_words, len(words)))]
            )
        )

    def are_similar(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def permuted(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order, which serves as the single permutation."""
        hashes = np.sort(
            mix64(hash_ngrams(hash_words(words), min(self.shingle_words, len(words))))
        )
        return hashes[is_run_start(hashes)]

    def signature(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin of the hash range. Each empty bin copies the first non-empty bin it probes."""
        size = self.bands * self.band_size
        minima = np.zeros(size, np.uint64)
        bins = ((sorted_hashes >> 32) * size >> 32).view(np.int64)
        bin_starts = np.flatnonzero(is_run_start(bins))
        minima[bins[bin_starts]] = sorted_hashes[bin_starts]
        if not 0 < len(bin_starts) < size:
            return minima
        probe_order, probe_rank = _probe_orders(size)
        return minima[
            probe_order[probe_rank[bins[bin_starts]].min(axis=0), np.arange(size)]
        ]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of each signature, hashing the band's values with their bin indices."""
        bin_hashes = mix64(signatures + mix64(np.arange(self.bands * self.band_size)))
        return (
            bin_hashes.reshape(-1, self.bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


@cache
def _probe_orders(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe order (attempt to bin) and its inverse (bin to attempt), with column j describing bin j.

    Each bin probes itself first, then the other bins in its own pseudo-random order.
    """
    priorities = mix64(np.arange(size * size)).reshape(size, size)
    np.fill_diagonal(priorities, 0)
    probe_order = priorities.argsort(axis=0)
    return probe_order, probe_order.argsort(axis=0).astype(np.min_scalar_type(size))
