"""64-bit word and n-gram hashes that are deterministic across machines."""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_CHUNK_CHARACTERS = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value. Only the high bits are well mixed."""
    return ((hashes ^ (hashes >> 29)) + values) * _FIRST_MULTIPLIER


def hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slot indices in a table of ``2**bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each sliding window of ``size`` consecutive hashes."""
    ngram_hashes = hashes
    for offset in range(1, size):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], hashes[offset:])
    return ngram_hashes


def hash_char_ngrams(
    text: str, sizes: Sequence[int], char_map: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams of the given sizes, in arrays of bounded length.

    ``char_map`` is an optional lookup table that translates each code point before hashing.
    """
    max_size = max(sizes)
    for start in range(0, len(text), _CHUNK_CHARACTERS):
        chunk = text[start : start + _CHUNK_CHARACTERS + max_size - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        code_points = (
            code_points if char_map is None else char_map[code_points]
        ).astype(np.uint64)
        ngram_hashes = np.full(len(code_points) + 1, _GOLDEN_GAMMA)
        for size in range(1, max_size + 1):
            ngram_hashes = extend_hashes(ngram_hashes[:-1], code_points[size - 1 :])
            if size in sizes:
                yield ngram_hashes[:_CHUNK_CHARACTERS]
