"""NumPy and Arrow idioms for working on many texts at once inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between which each lies. Null counts as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``utf8``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def chunk_slices(texts: pa.Array, portion_bytes: int) -> Iterator[slice]:
    """Runs of whole texts that start within ``portion_bytes`` of each other."""
    firsts = np.flatnonzero(
        is_run_start(to_utf8_buffers(texts)[1][:-1] // portion_bytes)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte, and at eight more. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets between which items of these sizes lie, end to end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The least integer in each of the groups, which are numbered from 0."""
    least = np.full(groups.max(initial=-1) + 1, np.iinfo(values.dtype).max)
    np.minimum.at(least, groups, values)
    return least
