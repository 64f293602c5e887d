"""Executor-side NumPy helpers for hashing, counting and ragged arrays.

A ragged array stores many short sequences in one flat array. Its ``bounds`` hold the start offset
of each sequence, followed by the end offset of the last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Number of keys a task buffers before flushing their partial counts.
_MAX_BUFFERED_KEYS = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_sequence(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its sequence."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def remaining_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return the remaining sequence length at each element, including the element itself."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=dtype
    )
    return totals


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the sliding window starting at each element, truncated at the end of its sequence."""
    remaining = remaining_lengths(bounds)
    truncated = np.flatnonzero(remaining < window_size)
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    windows = np.zeros(len(hashes), np.uint64)
    for offset in range(window_size):
        windows *= GOLDEN_RATIO_64
        windows += padded[offset : offset + len(hashes)]
        out_of_bounds = truncated[remaining[truncated] <= offset]
        windows[out_of_bounds] -= padded[out_of_bounds + offset]
    return mix64(windows)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def sequence_scoped_keys(hashes: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
    """Combine hashes with sequence IDs so equal hashes share a key only within a sequence."""
    return hashes + sequence_ids.view(np.uint64) * GOLDEN_RATIO_64


def first_occurrence_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first occurrence of each key."""
    mask = np.zeros(len(keys), bool)
    mask[np.unique(keys, return_index=True)[1]] = True
    return mask


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into non-empty batches of bounded size."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += array.size
        if buffered_size >= _MAX_BUFFERED_KEYS:
            yield np.concatenate(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield np.concatenate(buffer)


def count_keys(key_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of integer keys as columns ``key`` and ``n``, using bounded memory."""
    for batch in coalesce_arrays(key_arrays):
        keys, counts = np.unique(batch, return_counts=True)
        yield pa.record_batch({"key": keys, "n": counts})


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow ``ListArray``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node ID in their connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
