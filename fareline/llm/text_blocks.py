"""Vectorized word and line splitting on raw bytes, with no Python object per word or line."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    sequence_indices,
    positions_in_sequence,
    remaining_lengths,
    run_start_mask,
    window_hashes,
    sequence_scoped_keys,
)

# Approximate bytes of text per block, chosen so that a block's arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 19

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class TextBlock:
    """Complete texts concatenated into one UTF-8 buffer, each terminated by a newline.

    ``bounds`` holds the texts' byte offsets in ``data``, and ``word_bounds`` their word offsets.
    ``starts`` and ``ends`` give each word's byte range. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*raw_texts, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.bounds = lengths_to_bounds(np.array([len(text) + 1 for text in raw_texts]))
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.word_bounds = np.searchsorted(self.starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line bounds in ``data``, including newlines, and the texts' line offsets."""
        line_bounds = np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])
        return line_bounds, np.searchsorted(line_bounds, self.bounds)

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return self.hashes(self.starts, self.ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty byte range of ``data``, read in 8-byte chunks."""
        n_chunks = (ends - starts + 7) >> 3
        bounds = lengths_to_bounds(n_chunks)
        offsets = np.repeat(starts, n_chunks) + 8 * positions_in_sequence(bounds)
        remaining_bytes = np.repeat(ends, n_chunks) - offsets
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = uint64_view[offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        prefix_sums = np.cumsum(
            mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return np.diff(prefix_sums[bounds[1:] - 1], prepend=np.uint64(0))

    def in_repeated_window(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word n-gram that repeats within its text."""
        window_starts = np.flatnonzero(remaining_lengths(self.word_bounds) >= width)
        ngram_hashes = window_hashes(hashes, self.word_bounds, width)
        keys = sequence_scoped_keys(ngram_hashes, sequence_indices(self.word_bounds))[
            window_starts
        ]
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
        repeated_starts = window_starts[
            order[np.concatenate([duplicate_idx - 1, duplicate_idx])]
        ]
        mask = np.zeros(len(hashes), bool)
        for offset in range(width):
            mask[repeated_starts + offset] = True
        return mask


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], lower: bool = False
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield small row slices of the batches, each with a ``TextBlock`` of its ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(lengths_to_bounds(sizes)[:-1] // _BLOCK_BYTES)
        )
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            sub_batch = batch.slice(start, length)
            yield sub_batch, TextBlock(sub_batch["text"], lower)
