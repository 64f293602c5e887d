"""Task-local NumPy routines for building, sketching and comparing shingle sets."""

from __future__ import annotations

import numpy as np

from fareline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    sequence_indices,
    positions_in_sequence,
    remaining_lengths,
    run_start_mask,
    sums,
    window_hashes,
)
from fareline.llm.text_blocks import TextBlock

_EMPTY_BIN = np.iinfo(np.uint64).max

# Shingles in more than 1/divisor of the sets are counted by matrix product, the rest pair by pair.
_COMMON_SHINGLE_DIVISOR = 32
_MATRIX_CELLS = 1 << 22


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes, and the bounds of each set.

    A text shorter than ``width`` words yields a single shingle. A text with no words yields none.
    """
    word_bounds = block.word_bounds
    is_start = (remaining_lengths(word_bounds) >= width) | (
        positions_in_sequence(word_bounds) == 0
    )
    shingles = window_hashes(block.word_hashes(), word_bounds, width)[is_start]
    bounds = lengths_to_bounds(sums(is_start, word_bounds))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles) | (positions_in_sequence(bounds) == 0)
    return shingles[distinct_mask], lengths_to_bounds(sums(distinct_mask, bounds))


def similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each of the first ``size`` rounds hashes every element to a bin, and a bin keeps the minimum
    value from the earliest round that hit it. Another ``size`` rounds assign all elements to each
    bin in turn, so no bin stays empty. A set is finished once its bins are full, which takes about
    ``n + size * log(size)`` hashes. Two sets match in a bin with probability equal to their Jaccard
    similarity, and the number of matches obeys the Chernoff bounds of independent MinHashes.
    """
    sketches = np.full((len(bounds) - 1, size), _EMPTY_BIN)
    round_bits = (2 * size).bit_length()
    salts = np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    unfilled = np.flatnonzero(np.diff(bounds))
    counts = np.diff(bounds)
    for round_idx, salt in enumerate(salts):
        if not len(unfilled):
            break
        hashed = mix64(elements + salt)
        bins = (
            ((hashed & 0xFFFFFF) * size >> 24).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        values = hashed >> round_bits | np.uint64(round_idx << 64 - round_bits)
        np.minimum.at(
            sketches.ravel(),
            np.repeat(unfilled * size, counts[unfilled]) + bins,
            values,
        )
        has_empty = sketches[unfilled].max(1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty, counts[unfilled])]
        unfilled = unfilled[has_empty]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per band of each sketch, hashed from the band's values and position."""
    bin_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return bin_hashes.reshape(len(sketches), bands, -1).sum(2).view(np.int64)


def intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix with the exact intersection size of sets ``i < j`` at ``[i, j]``."""
    n_sets = len(bounds) - 1
    order = np.argsort(elements, kind="stable")
    set_ids = sequence_indices(bounds)[order]
    run_bounds = np.append(np.flatnonzero(run_start_mask(elements[order])), len(order))
    doc_freqs = np.diff(run_bounds)
    is_common = doc_freqs > max(n_sets // _COMMON_SHINGLE_DIVISOR, 1)
    sizes = np.zeros((n_sets, n_sets), np.int64)

    rare_postings = set_ids[np.repeat(~is_common & (doc_freqs > 1), doc_freqs)]
    remaining = remaining_lengths(
        lengths_to_bounds(doc_freqs[~is_common & (doc_freqs > 1)])
    )
    for offset in range(1, remaining.max(initial=0)):
        left_idx = np.flatnonzero(remaining > offset)
        np.add.at(
            sizes.ravel(),
            rare_postings[left_idx] * n_sets + rare_postings[left_idx + offset],
            1,
        )

    common_postings = set_ids[np.repeat(is_common, doc_freqs)]
    column_bounds = lengths_to_bounds(doc_freqs[is_common])
    chunk_width = max(_MATRIX_CELLS // n_sets, 1)
    for start in range(0, len(column_bounds) - 1, chunk_width):
        chunk_bounds = column_bounds[start : start + chunk_width + 1]
        incidence = np.zeros((n_sets, len(chunk_bounds) - 1), np.float32)
        incidence[
            common_postings[chunk_bounds[0] : chunk_bounds[-1]],
            sequence_indices(chunk_bounds),
        ] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return np.triu(sizes, 1)
