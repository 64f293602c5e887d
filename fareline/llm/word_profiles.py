"""Count how often each class follows and precedes each word, for a vocabulary of any size.

Most word-neighbour pairs occur only once per task, so emitting a row per pair would shuffle nearly
one row per token. Instead, tasks pack their partial counts into one row of arrays per hash bucket
of words, and Spark groups these rows by bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fareline.llm.arrays import coalesce_arrays, run_start_mask, sums, to_list_array
from fareline.llm.text_blocks import TextBlock, iter_text_blocks
from fareline.session import get_shuffle_partitions

# Target number of corpus tokens per bucket, which limits the size of each aggregation group.
BUCKET_TOKENS = 1 << 20

# Use several buckets per partition to balance the load across tasks.
_BUCKETS_PER_PARTITION = 4

_PACKED_COLUMN_TYPES = {
    "tokens": "bigint",
    "widths": "smallint",
    "cells": "smallint",
    "counts": "int",
}


def build_word_profiles(
    texts_df: DataFrame,
    get_contexts: Callable[[TextBlock], np.ndarray],
    size: int,
    n_tokens: int,
) -> DataFrame:
    """Return each word's ``token``, frequency ``n`` and sparse profile (``cells``, ``counts``).

    ``get_contexts`` maps a block of lowercased texts to one row per relevant word occurrence: the
    word's hash, the following class and the preceding class, out of ``size`` classes. Cells index
    the following classes and then the preceding classes. ``n_tokens`` is the corpus token count.
    """
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts_df.sparkSession)
    n_buckets = max(min_buckets, math.ceil(n_tokens / BUCKET_TOKENS))
    n_cells = 2 * size

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for contexts in coalesce_arrays(
            get_contexts(block) for _, block in iter_text_blocks(batches, lower=True)
        ):
            tokens, token_idx = np.unique(contexts[:, 0], return_inverse=True)
            cells = contexts[:, 1:] + [0, size]
            keys, counts = np.unique(
                token_idx[:, None] * n_cells + cells, return_counts=True
            )
            bounds = _run_bounds(keys // n_cells)
            buckets = (tokens >> 32) * n_buckets >> 32
            bucket_bounds = _run_bounds(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_bounds[:-1]],
                    "tokens": to_list_array(tokens, bucket_bounds),
                    "widths": to_list_array(
                        np.diff(bounds).astype(np.int16), bucket_bounds
                    ),
                    "cells": to_list_array(
                        (keys % n_cells).astype(np.int16), bounds[bucket_bounds]
                    ),
                    "counts": to_list_array(
                        counts.astype(np.int32), bounds[bucket_bounds]
                    ),
                }
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        all_tokens, widths, cells, counts = (
            pc.list_flatten(bucket[name]).to_numpy() for name in _PACKED_COLUMN_TYPES
        )
        tokens, token_idx = np.unique(all_tokens, return_inverse=True)
        keys, key_idx = np.unique(
            np.repeat(token_idx, widths) * n_cells + cells, return_inverse=True
        )
        totals = np.bincount(key_idx, counts).astype(np.int64)
        bounds = _run_bounds(keys // n_cells)
        return pa.table(
            {
                "token": tokens,
                "n": sums(totals, bounds) // 2,
                "cells": to_list_array(keys % n_cells, bounds),
                "counts": to_list_array(totals, bounds),
            }
        )

    arrays_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _PACKED_COLUMN_TYPES.items()
    )
    return (
        texts_df.select("text")
        .mapInArrow(pack_partial_counts, f"bucket bigint, {arrays_ddl}")
        .groupBy("bucket")
        .applyInArrow(
            merge_counts,
            "token bigint, n bigint, cells array<bigint>, counts array<bigint>",
        )
    )


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(sorted_values)), len(sorted_values))
