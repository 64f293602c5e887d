"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

Seeds are hashes of word n-grams. Each occurrence of a seed is joined only to its first occurrence
in the corpus, so the anchor count is linear, not quadratic, in the documents sharing a passage.

1. Short seeds, sampled as minimizers, anchor passages that have been edited.
2. A seed that occurs more than twice is *frequent* (``is_crowded``). Its later occurrences are
   never paired with each other, and its first occurrence may lie outside any passage. Three more
   seed types are therefore generated around frequent seeds:

   - Long seeds: every ``min_words``-gram where frequent seeds are closely spaced. These find an
     exact duplicate even if its parts first occur in different documents.
   - Dense seeds: short seeds sampled often enough to fall in the few words between two edits.
   - Paired seeds: two nearby frequent seeds, ignoring the words between them. These link an edited
     passage to the first document containing both, skipping those with only a fragment of it.
3. The anchors between two documents, even a single one, are chained and aligned (see ``chaining``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    sort_array,
    struct,
)

from fareline.functions.names import to_aliased_columns
from fareline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    first_occurrence_mask,
    mix64,
    sequence_indices,
    positions_in_sequence,
    remaining_lengths,
    run_start_mask,
    window_hashes,
    sequence_scoped_keys,
)
from fareline.llm.chaining import Match, find_common_passages
from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.staging import Stage, scratch, stage
from fareline.llm.text_blocks import TextBlock, iter_text_blocks

_SEED_SCHEMA = "seed bigint, doc_id bigint, position int, length int, is_first boolean"
_WORD_SCHEMA = "doc_id bigint, words binary"
_PASSAGE_COLUMNS = ("doc_id", "source_id", *Match._fields)
_PASSAGE_SCHEMA = ", ".join(f"{name} bigint" for name in _PASSAGE_COLUMNS)

# For alignment, each word is hashed to this dtype and each text is stored as its packed hashes.
_WORD_DTYPE = np.dtype(np.uint32)


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and seed sampling settings for passage detection.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity``
    align without an edit. Short seeds span ``seed_words`` words, and one is sampled per window of
    ``seed_spacing`` seeds. Within ``min_words`` of a frequent seed, one is also sampled per window
    of ``dense_spacing`` seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_spacing: int = 16
    dense_spacing: int = 4

    def __post_init__(self) -> None:
        if self.min_words < 2 * (self.seed_words + self.seed_spacing - 1):
            raise ValueError(
                "the shortest passage must hold two seeds, wherever they fall"
            )


def find_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Find the passages each document shares with a source document (one with a smaller id).

    Returns doc_id, source_id, the zero-based word range [``start``, ``end``), the matching range in
    the source, and the edits between them. Word comparison ignores ASCII case. Every exact
    duplicate of ``min_words`` words is covered; near duplicates are searched for at the first
    occurrence of each of their seeds or seed pairs. Passages from different sources may overlap,
    but each includes words not covered by passages from smaller source ids.

    Duplicates within a single document are not detected, and texts below the minimum passage length
    yield no passages. Null or duplicate ids are handled as in ``deduplicate_by_doc_id``.
    """
    with _staged_passages(
        deduplicate_by_doc_id(select_id_and_text(docs)), rule
    ) as passages:
        return stage(passages).rows


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages detected by ``find_passages``, keeping only first occurrences.

    Returns one row per document with doc_id, n_words (before removal), n_passages, removed_words,
    the sorted source_ids and the remaining text. Of the whitespace on either side of a removed
    span, the side with more line breaks is kept.
    """
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    spans = collect_list(struct("start", "end")).alias("spans")
    source_ids = sort_array(collect_set("source_id")).alias("source_ids")
    with _staged_passages(texts, rule) as passages:
        spans_by_doc = stage(passages.groupBy("doc_id").agg(spans, source_ids))
    texts_with_spans = texts.join(spans_by_doc.lookup, "doc_id", "left").withColumns(
        {name: coalesce(name, array()) for name in ("spans", "source_ids")}
    )
    counts_schema = (
        "doc_id bigint, n_words bigint, n_passages bigint, removed_words bigint"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans_from_batches,
        f"{counts_schema}, source_ids array<bigint>, text string",
    )


@contextmanager
def _staged_passages(texts: DataFrame, rule: PassageRule) -> Iterator[DataFrame]:
    """Yield the detected passages as a DataFrame that is valid only inside the ``with`` block."""
    with scratch(texts.sparkSession) as materialize:
        short_seeds = _find_shared_seeds(_sample_short_seeds(texts, rule), materialize)
        candidate_ids = materialize(short_seeds.select("doc_id").distinct())
        words = materialize(
            texts.join(candidate_ids.lookup, "doc_id").mapInArrow(
                _hash_words, _WORD_SCHEMA
            )
        ).rows
        extra_seeds = _find_shared_seeds(
            _expand_frequent_seeds(short_seeds, words, rule), materialize
        )
        anchors = _find_anchors(short_seeds.unionByName(extra_seeds))
        yield _keep_earliest_sources(
            _align_pairs(_build_candidate_pairs(anchors, words, rule), rule)
        )


def _sample_short_seeds(texts: DataFrame, rule: PassageRule) -> DataFrame:
    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches, lower=True):
            bounds = block.word_bounds
            seeds = window_hashes(block.word_hashes(), bounds, rule.seed_words)
            positions = np.flatnonzero(
                _minimizer_mask(seeds, bounds, rule.seed_words, rule.seed_spacing)
            )
            yield _to_seed_batch(
                batch, bounds, seeds[positions], positions, rule.seed_words
            )

    return texts.mapInArrow(sample_seeds, _SEED_SCHEMA)


def _minimizer_mask(
    seeds: np.ndarray, bounds: np.ndarray, length: int, spacing: int
) -> np.ndarray:
    """Mark the minimum of each window of ``spacing`` seeds, so copies of a text share seeds."""
    window_min = _sliding_extremum(np.minimum, seeds, spacing)
    window_min[remaining_lengths(bounds) < length + spacing - 1] = 0
    is_minimizer = (
        seeds == _sliding_extremum(np.maximum, window_min[::-1], spacing)[::-1]
    )

    # All seeds tie in a run of one repeated word. Two per window suffice and count as frequent.
    is_run_start = run_start_mask(seeds)
    return is_minimizer & (
        is_run_start
        | np.roll(is_run_start, -1)
        | (positions_in_sequence(bounds) % spacing < 2)
    )


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of the window of ``width`` values starting at each index."""
    result, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        result[:-step] = reducer(result[:-step], result[step:])
        current_width += step
    return result


def _to_seed_batch(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    seeds: np.ndarray,
    positions: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Build a record batch of ``length``-word seeds from batch-wide word positions."""
    doc_indices = np.searchsorted(bounds, positions, "right") - 1
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    return pa.record_batch(
        {
            "seed": seeds.view(np.int64),
            "doc_id": doc_ids,
            "position": (positions - bounds[doc_indices]).astype(np.int32),
            "length": np.full(len(seeds), length, np.int32),
            "is_first": first_occurrence_mask(sequence_scoped_keys(seeds, doc_ids)),
        }
    )


def _find_shared_seeds(seeds: DataFrame, materialize: Stage) -> DataFrame:
    """Join each occurrence of a seed shared by multiple documents to its first occurrence."""
    with scratch(seeds.sparkSession) as materialize_temp:
        seeds = materialize_temp(seeds).rows
        source_id = F.min("doc_id").alias("source_id")
        source_position = expr(
            "min_by(position, IF(is_first, doc_id, NULL)) AS source_position"
        )
        counts = count_if("is_first").alias("holders"), expr(
            "count(*) > 2 AS is_crowded"
        )
        shared_seeds = (
            seeds.groupBy("seed")
            .agg(source_id, source_position, *counts)
            .filter("holders > 1")
        )
        first_occurrences = materialize_temp(shared_seeds.drop("holders")).rows
        return materialize(
            seeds.join(first_occurrences, "seed").drop("seed", "is_first")
        ).rows


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in iter_text_blocks(batches, lower=True):
        doc_hashes = np.split(
            block.word_hashes().astype(_WORD_DTYPE), block.word_bounds[1:-1]
        )
        words = [hashes.tobytes() for hashes in doc_hashes]
        yield pa.record_batch({"doc_id": batch["doc_id"], "words": words})


def _word_slice_expr(words_col: str, start: str, end: str) -> str:
    """Return SQL that slices packed word hashes to [``start``, ``end``), clipped to the text."""
    itemsize = _WORD_DTYPE.itemsize
    return f"substring({words_col}, {itemsize} * {start} + 1, {itemsize} * ({end} - {start})) AS {words_col}"


def _expand_frequent_seeds(
    short_seeds: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Generate long, dense and paired seeds around each document's frequent seeds."""

    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                np.frombuffer(text, _WORD_DTYPE) for text in batch["words"].to_pylist()
            ]
            bounds = lengths_to_bounds(np.array([len(text) for text in texts]))
            hashes = mix64(np.concatenate(texts).astype(np.uint64))
            doc_indices = sequence_indices(
                lengths_to_bounds(batch["crowded"].value_lengths().to_numpy())
            )
            local_positions, *source_fields = (
                field.to_numpy() for field in batch["crowded"].flatten().flatten()
            )
            frequent = _FrequentSeeds(
                bounds[doc_indices] + local_positions,
                bounds[doc_indices],
                bounds[doc_indices + 1],
                *source_fields,
            )

            positions = frequent.run_places(rule)
            long_seeds = window_hashes(hashes, bounds, rule.min_words)[positions]
            yield _to_seed_batch(batch, bounds, long_seeds, positions, rule.min_words)

            seeds = window_hashes(hashes, bounds, rule.seed_words)
            nearby = frequent.surroundings(rule)
            positions = nearby[
                _minimizer_mask(seeds, bounds, rule.seed_words, rule.dense_spacing)[
                    nearby
                ]
            ]
            yield _to_seed_batch(
                batch, bounds, seeds[positions], positions, rule.seed_words
            )
            yield _to_seed_batch(
                batch, bounds, *frequent.couples(seeds, rule), rule.seed_words
            )

    occurrences = sort_array(
        collect_list(struct("position", "source_id", "source_position"))
    )
    frequent_by_doc = (
        short_seeds.filter("is_crowded")
        .groupBy("doc_id")
        .agg(occurrences.alias("crowded"))
    )
    return words.join(frequent_by_doc, "doc_id").mapInArrow(sample_seeds, _SEED_SCHEMA)


class _FrequentSeeds(NamedTuple):
    """Positions of frequent seeds in concatenated texts, with text bounds and first occurrences."""

    places: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    source_ids: np.ndarray
    source_positions: np.ndarray

    def run_places(self, rule: PassageRule) -> np.ndarray:
        """Return candidate start positions of exact duplicates whose seeds are all frequent."""
        is_run_start = run_start_mask(self.text_starts)
        is_run_start[1:] |= np.diff(self.places) > rule.seed_spacing
        margin = rule.seed_spacing - 1
        starts = np.maximum(self.places - margin, self.text_starts)
        ends = np.minimum(self.places + rule.seed_words + margin, self.text_ends)
        return _positions_in_ranges(
            starts[is_run_start], ends[np.roll(is_run_start, -1)] - rule.min_words + 1
        )

    def surroundings(self, rule: PassageRule) -> np.ndarray:
        """Return the positions within ``min_words`` of a frequent seed."""
        starts = np.maximum(self.places - rule.min_words, self.text_starts)
        return _positions_in_ranges(
            starts, np.minimum(self.places + rule.min_words + 1, self.text_ends)
        )

    def couples(
        self, seeds: np.ndarray, rule: PassageRule
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair distinct seeds up to ``min_words`` apart and return a hash and position per member.

        Pairs whose first occurrences are also close together are already anchored and are skipped.
        """

        def proximity_mask(
            text_keys: np.ndarray, positions: np.ndarray, lag: int
        ) -> np.ndarray:
            gap = positions[lag:] - positions[:-lag]
            is_near = (rule.seed_words <= gap) & (gap <= rule.min_words)
            return is_near & (text_keys[lag:] == text_keys[:-lag])

        frequent_hashes, pairs = seeds[self.places], []
        for lag in range(1, rule.min_words + 1):
            is_pair = proximity_mask(self.text_starts, self.places, lag) & (
                frequent_hashes[lag:] != frequent_hashes[:-lag]
            )
            is_pair &= ~proximity_mask(self.source_ids, self.source_positions, lag)
            pairs.append((self.places[:-lag][is_pair], self.places[lag:][is_pair]))
        left, right = np.concatenate(pairs, axis=1)
        pair_hashes = mix64(seeds[left] * GOLDEN_RATIO_64 + seeds[right])
        return np.concatenate([pair_hashes, ~pair_hashes]), np.concatenate(
            [left, right]
        )


def _positions_in_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the positions in the union of the ranges. Starts and ends must both be ascending."""
    starts = np.maximum(starts, np.append(0, ends[:-1]))
    bounds = lengths_to_bounds(np.maximum(ends - starts, 0))
    return starts[sequence_indices(bounds)] + positions_in_sequence(bounds)


def _find_anchors(shared_seeds: DataFrame) -> DataFrame:
    """Find exact matches with earlier documents, merging overlapping seeds before the shuffle."""
    diagonal = (col("source_position") - col("position")).alias("diagonal")
    span_bounds = F.min("position").alias("start"), expr(
        "max(position + length) AS end"
    )
    return (
        shared_seeds.filter("doc_id != source_id")
        .groupBy(
            "doc_id",
            "source_id",
            diagonal,
            "length",
            expr("position div length AS cell"),
        )
        .agg(*span_bounds, bool_and("is_crowded").alias("is_crowded"))
    )


def _build_candidate_pairs(
    anchors: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Collect the sorted anchors and both texts' surrounding words per document-source pair."""
    anchor_expr = "array(start, end, diagonal, int(is_crowded))"
    agg_exprs = {
        "anchors": f"flatten(sort_array(collect_list({anchor_expr})))",
        "offset": f"greatest(min(start) - {rule.min_words}, 0)",
        "limit": f"max(end) + {rule.min_words}",
        "source_offset": f"greatest(min(start + diagonal) - {rule.min_words}, 0)",
        "source_limit": f"max(end + diagonal) + {rule.min_words}",
    }
    pair_cols = "doc_id", "source_id", "anchors", "offset", "source_offset"
    return (
        anchors.groupBy("doc_id", "source_id")
        .agg(*to_aliased_columns(agg_exprs))
        .join(words, "doc_id")
        .selectExpr(
            *pair_cols, "source_limit", _word_slice_expr("words", "offset", "limit")
        )
        .join(words.toDF("source_id", "source_words"), "source_id")
        .selectExpr(
            *pair_cols,
            "words",
            _word_slice_expr("source_words", "source_offset", "source_limit"),
        )
    )


def _align_pairs(pairs: DataFrame, rule: PassageRule) -> DataFrame:
    def align_pair(pair: dict, anchors: np.ndarray) -> Iterator[tuple[int, ...]]:
        offset = pair["offset"]
        source_offset = pair["source_offset"]
        relative_anchors = (
            anchors.reshape(-1, 4) - (offset, offset, source_offset - offset, 0)
        ).tolist()
        sequences = (
            memoryview(pair[name]).cast(_WORD_DTYPE.char)
            for name in ("words", "source_words")
        )
        for passage in find_common_passages(
            relative_anchors, *sequences, rule.min_words, rule.min_identity
        ):
            absolute_match = map(
                add, passage, (offset, offset, source_offset, source_offset, 0)
            )
            yield pair["doc_id"], pair["source_id"], *absolute_match

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = (
                anchor_list.values.to_numpy() for anchor_list in batch["anchors"]
            )
            passages_by_pair = map(
                align_pair, batch.drop_columns("anchors").to_pylist(), anchors
            )
            yield _to_passage_batch(
                [passage for passages in passages_by_pair for passage in passages]
            )

    return pairs.mapInArrow(align_batches, _PASSAGE_SCHEMA)


def _keep_earliest_sources(passages: DataFrame) -> DataFrame:
    """Drop passages fully covered by earlier sources, since frequent seeds match many sources."""

    def drop_covered(doc_id: int, found: list[list[int]]) -> Iterator[tuple[int, ...]]:
        covered = bytearray(max(end for _, _, end, *_ in found))
        for source_id, start, end, *rest in sorted(found):
            if covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                yield doc_id, source_id, start, end, *rest

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_passage_batch(
                [
                    passage
                    for row in batch.to_pylist()
                    for passage in drop_covered(**row)
                ]
            )

    passage_list = collect_list(array(*_PASSAGE_COLUMNS[1:])).alias("found")
    return (
        passages.groupBy("doc_id")
        .agg(passage_list)
        .mapInArrow(filter_batches, _PASSAGE_SCHEMA)
    )


def _to_passage_batch(passages: list[tuple[int, ...]]) -> pa.RecordBatch:
    columns = np.array(passages, np.int64).reshape(-1, len(_PASSAGE_COLUMNS)).T
    return pa.record_batch(dict(zip(_PASSAGE_COLUMNS, columns)))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, block in iter_text_blocks(batches):
        spans = batch["spans"].to_pylist()
        texts, removed_counts = zip(
            *(
                _remove_spans(block, *indexed_spans)
                for indexed_spans in enumerate(spans)
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(block.word_bounds),
                "n_passages": [len(doc_spans) for doc_spans in spans],
                "removed_words": removed_counts,
                "source_ids": batch["source_ids"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _remove_spans(
    block: TextBlock, doc_index: int, spans: list[dict]
) -> tuple[bytes, int]:
    """Return one text of the block with the word spans removed, and the number of words removed."""
    position = block.bounds[doc_index]
    end = block.bounds[doc_index + 1] - 1
    if not spans:
        return block.data[position:end].tobytes(), 0
    word_slice = slice(*block.word_bounds[doc_index : doc_index + 2])
    gap_starts = np.append(position, block.ends[word_slice])
    gap_ends = np.append(block.starts[word_slice], end)
    is_removed = np.zeros(len(gap_starts), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    chunks = []
    for merged_span in np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(
        -1, 2
    ):
        separators = (
            block.data[gap_starts[gap] : gap_ends[gap]].tobytes() for gap in merged_span
        )
        chunks.append(block.data[position : gap_starts[merged_span[0]]].tobytes())
        if merged_span[0] > 0 and merged_span[1] < len(gap_starts) - 1:
            chunks.append(max(separators, key=lambda separator: separator.count(b"\n")))
        position = gap_ends[merged_span[1]]
    return b"".join([*chunks, block.data[position:end].tobytes()]), int(
        is_removed.sum()
    )
