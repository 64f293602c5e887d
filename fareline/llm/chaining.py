"""Executor-side chaining of exact matches between two texts into fuzzy common passages.

Matches are grouped by collinear chaining with a gap penalty. Each chain is then aligned word by
word across its gaps and extended at both ends. The *query* is the text being compared against the
source, and the *diagonal* of a word pair is its source position minus its query position.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

# Chaining penalty per word skipped in either text; each matched word scores 1.
GAP_COST = 0.1

# A passage is split at any gap whose edit distance exceeds this limit.
MAX_GAP_EDITS = 16

# X-drop extension at the ends of a chain: the penalty per edit (in words), and the drop below the
# best score at which the search stops.
_EDIT_COST = 4
_SCORE_DROP = 12

# An exact seed match: its start, end and diagonal, and whether its words also occur elsewhere.
Anchor = tuple[int, int, int, bool]


class Match(NamedTuple):
    """An alignment of the query words ``[start, end)`` to a source span, with its edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        """The number of words in the query span."""
        return self.end - self.start


class _FenwickTree:
    """Binary indexed tree for prefix-maximum queries in logarithmic time."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self._NOTHING
        while prefix_length:
            max_entry = max(max_entry, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def find_collinear_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition matches, sorted by start, into collinear chains, yielding the best chain first.

    The gap penalty is linear in the query and source gap lengths, so it separates into one term
    for the preceding match and one for the following match. A sweep over the query inserts each
    completed match into a Fenwick tree keyed by its source end position, so finding the best
    predecessor of a later match is a prefix-maximum lookup (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    tree = _FenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            completed = matches[index := pending.pop()]
            adjusted_score = scores[index] + GAP_COST * (
                completed.end + completed.source_end
            )
            tree.offer(
                bisect_left(source_ends, completed.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source_start))
        prefix_score = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_common_passages(
    anchors: Iterable[Anchor],
    query: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Return aligned passages that meet the length and identity thresholds, in query order.

    ``anchors`` must be sorted. An exact match of at least ``min_words`` words is always fully
    covered by the returned passages, provided it is an anchor or contains a unique anchor.
    """
    matches = _find_maximal_matches(anchors, query, source, min_words)
    long_matches = _find_minimal_cover(
        match for match in matches if match.length >= min_words
    )
    short_matches = _find_minimal_cover(
        match for match in matches if match.length < min_words
    )
    covered, passages = bytearray(len(query)), []

    def has_uncovered_words(match: Match) -> bool:
        return covered.find(0, match.start, match.end) >= 0

    def try_add_passage(passage: Match) -> None:
        max_length = max(passage.length, passage.source_end - passage.source_start)
        is_similar = max_length - passage.edits >= min_identity * max_length
        if passage.length >= min_words and is_similar and has_uncovered_words(passage):
            covered[passage.start : passage.end] = b"\1" * passage.length
            passages.append(passage)

    for chain in find_collinear_chains(sorted(long_matches + short_matches)):
        if any(map(has_uncovered_words, chain)):
            for segment in _align_gaps(chain, query, source):
                try_add_passage(_extend_match(segment, query, source))
    for match in long_matches:
        try_add_passage(match)
    return sorted(passages)


def _find_maximal_matches(
    anchors: Iterable[Anchor],
    query: Sequence[int],
    source: Sequence[int],
    min_words: int,
) -> list[Match]:
    """Extend anchors in both directions into maximal exact matches.

    Repetitive text has anchors on every diagonal. Skipping repeated anchors inside a long match
    keeps the running time linear.
    """
    matches, end_by_diagonal, covered_end = [], {}, 0
    for start, end, diagonal, is_repeated in anchors:
        if start < end_by_diagonal.get(diagonal, 0) or (
            is_repeated and end <= covered_end
        ):
            continue
        start -= _common_prefix_length(
            query[:start][::-1], source[: start + diagonal][::-1]
        )
        end += _common_prefix_length(query[end:], source[end + diagonal :])
        matches.append(Match(start, end, start + diagonal, end + diagonal))
        end_by_diagonal[diagonal] = end
        if end - start >= min_words:
            covered_end = max(covered_end, end)
    return matches


def _common_prefix_length(query: Sequence[int], source: Sequence[int]) -> int:
    """Return the length of the longest common prefix, comparing large blocks first."""
    length, limit = 0, min(len(query), len(source))
    for stride in (64, 8, 1):
        while (end := length + stride) <= limit and query[length:end] == source[
            length:end
        ]:
            length = end
    return length


def _find_minimal_cover(matches: Iterable[Match]) -> list[Match]:
    """Return the smallest subset of matches that covers the same query words.

    Repetitive text produces many redundant matches.
    """
    cover: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.source_start)
    ):
        if not cover or match.end > cover[-1].end:
            if len(cover) > 1 and match.start <= cover[-2].end:
                cover.pop()
            cover.append(match)
    return cover


def _align_gaps(
    chain: list[Match], query: Sequence[int], source: Sequence[int]
) -> Iterator[Match]:
    """Align the gaps in a chain, splitting it wherever a gap exceeds ``MAX_GAP_EDITS`` edits."""
    segment = chain[0]
    for match in chain[1:]:
        gap = (
            query[segment.end : match.start],
            source[segment.source_end : match.source_start],
        )
        edits = edit_distance(*gap, MAX_GAP_EDITS)
        if edits is None:
            yield segment
            segment = match
        else:
            edits += segment.edits
            segment = Match(
                segment.start, match.end, segment.source_start, match.source_end, edits
            )
    yield segment


def _extend_match(match: Match, query: Sequence[int], source: Sequence[int]) -> Match:
    left_extension = _best_extension(
        query[: match.start][::-1], source[: match.source_start][::-1]
    )
    right_extension = _best_extension(query[match.end :], source[match.source_end :])
    return Match(
        match.start - left_extension.end,
        match.end + right_extension.end,
        match.source_start - left_extension.source_end,
        match.source_end + right_extension.source_end,
        left_extension.edits + match.edits + right_extension.edits,
    )


def edit_distance(
    query: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if above ``max_edits``."""
    final_diagonal = len(source) - len(query)
    if abs(final_diagonal) <= max_edits:
        for edits, wavefront in zip(range(max_edits + 1), _wavefronts(query, source)):
            if wavefront.get(final_diagonal) == len(query):
                return edits
    return None


def _best_extension(query: Sequence[int], source: Sequence[int]) -> Match:
    """Return the highest-scoring prefix alignment found by X-drop extension."""
    best_match, best_score = Match(0, 0, 0, 0), 0
    for edits, wavefront in zip(count(), _wavefronts(query, source)):
        diagonal = max(
            wavefront, key=lambda diagonal: wavefront[diagonal] + min(diagonal, 0)
        )
        score = wavefront[diagonal] + min(diagonal, 0) - _EDIT_COST * edits
        if score > best_score:
            best_match = Match(
                0, wavefront[diagonal], 0, wavefront[diagonal] + diagonal, edits
            )
            best_score = score
        if score <= best_score - _SCORE_DROP:
            break
    return best_match


def _wavefronts(
    query: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest query offset reached on each diagonal with 0, 1, 2... edits (Ukkonen)."""
    wavefront = {0: 0}
    while True:
        for diagonal, offset in wavefront.items():
            limit = min(len(query), len(source) - diagonal)
            while offset < limit and query[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = min(offset, limit)
        yield wavefront
        low, high = max(min(wavefront) - 1, -len(query)), min(
            max(wavefront) + 1, len(source)
        )
        wavefront = {
            diagonal: max(
                wavefront.get(diagonal - 1, 0),
                wavefront.get(diagonal, -1) + 1,
                wavefront.get(diagonal + 1, -1) + 1,
            )
            for diagonal in range(low, high + 1)
        }
