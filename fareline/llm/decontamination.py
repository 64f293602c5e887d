"""Detect benchmark contamination in training documents using spaced seeds.

A mask such as ``1101111`` hashes the words at its ones and skips those at its zeros, so the seed
tolerates a substitution at a zero. Benchmark seeds are joined to the seeds at every position of
every document, and each hit is verified word by word along its alignment diagonal.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.staging import scratch, stage

# Tokens are lowercased letters and digits, so matching ignores punctuation, whitespace and case.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit cells in the prefilter bitmap, regardless of benchmark size.
_BITMAP_SIZE = 1 << 21


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive item words with at most ``substitutions`` mismatches.

    For every placement of the substitutions, the masks must leave at least one seed intact. This
    guarantees there are no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        seeds = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seeds):
                raise ValueError(
                    f"no mask survives substitutions at the positions {mismatches}"
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every span where a document overlaps a benchmark item (item_id, text).

    Returns doc_id, item_id, the document word offsets ``start`` and ``end`` (exclusive), the item
    word offset ``item_start`` aligned with ``start``, and n_matching, the number of matching words
    in the span.

    An item shorter than the window must match exactly and in full. An item with no text, or shorter
    than every mask, never matches, since a match would be indistinguishable from chance. Duplicate
    items count once. Null and duplicate document ids are handled as in ``deduplicate_by_doc_id``.
    """
    return _compute_overlaps(
        deduplicate_by_doc_id(select_id_and_text(docs)), benchmark, rule
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Aggregate ``find_overlaps`` per document into contaminated, n_items and max n_matching."""
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    per_item = _compute_overlaps(texts, benchmark, rule).groupBy("doc_id", "item_id")
    overlap_stats = (
        per_item.agg(F.max("n_matching").alias("n_matching"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("n_matching").alias("n_matching"))
    )
    report = texts.select("doc_id").join(overlap_stats, "doc_id", "left").fillna(0)
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "n_matching"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    contaminated_ids = stage(
        _compute_overlaps(select_id_and_text(docs), benchmark, rule)
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        contaminated_ids.lookup,
        docs["doc_id"] == contaminated_ids.rows["doc_id"],
        "left_anti",
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0).alias("words")
    with scratch(texts.sparkSession) as stage_temp:
        distinct_items = benchmark.select("item_id", words).distinct()
        items = stage_temp(
            distinct_items.withColumn("item", xxhash64("item_id", "words"))
        ).rows
        benchmark_seeds = stage_temp(
            _generate_seeds(items, "item", rule)
        ).rows.withColumnRenamed("position", "in_item")
        doc_seeds = _prefilter_seeds(
            _generate_seeds(texts.select("doc_id", words), "doc_id", rule),
            benchmark_seeds,
        )
        diagonal = struct(
            "item", (col("position") - col("in_item")).alias("shift"), "length"
        )
        hits = (
            doc_seeds.drop("length")
            .join(benchmark_seeds, "seed")
            .select("doc_id", diagonal.alias("hit"))
        )
        hits_by_doc = stage_temp(
            hits.groupBy("doc_id").agg(collect_set("hit").alias("hits"))
        )
        candidates = texts.join(hits_by_doc.lookup, "doc_id").select(
            "doc_id", words, "hits"
        )
        return stage(_verify_candidates(candidates, items, rule)).rows


def _generate_seeds(sequences: DataFrame, key_col: str, rule: OverlapRule) -> DataFrame:
    """Return the key, word count and seed hash for each mask at every position where it fits.

    Positions are exploded rather than mapped over to keep the hashing in whole-stage codegen.
    """

    def build_seed_expr(mask: str) -> str:
        hash_args = ", ".join(
            f"words[position + {offset}]" for offset in _hashed_offsets(mask)
        )
        return f"IF(position + {len(mask)} <= length, xxhash64({int(mask, 2)}, {hash_args}), NULL)"

    min_span = min(map(len, rule.masks))
    positions_expr = f"explode(IF(length >= {min_span}, sequence(0, length - {min_span}), NULL)) AS position"
    seeds_expr = (
        f"explode(array({', '.join(map(build_seed_expr, rule.masks))})) AS seed"
    )
    return (
        sequences.withColumn("length", size("words"))
        .selectExpr(key_col, "words", "length", positions_expr)
        .selectExpr(key_col, "length", "position", seeds_expr)
        .filter("seed IS NOT NULL")
    )


def _prefilter_seeds(doc_seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Drop nearly all non-benchmark seeds before the shuffle, using a broadcast bitmap."""
    cell = expr(f"shiftright(seed, 6) & {_BITMAP_SIZE - 1} AS cell")
    bit = "shiftleft(1L, int(seed & 63))"
    bitmap = benchmark_seeds.groupBy(cell).agg(expr(f"bit_or({bit}) AS bits"))
    filtered = (
        doc_seeds.select("*", cell)
        .join(broadcast(bitmap), "cell")
        .filter(f"bits & {bit} != 0")
    )
    return filtered.select(*doc_seeds.columns)


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Align each item at its seed hit and keep the windows within the substitution limit."""
    window_size = f"least(length, {rule.window})"
    max_mismatches = f"IF(length < {rule.window}, 0, {rule.substitutions})"
    in_bounds = f"n + {window_size} <= size(same)"
    match_count_template = "size(array_remove(slice(same, {} + 1, {}), false))"
    is_overlap = f"{in_bounds} AND {match_count_template.format('n', window_size)} >= {window_size} - {max_mismatches}"
    return (
        candidates.selectExpr("doc_id", "words", "inline(hits)")
        .selectExpr("*", "greatest(shift, 0) AS origin")
        .withColumn(
            "excerpt", expr("slice(words, origin + 1, shift + length - origin)")
        )
        .drop("words")
        .join(items, "item")
        .withColumn("words", expr("slice(words, origin - shift + 1, size(excerpt))"))
        .selectExpr(
            "*", "zip_with(excerpt, words, (ours, theirs) -> ours = theirs) AS same"
        )
        .selectExpr(
            "*", f"filter(sequence(0, size(same) - 1), n -> {is_overlap}) AS windows"
        )
        .filter("size(windows) > 0")
        .selectExpr(
            "*",
            "windows[0] AS first",
            f"element_at(windows, -1) + {window_size} AS last",
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "origin + first AS start",
            "origin + last AS end",
            "origin + first - shift AS item_start",
            f"{match_count_template.format('first', 'last - first')} AS n_matching",
        )
    )
