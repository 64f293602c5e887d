"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source's target is filled with complete epochs first. For the remainder, each document gets a
sampling key: an exponential draw divided by its quality weight. Sorting by this key gives a
weighted sample without replacement, and documents are selected until the word target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from fareline.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id, exponential_draw
from fareline.llm.prefix_sums import with_preceding_sum
from fareline.llm.staging import Staged, stage
from fareline.operators.running import rank_rows, compute_sorted_running_sums
from fareline.workspace import compute_aggregates

# Quality weights are clamped to this range; null or NaN weights get the lower bound.
_QUALITY_RANGE = 1e-12, 1e12


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix targets ``total_share`` times the corpus word count, with each source capped at
    ``max_epochs`` epochs.
    """

    total_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def symbol_quality_weight(text_col: str = "text") -> Column:
    """Return a cheap quality weight: 1 for plain prose, 0.5 if one byte in 20 is a symbol."""
    n_symbols = regexp_count(text_col, lit("[#*$%&|<>!]"))
    return 1 / (1 + 20.0 * n_symbols / (octet_length(text_col) + 1))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, in code-point order with nulls last."""
    sources = stage(docs.select("source").distinct())
    ranked = rank_rows(
        sources.rows, [asc_nulls_last("source")], "rank", [], sources.n_rows
    )
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weights])[index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute each document's repeat count in the mix, given a ``weight`` per ``source``.

    Returns doc_id, source, size (in words), source_size, target (per source, in words), repeats and
    taken (size times repeats). Documents are never split, so a source misses its target by at most
    half a document. The result depends only on the rows and the seed; doc_id breaks key ties.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Documents without words follow their source's epochs
    and add no words. Null or duplicate ids are handled as in ``deduplicate_by_doc_id``.
    """
    return _build_plan(deduplicate_by_doc_id(docs), weights, quality, settings)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, as specified by ``plan_mix``."""
    docs = deduplicate_by_doc_id(docs)
    plan = _build_plan(docs, weights, quality, settings)
    selected = stage(plan.filter("repeats > 0").select("doc_id", "repeats"))
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        selected.lookup, "doc_id"
    )
    return joined.select("row", explode(sequence(lit(1), "repeats"))).select("row.*")


def _build_plan(
    docs: DataFrame, weights: DataFrame, quality: Column | None, settings: MixSettings
) -> DataFrame:
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    raw_quality = (
        lit(1.0) if quality is None else nanvl(quality.cast("double"), min_quality)
    )
    key = exponential_draw(lit(settings.seed), "doc_id") / least(
        greatest(raw_quality, min_quality), max_quality
    )
    n_words = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    keyed_docs = stage(
        docs.select(
            "doc_id",
            "source",
            _source_group_key(),
            n_words.alias("size"),
            key.alias("key"),
        )
    )
    sources = _allocate_targets(
        _compute_source_totals(keyed_docs.rows, weights), settings
    )

    # The density of ln(key) is at most 1 / e regardless of the quality weights, so equal-width bins
    # on the log scale bound the number of rows per block.
    block = floor(ln("key") * sqrt("n_documents") / 4)
    joined = keyed_docs.rows.join(sources.lookup, "group")
    prefix_sums = with_preceding_sum(
        joined, "group", block, ["key", "doc_id"], col("size")
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    repeats = epochs + (col("preceding") + col("size") / 2 < remainder).cast("int")
    return prefix_sums.select(
        *("doc_id", "source", "size", "source_size", "target"),
        repeats.cast("int").alias("repeats"),
        (col("size") * repeats).alias("taken"),
    )


def _source_group_key() -> Column:
    """Encode ``source`` as a non-null key for grouping and joining."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("group")


def _compute_source_totals(keyed_docs: DataFrame, weights: DataFrame) -> Staged:
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(_source_group_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    aggs = F.sum("size").alias("source_size"), count("*").alias("n_documents")
    return stage(
        keyed_docs.groupBy("group").agg(*aggs).join(source_weights, "group", "left")
    )


def _allocate_targets(sources: Staged, settings: MixSettings) -> Staged:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    This is water-filling: every source below its cap gets the same number of words per unit of
    weight. Sources reach their caps in order of cap / weight, and the final level is the maximum
    obtained by capping a prefix of that order. One pass of running sums finds it.
    """
    cap = col("source_size") * float(settings.max_epochs)
    weighted = sources.rows.filter("weight IS NOT NULL").withColumn("ceiling", cap)
    aggs = {
        "all": "sum(source_size)",
        "weighted": "sum(source_size) FILTER (WHERE weight > 0)",
    }
    word_counts = {
        name: size or 0 for name, size in compute_aggregates(sources.rows, aggs).items()
    }
    slack = float(
        settings.max_epochs * word_counts["weighted"]
        - settings.total_share * word_counts["all"]
    )
    uncapped_sums = compute_sorted_running_sums(
        weighted.withColumn("room", col("ceiling") / col("weight")),
        [desc("room"), "group"],
        ["ceiling", "weight"],
        [],
        sources.n_rows,
    )
    level = (
        compute_aggregates(
            uncapped_sums, {"level": f"max((ceiling - ({slack!r}D)) / weight)"}
        )["level"]
        or 0.0
    )
    target = least(cap, zeroifnull("weight") * level)
    return stage(sources.rows.withColumn("target", target).drop("weight"))
