"""Quality filters for individual documents, and for hosts based on their document failure rate.

The raw failure rate is unreliable for hosts with few documents. Rates are therefore shrunk toward
a beta prior fitted across all hosts, and hosts are rejected based on this smoothed rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    trim,
    try_parse_url,
)

from fareline.llm.arrays import (
    first_occurrence_mask,
    sequence_indices,
    sums,
    sequence_scoped_keys,
)
from fareline.llm.corpus import select_id_and_text
from fareline.llm.staging import stage
from fareline.llm.text_blocks import TextBlock, iter_text_blocks
from fareline.workspace import compute_aggregates

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_RANGE = 2.0, 1e6


@dataclass(frozen=True)
class HostRules:
    """Thresholds for failing a document and for rejecting a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.5


def extract_domain(url_col: str) -> Column:
    """Extract a URL's lowercase host without a ``www.`` or ``m.`` prefix; null if it has none."""
    host = lower(try_parse_url(trim(url_col), lit("HOST")))
    return regexp_replace(host, r"^(www\d*|m)\.(?=.+\..)|\.$", "")


def compute_text_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Return doc_id, host and the following metrics per row; all are 0 for null or empty text.

    - n_words and word_chars: the number of words, and of code points in words.
    - n_symbols: characters in ``#*$%&|<>``.
    - n_dup_lines: lines that contain a word and duplicate an earlier line.
    - n_repeat_words: words covered by a trigram that occurs more than once in the text.
    """
    schema = "doc_id bigint, host string, " + ", ".join(
        f"{name} bigint" for name in METRIC_COLUMNS
    )
    return select_id_and_text(docs, host.cast("string").alias("host")).mapInArrow(
        _compute_batch_metrics, schema
    )


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, block in iter_text_blocks(batches):
        metrics = (
            np.diff(block.word_bounds),
            sums(block.in_word & (block.data & 0xC0 != 0x80), block.bounds),
            sums(_IS_SYMBOL[block.data], block.bounds),
            _count_duplicate_lines(block),
            sums(
                block.in_repeated_window(block.word_hashes(), _REPEAT_WINDOW),
                block.word_bounds,
            ),
        )
        key_cols = {name: batch[name] for name in ("doc_id", "host")}
        yield pa.record_batch(key_cols | dict(zip(METRIC_COLUMNS, metrics)))


def _count_duplicate_lines(block: TextBlock) -> np.ndarray:
    line_bounds, text_bounds = block.lines()
    line_keys = sequence_scoped_keys(
        block.hashes(line_bounds[:-1], line_bounds[1:]), sequence_indices(text_bounds)
    )
    has_word = np.diff(np.searchsorted(block.starts, line_bounds)) > 0
    return sums(has_word & ~first_occurrence_mask(line_keys), text_bounds)


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from ``host_documents`` and ``host_failures`` (method of moments).

    Overdispersion in the host failure rates gives the intraclass correlation between documents of
    the same host (Kleinman, 1973). A lower correlation yields a stronger prior.
    """
    totals = compute_aggregates(
        host_stats,
        {
            "hosts": "count(*)",
            "documents": "sum(host_documents)",
            "failures": "sum(host_failures)",
            "size_squares": "sum(pow(host_documents, 2))",
            "rate_squares": "sum(pow(host_failures, 2) / host_documents)",
        },
    )
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not totals["hosts"]:
        return min_strength / 2, min_strength / 2
    n_docs = totals["documents"]
    degrees_of_freedom = totals["hosts"] - 1
    mean = totals["failures"] / n_docs
    variance = mean * (1 - mean)
    overdispersion = (
        totals["rate_squares"] - n_docs * mean**2 - variance * degrees_of_freedom
    )
    max_overdispersion = variance * (
        n_docs - totals["size_squares"] / n_docs - degrees_of_freedom
    )
    strength = (
        max_overdispersion / overdispersion - 1 if overdispersion > 0 else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(evaluated_docs: DataFrame, max_rate: float) -> DataFrame:
    """Return each host's document and ``base_failed`` counts, smoothed rate and rejection flag."""
    count_exprs = count("*").alias("host_documents"), count_if("base_failed").alias(
        "host_failures"
    )
    host_stats = stage(
        evaluated_docs.filter("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    ).rows
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (col("host_failures") + alpha) / (
        col("host_documents") + alpha + beta
    )
    return host_stats.withColumns(
        {"host_rate": smoothed_rate, "host_rejected": smoothed_rate > max_rate}
    )


def apply_host_rules(
    docs: DataFrame, host: Column, rules: HostRules = HostRules()
) -> DataFrame:
    """Return ``compute_text_metrics``, base_failed, kept and host statistics for each input row.

    A document fails if it is too short or too repetitive, and is kept unless it fails or its host
    is rejected; a value exactly at a threshold passes. Empty texts fail. Rows with a null host get
    only the document-level checks. Every row is counted, including duplicates and null ids.
    """
    is_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    evaluated_docs = stage(
        compute_text_metrics(docs, host).withColumn("base_failed", is_failed)
    ).rows
    host_stats = stage(evaluate_hosts(evaluated_docs, rules.max_host_rate))
    is_host_rejected = coalesce("host_rejected", lit(False))
    return evaluated_docs.join(host_stats.lookup, "host", "left").select(
        *("doc_id", *METRIC_COLUMNS, "base_failed"),
        (~col("base_failed") & ~is_host_rejected).alias("kept"),
        *("host", "host_documents", "host_failures", "host_rate"),
        is_host_rejected.alias("host_rejected"),
    )
