"""Tests for host-level quality rules: thresholds, beta prior fitting and failure rate shrinkage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fareline.llm.host_rules import apply_host_rules, extract_domain, fit_beta_prior
from fareline.workspace import create_local_df
from tests.llm.corpora import TextGenerator, index_by_doc_id, make_documents_df


def fit_prior_from_counts(spark, counts):
    return fit_beta_prior(
        create_local_df(spark, counts, "host_documents bigint, host_failures bigint")
    )


def test_document_exactly_at_threshold_passes(spark):
    generator = TextGenerator(7)
    repeated_text = generator.text(15)
    texts = [generator.text(n) for n in (49, 50)]
    texts += [f"{repeated_text} {generator.text(n)} {repeated_text}" for n in (29, 30)]
    results = index_by_doc_id(
        apply_host_rules(make_documents_df(spark, texts), lit(None))
    )
    assert [results[i]["n_repeat_words"] for i in range(4)] == [0, 0, 30, 30]
    assert [results[i]["kept"] for i in range(4)] == [False, True, False, True]


def test_recovers_beta_prior_from_simulated_counts(spark):
    rng = np.random.default_rng(8)
    sizes = rng.integers(1, 60, 6000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert fit_prior_from_counts(spark, list(counts)) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "counts", [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(4, 4)] * 2]
)
def test_degenerate_host_counts_yield_valid_prior(spark, counts):
    alpha, beta = fit_prior_from_counts(spark, counts)
    assert min(alpha, beta) >= 0 and 2 <= round(alpha + beta) <= 1e6


def test_drops_passing_documents_from_large_but_not_small_low_quality_hosts(spark):
    generator = TextGenerator(9)
    host_counts = {
        "spam": (60, 48),
        "tiny": (3, 2),
        **{f"fine{n}": (30, 3) for n in range(40)},
    }
    rows = [
        (host, n < num_failures)
        for host, (num_docs, num_failures) in host_counts.items()
        for n in range(num_docs)
    ]
    texts = [generator.text(5 if should_fail else 60) for _, should_fail in rows]
    docs_df = make_documents_df(spark, texts, [host for host, _ in rows])
    results = index_by_doc_id(apply_host_rules(docs_df, col("source")))
    for doc_id, (host, should_fail) in enumerate(rows):
        assert results[doc_id]["kept"] == (not should_fail and host != "spam")
        assert (
            results[doc_id]["host_documents"],
            results[doc_id]["host_failures"],
        ) == host_counts[host]


def test_extract_domain_normalizes_url_variants(spark):
    expected_domains = {
        "https://WWW.Example.org:8080/a?b=c": "example.org",
        " http://m.example.org./ ": "example.org",
        "http://blog.example.org": "blog.example.org",
        "http://m.example": "m.example",
        "no address": None,
        None: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in expected_domains], "url string")
    assert (
        dict(urls_df.select("url", extract_domain("url")).collect()) == expected_domains
    )
